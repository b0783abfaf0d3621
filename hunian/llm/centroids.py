"""Centroid clustering of whole-number vectors, with zone maps over a space-filling curve.

Vectors are put in the order of a Hilbert curve and stored in blocks, each with the
least and greatest value of every component.  A centroid whose least distance to that
box exceeds another one's greatest distance can't be the nearest of any vector inside,
so a block compares its vectors with the remaining centroids only.  All arithmetic is
exact: components are whole numbers, and so are distances and centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.llm.texts import groups_for, stored

#: Vectors per block.
BLOCK = 1_024
#: Vectors per task that orders them.
PER_TASK = 50_000
#: Vectors with a component this large take no part: their squared distances might not fit a long.
TOO_LARGE = 2.0**27
#: Products of components below this are summed without rounding in double precision.
EXACT = 2.0**22


def hilbert_order(points: np.ndarray, bits: int) -> np.ndarray:
    """Sortable keys of points, whole numbers of ``bits`` bits, along a Hilbert curve."""
    x = points.astype(np.uint32).T.copy()
    level = np.uint32(1 << (bits - 1))
    while level > 1:
        below = level - np.uint32(1)
        for axis in x:
            high = (axis & level) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & below).astype(np.uint32)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
        level >>= np.uint32(1)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, level = np.zeros(x.shape[1], np.uint32), np.uint32(1 << (bits - 1))
    while level > 1:
        flip ^= np.where(x[-1] & level, level - np.uint32(1), 0).astype(np.uint32)
        level >>= np.uint32(1)
    x ^= flip
    planes = [(axis >> np.uint32(bit)) & np.uint32(1) for bit in reversed(range(bits)) for axis in x]
    return np.packbits(np.array(planes, np.uint8), axis=0).T


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that may be the nearest of a point between ``low`` and ``high``, in ascending order."""
    least = (np.maximum(0, np.maximum(low - centroids, centroids - high)) ** 2).sum(1)
    greatest = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(1)
    # Sums of very large squares are rounded; the margin keeps every centroid in doubt.
    return np.flatnonzero(least <= greatest.min() * (1 + 1e-9))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the smaller number on ties, and its squared distance."""
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    near = candidates(points.min(0), points.max(0), centroids)
    c = centroids[near]
    exact = max(np.abs(points).max(), np.abs(c).max()) < EXACT
    kind = np.float64 if exact else np.int64
    p, c = points.astype(kind), c.astype(kind)
    far = (p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)
    best = far.argmin(1)
    return near[best], far[np.arange(len(p)), best].astype(np.int64)


def _points(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _blocks(vectors: DataFrame, count: int, dimension: int, scale: int) -> DataFrame:
    """(vec_ids, points): blocks of neighbouring vectors, their whole-number components end to end."""
    bits = max(2, min(8, 128 // dimension))
    spread = 4 / np.sqrt(dimension)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _points(batch.column("embedding"), dimension)
                length = np.linalg.norm(x, axis=1)[:, None]
                cells = np.clip((x / np.where(length, length, 1) / spread + 0.5) * 2**bits, 0, 2**bits - 1)
                keys = [k.tobytes() for k in hilbert_order(cells, bits)]
                yield pa.record_batch({"place": pa.array(keys, pa.binary()), "vec_id": batch.column("vec_id"), "embedding": batch.column("embedding")})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                points = np.floor(scale * _points(part.column("embedding"), dimension)).astype(np.int64)
                yield pa.record_batch({
                    "vec_ids": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    "points": pa.array([points.ravel()], pa.list_(pa.int64())),
                })

    placed = vectors.mapInArrow(place, "place binary, vec_id long, embedding array<double>")
    # The id splits a place that many equal vectors share.
    ordered = placed.repartitionByRange(groups_for(count, PER_TASK), "place", "vec_id").sortWithinPartitions("place", "vec_id")
    return stored(ordered.mapInArrow(gather, "vec_ids array<long>, points array<long>"))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    dimension = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for points in batch.column("points"):
                points = points.values.to_numpy().reshape(-1, dimension)
                own, _ = nearest(points, centroids)
                order = np.argsort(own, kind="stable")
                present, first = np.unique(own[order], return_index=True)
                sums[present] += np.add.reduceat(points[order], first, axis=0)
                counts += np.bincount(own, minlength=len(centroids))
        for i in np.flatnonzero(counts):
            yield pa.record_batch({"cluster": pa.array([i], pa.int32()), "n": counts[i : i + 1], "sums": pa.array([sums[i]], pa.list_(pa.int64()))})

    parts = blocks.select("points").mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(dimension)])
    moved = centroids.copy()
    for cluster, n, *sums in totals.collect():
        moved[cluster] = [s // n for s in sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimension: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector.

    ``vectors`` has vec_id and embedding; components are multiplied by ``scale`` and rounded down.  The first
    centroids are the ``clusters`` vectors whose id hashes lowest with ``seed``.  Each round assigns all vectors to
    the nearest centroid by squared Euclidean distance, the smaller number on ties, and moves every centroid with
    vectors to their rounded-down mean; a last assignment is returned.  ``inertia`` is the sum of distances, null
    where it doesn't fit a long, and the digest is that of the centroid's components joined by commas.

    Vectors that are null, hold a null or non-finite component, have another length than ``dimension``, or a
    component too large for exact distances take no part.  Equal vectors all count.  Fewer vectors than
    ``clusters`` give fewer clusters, none give no rows.  A null vec_id is kept but never a first centroid, and
    repeated ids give repeated rows.  Other columns are not read.
    """
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < TOO_LARGE)
    usable = vectors.where((F.size("embedding") == dimension) & F.forall("embedding", fits))
    usable = usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.where("vec_id is not null").orderBy(drawn, "vec_id", "embedding").limit(clusters).select("embedding").collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.floor(scale * np.array([r.embedding for r in first])).astype(np.int64)
    blocks = _blocks(usable, usable.count(), dimension, scale)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, points in zip(batch.column("vec_ids"), batch.column("points")):
                own, far = nearest(points.values.to_numpy().reshape(-1, dimension), centroids)
                yield pa.record_batch({"vec_id": ids.values, "cluster": pa.array(own, pa.int32()), "distance": far})

    assigned = stored(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertias = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertias.values() else sum(inertias.values())
    total = total if total is not None and total < 2**63 else None
    digests = {i: hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest() for i in inertias}
    # One row per cluster, so small enough to send to every task.
    about = vectors.sparkSession.createDataFrame(
        [(i, inertias[i], total, digests[i]) for i in inertias], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
