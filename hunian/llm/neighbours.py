"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every table projects a vector on a few random directions and cuts each projection
into cells; the cells together name a bucket.  A query visits its own bucket and
those next to it that promise most, that is, whose walls lie nearest to its
projections.  Their number is the same however many vectors they hold, so what is
found does not thin out as a table grows.  What all tables offer is ranked by the
exact inner product.

Equal vectors are indexed once, and large buckets are cut into slices, so neither
a common vector nor a crowded bucket falls to a single task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hunian.llm.texts import groups_for, stored

#: Width of a cell, in standard deviations of a projected unit vector.
WIDTH = 2.0
#: Vectors per slice of a bucket.
SLICE = 4_000
#: Vectors per group of slices handed to a task.  A group compares a vector once for all tables and returns one short
#: list per query, so larger groups save comparisons and rows.
PER_GROUP = 20_000
#: Queries compared with a group at once.
AT_ONCE = 128


class Hashes:
    """The tables' hash functions.

    For inner products a vector gets one more component that brings it to the length of the longest, a query
    gets 0 there; the nearest unit vectors are then those of largest inner product.
    """

    def __init__(self, dimension: int, longest: float, functions: int, tables: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.longest, size = longest, dimension + 1
        self.planes = [np.linalg.qr(draw.normal(size=(size, min(functions, size))))[0] * math.sqrt(size) for _ in range(tables)]
        self.shifts = [draw.uniform(0, WIDTH, p.shape[1]) for p in self.planes]
        self.names = [draw.integers(1, 2**62, p.shape[1]) for p in self.planes]
        self.steps = np.array(list(itertools.product((-1, 0, 1), repeat=self.planes[0].shape[1])))

    def buckets(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per table, each vector's bucket."""
        unit = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(1)))
        return [np.floor((np.c_[unit, rest] @ p + s) / WIDTH).astype(np.int64) @ n for p, s, n in zip(self.planes, self.shifts, self.names)]

    def probes(self, queries: np.ndarray, visits: int) -> list[np.ndarray]:
        """Per table, each query's first ``visits`` buckets in order of estimated success, its own first."""
        unit = np.c_[queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))]
        found = []
        for plane, shift, name in zip(self.planes, self.shifts, self.names):
            at = (unit @ plane + shift) / WIDTH
            cell = np.floor(at)
            # Squared distance to the cell below, the own cell and the cell above.
            walls = np.stack([(at - cell) ** 2, np.zeros_like(at), (1 - at + cell) ** 2], axis=2)
            far = sum(walls[:, i, self.steps[:, i] + 1] for i in range(plane.shape[1]))
            order = np.argsort(far, axis=1, kind="stable")[:, :visits]
            found.append((cell.astype(np.int64) @ name)[:, None] + (self.steps @ name)[order])
        return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 3, functions: int = 4, visits: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, by inner product.

    ``vectors`` has vec_id and embedding; every row but the query's own is a candidate, ties go to the smaller
    vec_id.  Each table has ``functions`` projections, and a query visits ``visits`` of its buckets.
    Vectors that are null or zero, hold a null, infinite or undefined component, or differ in length from most
    take no part; an empty table gives no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    usable = usable.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("asks"), F.size("embedding").alias("dimension"))
    sizes = usable.groupBy("dimension").agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "dimension").first()
    dimension, count, longest = (sizes.dimension, sizes.n, sizes.longest) if sizes else (1, 1, 1.0)
    usable = usable.where(F.col("dimension") == dimension)

    # k others and the query itself are all that a group of equal vectors can add to a result.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    ranked = usable.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1)
    firsts = stored(ranked.where("nth = 1").select("embedding", F.col("vec_id").alias("class_id")))
    members = ranked.select("vec_id", "embedding").join(firsts, "embedding").select("class_id", "vec_id")
    asking = stored(usable.where("asks").select("embedding", F.col("vec_id").alias("query_id")).join(firsts, "embedding").select("class_id", "query_id"))

    hashes = Hashes(dimension, longest, functions, tables)
    groups = groups_for(tables * count, PER_GROUP)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, bucket in enumerate(hashes.buckets(_matrix(batch.column("embedding"))) if len(batch) else []):
                yield pa.record_batch({"hash_table": pa.array(np.full(len(batch), table, np.int32)), "bucket": bucket, "class_id": batch.column("class_id"), "embedding": batch.column("embedding")})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, len(whole), 200):
                batch = whole.slice(lo, 200)
                for table, visited in enumerate(hashes.probes(_matrix(batch.column("embedding")), visits)):
                    yield pa.record_batch({
                        "hash_table": pa.array(np.full(visited.size, table, np.int32)), "bucket": visited.ravel(),
                        "class_id": np.repeat(batch.column("class_id").to_numpy(), visited.shape[1]),
                    })

    kind = usable.schema["embedding"].dataType.simpleString()
    indexed = firsts.mapInArrow(index, f"hash_table int, bucket long, class_id long, embedding {kind}")
    filled = stored(indexed.groupBy("hash_table", "bucket").agg(F.count("*").alias("n")))
    slices = F.ceil(F.col("n") / SLICE)
    group = F.pmod(F.xxhash64("hash_table", "bucket", "slice"), F.lit(groups)).alias("shard")
    placed = indexed.join(filled, ["hash_table", "bucket"]).withColumn("slice", F.pmod(F.xxhash64("class_id"), slices))
    placed = placed.select(group, "bucket", "class_id", "embedding")

    queries = firsts.join(asking.select("class_id").distinct(), "class_id")
    visited = queries.mapInArrow(probe, "hash_table int, bucket long, class_id long").join(filled, ["hash_table", "bucket"])
    visited = visited.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    asked = visited.groupBy(group, "class_id").agg(F.collect_set("bucket").alias("visits")).join(queries, "class_id")

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(asked) and len(held):
            # A vector may lie in several visited buckets, of different tables; it is compared once.
            held = held.sort_by("class_id")
            ids, first = np.unique(held.column("class_id").to_numpy(), return_index=True)
            matrix = _matrix(held.column("embedding").take(pa.array(first)))
            names, of = np.unique(held.column("bucket").to_numpy(), return_inverse=True)
            for lo in range(0, len(asked), AT_ONCE):
                part = asked.slice(lo, AT_ONCE)
                query = _matrix(part.column("embedding"))
                visits = part.column("visits").combine_chunks()
                row = np.repeat(np.arange(len(part)), visits.value_lengths().to_numpy())
                wanted = visits.flatten().to_numpy()
                at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
                visited = np.zeros((len(part), len(names)), bool)
                visited[row[names[at] == wanted], at[names[at] == wanted]] = True
                score = np.where(np.logical_or.reduceat(visited[:, of], first, axis=1), query @ matrix.T, -np.inf)
                # One more than needed, in case the query is alone in its class.  Products of matrices are rounded
                # differently, so all that come close to the last place are measured again before ties are settled.
                last = -np.partition(-score, min(k, score.shape[1] - 1), axis=1)[:, min(k, score.shape[1] - 1)]
                i, j = np.nonzero(np.isfinite(score) & (score >= (last - 1e-9 * np.abs(last))[:, None]))
                exact = np.einsum("ij,ij->i", query[i], matrix[j])
                order = np.lexsort((j, -exact, i))
                order = order[np.arange(len(i)) - np.searchsorted(i, i[order]) <= k]
                out.append((part.column("class_id").to_numpy()[i[order]], ids[j[order]], exact[order]))
        return pa.table(dict(zip(("asked", "class_id", "score"), map(np.concatenate, zip(*out)))))

    found = asked.select("shard", "class_id", "visits", "embedding").groupBy("shard").cogroup(placed.groupBy("shard")).applyInArrow(compare, "asked long, class_id long, score double")
    order = F.desc("score"), F.col("vec_id")
    best = found.groupBy("asked", "class_id").agg(F.max("score").alias("score"))
    best = best.withColumn("nth", F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "class_id"))).where(F.col("nth") <= k + 1)
    each = best.join(members, "class_id").withColumn("nth", F.row_number().over(Window.partitionBy("asked").orderBy(*order))).where(F.col("nth") <= k + 1)
    pairs = each.join(asking.withColumnRenamed("class_id", "asked"), "asked").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
