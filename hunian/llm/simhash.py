"""Near-duplicate documents by SimHash fingerprints compared tile by tile.

A tile holds the fingerprints with the same population counts in each of their
four 16-bit words.  Two fingerprints that differ in at most ``radius`` bits have
counts that differ by at most ``radius`` in total, so a tile is compared, by
exclusive-or and bit counts, only with itself and the tiles within that distance.
Documents with equal fingerprints take part as one, and a tile returns a
spanning forest of its links instead of all pairs, so a large group of copies
stays linear.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.llm.components import connected_components, forest
from hunian.llm.texts import groups_for, stored

SEED = 42
#: Pairs compared at once in a task: 32 MB of exclusive-ors.
BLOCK = 4_000_000
#: Distinct fingerprints per group of tiles handed to a task.
PER_GROUP = 20_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = (np.arange(8) * 256)[None, :]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, A-Z in lower case, repeats counted.

    A text with fewer words than a shingle counts as one shingle; one without
    words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(found), SEED)]
    else:
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(found[i:] for i in range(shingle)))]
    total = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = np.array(hashes[start : start + (1 << 16)], np.uint64).view(np.uint8).reshape(-1, 8)
        total += np.bincount((octets + _LANES).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "bits": pa.array(bits.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def _visits(radius: int) -> list[int]:
    """Steps from a tile to the tiles within the radius, each pair of tiles once, the tile itself first."""
    near = [d for d in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius]
    return [sum(x << (8 * i) for i, x in enumerate(d)) for d in sorted(near) if d >= (0, 0, 0, 0)]


def _tile_links(home: np.ndarray, visiting: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs within the radius that have at least one fingerprint at home in the tile."""
    both = np.concatenate([home, visiting])
    kept = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    step = max(1, BLOCK // len(both))
    for start in range(0, len(home), step):
        part = home[start : start + step]
        i, j = np.nonzero(np.bitwise_count(part[:, None] ^ both[None, start:]) <= radius)
        later = j > i
        kept[0].append(part[i[later]].view(np.int64))
        kept[1].append(both[start:][j[later]].view(np.int64))
        if sum(map(len, kept[0])) > BLOCK:
            a, b = forest(np.concatenate(kept[0]), np.concatenate(kept[1]))
            kept = [a], [b]
    return forest(np.concatenate(kept[0]), np.concatenate(kept[1]))


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b): links between distinct fingerprints at most ``radius`` bits apart, enough to connect every such pair."""
    distinct = prints.select("bits").distinct()
    groups = groups_for(distinct.count(), PER_GROUP)
    counts = sum(F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(0xFFFF)).cast("long") * (1 << 8 * i) for i in range(4))
    visits = F.array(*(F.lit(v).cast("long") for v in _visits(radius)))
    placed = distinct.select("bits", counts.alias("own"), F.explode(visits).alias("step")).select(
        "bits", (F.col("own") + F.col("step")).alias("tile"), (F.col("step") == 0).alias("home")
    )

    def compare(table: pa.Table) -> pa.Table:
        tile, bits, home = (table.column(c).to_numpy() for c in ("tile", "bits", "home"))
        order = np.lexsort((~home, tile))
        tile, bits, home = tile[order], bits[order].view(np.uint64), home[order]
        edges = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for lo, hi in itertools.pairwise(edges):
            n = int(home[lo:hi].sum())
            if n and hi - lo > 1:
                found.append(_tile_links(bits[lo : lo + n], bits[lo + n : hi], radius))
        a, b = forest(*(np.concatenate(x) for x in zip(*found)))
        return pa.table({"a": a, "b": b})

    shard = F.pmod(F.xxhash64("tile"), F.lit(groups)).alias("shard")
    return placed.select("*", shard).groupBy("shard").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links.  Texts without
    words share fingerprint 0 and are linked like any others.  Equal rows of
    ``docs`` give equal rows; a null doc_id stays null.  Other columns are not read.
    """
    prints = stored(fingerprints(docs, shingle))
    joined = connected_components(links(prints, radius))
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = first.join(joined.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(least, "root").select("bits", "component_id")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return prints.join(named, "bits").select("doc_id", text, "component_id")
