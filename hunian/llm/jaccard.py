"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets that link differ in few shingles.  If all shingles are dealt over more parts
than that by their hash, a linked pair has a part in common, so only documents that
share one meet.  A tile holds the documents of one size band with one part in common.
Within it, bitmaps of hashed shingles bound each overlap from above by counting bits,
and the pairs left are settled by intersecting their sorted hashes.

Documents first meet in their most crowded tile only.  That joins large groups of near
copies, so that afterwards a tile needs work only where it still holds several groups,
and only across them.  Large tiles are cut into blocks that are compared task by task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hunian.llm.components import connected_components
from hunian.llm.texts import groups_for, stored

#: Documents per block of a tile.
BLOCK = 1_000
#: Blocks' worth of sets per task.
PER_TASK = 4_000
#: Up to this many document ids are sent to all tasks, to pick their texts without moving the others.
MAX_SENT = 1_000_000
#: A part with fewer shingles than this is weak: unrelated documents may well share it.
WEAK = 4
#: What a meeting is: a document in a block, the group it belongs to already, and whether it asks for links, is asked, or both.
MEETING = ["block", "class_id", "joined", "asks", "meets"]
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes spread once more over 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX[0]
    x = (x ^ (x >> np.uint64(29))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: bytes | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles, A-Z in lower case; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(found))
    total = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mixed(total + found[i : len(found) - width + 1 + i])
    return np.unique(total)


class Bands:
    """Size bands, and the parts that a document of a band is dealt over.

    Linked sets of sizes a and b differ in at most (a + b)(1 - s)/(1 + s) shingles for a similarity s.  With
    ``spare`` parts more than that, they have more than ``spare`` parts in common.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent, self.starts = percent, [1]
        while self.starts[-1] < largest:
            self.starts.append(max(self.starts[-1] + 1, self.starts[-1] * 4 // 3))
        self.differ = [(a - 1 + (a - 1) * 100 // percent) * (100 - percent) // (100 + percent) for a in self.starts[1:]]

    def visited(self, size: int) -> range:
        """Bands where a set of this size meets those it may link with: its own, and those of smaller sets."""
        smallest = -(-size * self.percent // 100)
        return range(bisect_right(self.starts, smallest) - 1, bisect_right(self.starts, size))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Tiles of a set: in each band, its parts, but for weak ones where a strong one must be among those in common."""
        found = [np.empty(0, np.uint64)]
        upto = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(hashes))])
        for band in self.visited(len(hashes)):
            if self.differ[band]:
                spare = 1 + self.differ[band] // 12
                parts = self.differ[band] + 1 + spare
                edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
                at = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
                key = _mixed(_mixed(upto[at[1:]] - upto[at[:-1]] + np.arange(parts, dtype=np.uint64)) + np.uint64(band))
                weak = np.diff(at) < WEAK
                found.append(key if weak.sum() > spare else key[~weak])
        return np.concatenate(found)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Signature of a set: the bits that its shingles hash to, mostly several times as many bits as shingles."""
    bits = 1 << min(18, max(6, (4 * len(hashes)).bit_length()))
    marked = np.zeros(bits, bool)
    marked[(hashes & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marked).view(np.uint64)


def _matrix(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows of the shortest one's length; longer ones are folded."""
    width = min(map(len, bitmaps))
    return np.array([np.bitwise_or.reduce(m.reshape(-1, width)) for m in bitmaps])


def _near(i: int, others: np.ndarray, sizes: np.ndarray, maps: np.ndarray, percent: int) -> np.ndarray:
    """Those of the other sets that may link with set i.

    Each bit set in one bitmap only stands for at least one shingle that the other set lacks, which bounds the overlap.
    """
    differ = (sizes[others] + sizes[i]) * (100 - percent) // (100 + percent)
    return others[np.bitwise_count(maps[others] ^ maps[i]).sum(1) <= differ]


def block_links(sets: list[np.ndarray], group: np.ndarray, asks: np.ndarray, meets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect all linked pairs of an asking and a meeting set; ``group`` tells what is connected already."""
    sizes, maps, group = np.array([len(s) for s in sets]), _matrix([bitmap(s) for s in sets]), group.copy()
    links = []
    for i in np.flatnonzero(asks):
        near = _near(i, np.flatnonzero(meets & (group != group[i])), sizes, maps, percent)
        if len(near):
            other = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], other), sizes[i] - 1)
            common = np.add.reduceat(sets[i][at] == other, np.r_[0, np.cumsum(sizes[near])[:-1]], dtype=np.int64)
            near = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
            links += [(i, j) for j in near]
            group[np.isin(group, group[near])] = group[i]
    return links


def _by_block(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's rows, with their ids, groups and roles."""
    table = table.sort_by([("block", "ascending"), ("class_id", "ascending")])
    block = table.column("block").to_numpy()
    edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = table.slice(lo, hi - lo)
        yield part, *(part.column(c).to_numpy() for c in ("class_id", "joined", "asks", "meets"))


def _shard(count: int) -> Column:
    return F.pmod(F.xxhash64("block"), F.lit(groups_for(count, PER_TASK))).alias("shard")


def _promising(meetings: DataFrame, sets: DataFrame, count: int, percent: int) -> DataFrame:
    """The meetings left once bitmaps rule out links, so that whole sets travel for these only; equal blocks are kept once."""

    def compare(table: pa.Table) -> pa.Table:
        kept = [table.select(MEETING).slice(0, 0)]
        for part, _, group, asks, meets in _by_block(table):
            sizes, maps = part.column("size").to_numpy(), _matrix([np.frombuffer(m.as_py(), np.uint64) for m in part.column("bitmap")])
            asking, met = np.zeros(len(part), bool), np.zeros(len(part), bool)
            for i in np.flatnonzero(asks):
                near = _near(i, np.flatnonzero(meets & (group != group[i])), sizes, maps, percent)
                asking[i] = len(near) > 0
                met[near] = True
            part = part.select(MEETING[:3]).append_column("asks", pa.array(asking)).append_column("meets", pa.array(met))
            kept.append(part.filter(pa.array(asking | met)))
        return pa.concat_tables(kept)

    signed = meetings.join(sets.select("class_id", "size", "bitmap"), "class_id")
    left = stored(signed.groupBy(_shard(count)).applyInArrow(compare, "block long, class_id long, joined long, asks boolean, meets boolean"))
    same = [F.count("*").alias("n"), F.min("class_id").alias("least"), F.max("class_id").alias("most"), F.bit_xor(F.xxhash64("class_id", "asks", "meets")).alias("mix")]
    blocks = left.groupBy("block").agg(*same).groupBy("n", "least", "most", "mix").agg(F.min("block").alias("block"))
    return left.join(blocks.select("block"), "block")


def _compared(meetings: DataFrame, sets: DataFrame, count: int, percent: int) -> DataFrame:
    """(a, b): links found in ``meetings``, which name the sets that meet in a block."""

    def compare(table: pa.Table) -> pa.Table:
        found = []
        for part, ids, group, asks, meets in _by_block(table):
            hashes = [np.frombuffer(s.as_py(), np.uint64) for s in part.column("hashes")]
            found += [(ids[i], ids[j]) for i, j in block_links(hashes, group, asks, meets, percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return meetings.join(sets.select("class_id", "hashes"), "class_id").groupBy(_shard(count)).applyInArrow(compare, "a long, b long")


def _tiles(members: DataFrame) -> DataFrame:
    """(key, class_id, n): the members of every tile with several; of tiles with the same members, one."""
    crowded = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(crowded, "key").distinct())
    same = ["n", F.min("class_id").alias("least"), F.max("class_id").alias("most"), F.bit_xor(F.xxhash64("class_id")).alias("mix")]
    tiles = shared.groupBy("key", "n").agg(*same[1:]).groupBy("n", "least", "most", "mix").agg(F.min("key").alias("key"))
    return stored(shared.join(tiles.select("key"), "key"))


def _first_meetings(tiles: DataFrame) -> DataFrame:
    """Every member meets others in its most crowded tile; in a large one, in two differently drawn blocks."""
    best = tiles.groupBy("class_id").agg(F.max(F.struct("n", "key")).alias("best")).select("class_id", "best.*")
    blocks = F.ceil(F.col("n") / BLOCK)
    drawn = best.select("*", F.explode(F.when(blocks == 1, F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))).alias("draw"))
    block = F.xxhash64("key", "draw", F.pmod(F.xxhash64("class_id", "draw"), blocks)).alias("block")
    return drawn.select(block, "class_id", F.col("class_id").alias("joined"), F.lit(True).alias("asks"), F.lit(True).alias("meets"))


def _later_meetings(tiles: DataFrame, joined: DataFrame) -> DataFrame:
    """In tiles that still hold several groups, all members outside the largest group meet those of other groups."""
    grouped = tiles.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("joined", F.coalesce("root", "class_id"))
    sizes = joined.groupBy(F.col("root").alias("joined")).agg(F.count("*").alias("size"))
    sized = stored(grouped.join(sizes, "joined", "left").select("key", "class_id", "n", "joined", F.coalesce("size", F.lit(0)).alias("size")))
    split = sized.groupBy("key").agg(F.min("joined").alias("least"), F.max("joined").alias("most"), F.max(F.struct("size", "joined")).alias("largest"))
    open_ = sized.join(split.where("least <> most").select("key", F.col("largest.joined").alias("largest")), "key")
    asking = open_.where("joined <> largest").groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("rows"))
    placed = open_.join(asking, "key").withColumn("columns", F.ceil(F.col("n") / BLOCK))
    place = lambda name: F.pmod(F.xxhash64("class_id", F.lit(name)), F.col(name))
    others = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1)).alias(name)
    common = ["key", "class_id", "joined"]
    asks = placed.where("joined <> largest").select(*common, place("rows").alias("rows"), others("columns"), F.lit(True).alias("asks"), F.lit(False).alias("meets"))
    meets = placed.select(*common, others("rows"), place("columns").alias("columns"), F.lit(False).alias("asks"), F.lit(True).alias("meets"))
    each = asks.unionByName(meets).groupBy(F.xxhash64("key", "rows", "columns").alias("block"), "class_id", "joined")
    return each.agg(F.bool_or("asks").alias("asks"), F.bool_or("meets").alias("meets"))


def _sets_of(docs: DataFrame, tiles: DataFrame, shingle: int) -> DataFrame:
    """(class_id, size, bitmap, hashes) of the tiles' members, computed from their texts."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = _WordHashes()
            sets = [shingle_set(t.as_py(), shingle, known) for t in batch.column("text")]
            yield pa.record_batch({
                "class_id": batch.column("class_id"), "size": pa.array([len(s) for s in sets], pa.int64()),
                "bitmap": pa.array([bitmap(s).tobytes() for s in sets], pa.binary()), "hashes": pa.array([s.tobytes() for s in sets], pa.binary()),
            })

    wanted = stored(tiles.select("class_id").distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= MAX_SENT else wanted
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), F.col("text").cast("binary")).join(wanted, "class_id")
    return stored(texts.mapInArrow(compute, "class_id long, size long, bitmap binary, hashes binary").where("size > 0"))


def similar_documents(docs: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    A document's set holds its distinct shingles of ``shingle`` words; a text with fewer words is one shingle, and
    one without words has an empty set that links with nothing.  Two documents link if the intersection of their
    sets is at least ``percent`` hundredths of the union, and ``component_id`` is the smallest doc_id reachable over
    links, the document's own included.

    Shingles are told apart by 64-bit hashes.  Equal rows of ``docs`` give equal rows, rows that repeat a doc_id with
    other texts share their links, and a document without an id has no links and a null component.  Other columns
    are not read; an empty table gives no rows.
    """
    bands = Bands(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = _WordHashes()
            sizes, digests, keys = [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), shingle, known)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh128_digest(hashes.tobytes()))
                keys.append(bands.keys(hashes).view(np.int64) if len(hashes) else [])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64())),
            })

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    described = stored(texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, keys array<long>"))
    classes = described.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    first = classes.select(F.col("class_id").alias("doc_id"), "digest")
    members = described.select("doc_id", "digest", "keys").join(first, ["doc_id", "digest"], "left_semi")
    tiles = _tiles(members.select(F.explode("keys").alias("key"), F.col("doc_id").alias("class_id")))

    sets = _sets_of(docs, tiles, shingle)
    count = tiles.count()
    links = stored(_compared(_first_meetings(tiles), sets, count, percent))
    later = _promising(_later_meetings(tiles, connected_components(links)), sets, count, percent)
    later = _compared(later, sets, count, percent)
    joined = connected_components(stored(links.union(later)))

    named = classes.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left").select("digest", F.coalesce("root", "class_id").alias("component_id"))
    out = described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"))
