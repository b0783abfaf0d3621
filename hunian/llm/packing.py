"""Packing documents into fixed-length token sequences by a plan over lengths.

Best fit only looks at lengths, so the plan is made from the number of pieces of
each length: at most ``capacity`` counts, whatever the size of the corpus.  It
says which sequences and offsets the first, second, ... piece of each length
takes; every piece then finds its slot by its rank among those of its length.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hunian.llm.texts import stored

CAPACITY = 2048
#: Slices into which the pieces of one length are dealt for ranking.
SLICES = 1024
SEPARATOR = 0
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it can be printed, else the next from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json``, run by tiktoken: the same ids in a fraction of the time."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str | None, path: str) -> np.ndarray:
    return tokenizer(path).encode_to_numpy(text, allowed_special="all") if text else np.empty(0, np.uint32)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and a closing separator, cut where they exceed the capacity.

    The first piece takes the remainder, the others are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py(), tokenizer_path), SEPARATOR).astype("<u4")
                ends = np.arange((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for i, (start, end) in enumerate(zip([0, *ends], ends)):
                    found.append((doc, i, int(start), int(end - start), zlib.crc32(ids[start:end].tobytes())))
            if found:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` (pieces per length).

    Returns runs of slots (length, first rank, pieces, first sequence, offset): piece
    ``rank`` of the length goes to ``first sequence + rank - first rank``.  Sequences with the
    same room are kept as ranges, so the work depends on the number of lengths only.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for free in [*sorted(r for r in room if r >= length), capacity]:
            # A sequence that has taken a piece is the tightest fit for the next one, until none fits.
            each = free // length
            while left and (room[free] or free == capacity):
                wanted, filled = max(1, left // each), min(each, left)
                if free == capacity:
                    first, n = opened, wanted
                    opened += n
                else:
                    first, n = room[free].pop()
                now = min(n, wanted)
                if now < n:
                    room[free].append((first + now, n - now))
                for i in range(filled):
                    slots.append((length, rank, now, first, capacity - free + i * length))
                    rank += now
                left -= now * filled
                room[free - filled * length].append((first, now))
    return slots


def pack(found: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces: sequences of at most ``capacity`` tokens without gaps.

    ``found`` has doc_id, piece and length and is read more than once, so store it first.  Equal rows take
    separate slots.
    """
    slice_ = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)).alias("_slice")
    dealt = found.select("*", slice_)
    totals = stored(dealt.groupBy("length", "_slice").agg(F.count("*").alias("n")))
    counts = {r.length: r.n for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = found.sparkSession.createDataFrame(
        plan(counts, capacity), "length long, first long, n long, first_sequence long, offset long"
    )
    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("length", "_slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(order) - 1).join(before, ["length", "_slice"])
    rank = F.col("_rank") + F.col("_before")
    placed = ranked.withColumn("_rank", rank).join(F.broadcast(slots), "length").where("_rank >= first and _rank < first + n")
    sequence = F.col("first_sequence") + F.col("_rank") - F.col("first")
    return placed.select(*found.columns, sequence.alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document; see ``pieces`` and ``pack``.  A null or empty text is a document of one separator."""
    return pack(stored(pieces(docs, tokenizer_path, capacity)), capacity)
