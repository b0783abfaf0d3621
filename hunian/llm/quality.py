"""Quality rules: lines that recur across a host's documents, and repetition within a document.

Menus, notices and other boilerplate recur on many pages of a host.  Lines found
in more of its documents than the limits allow are taken out, and a document
that is mostly made of them is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.llm.texts import stored, words

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_SPACES = re.compile(r"[ \t-\r]")
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Limits:
    """A line goes if more than ``documents`` different documents of its host and more than ``share`` of them
    have it; a document goes if less than ``left`` of its words stay."""

    documents: int = 10
    share: float = 0.002
    left: float = 0.5
    fewest_words: int = 10
    most_repeated_percent: int = 20


def normalise(line: str) -> str:
    """Lower case, digits as 0, single spaces."""
    return re.sub(r"\d", "0", b" ".join(words(line)).decode().lower())


def repeated_words(found: list[bytes], window: int = 5) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    if len(found) <= window:
        return 0
    names: dict[bytes, int] = {}
    ids = np.array([names.setdefault(w, len(names) + 1) for w in found], np.uint64)
    count = len(ids) - window + 1
    key = ids[:count].copy()
    for i in range(1, window):
        key = (key ^ (key >> np.uint64(31))) * _STEP + ids[i : i + count]
    _, of, n = np.unique(key, return_inverse=True, return_counts=True)
    edge = np.zeros(len(ids) + 1, np.int64)
    edge[:count] += n[of] > 1
    edge[window:] -= n[of] > 1
    return int((edge.cumsum()[:-1] > 0).sum())


def measure(text: str | None) -> dict:
    """Counts of one text, and its lines: the hash and number of words of each line that has a word."""
    text = text or ""
    found = words(text)
    lines = [x for x in text.split("\n") if words(x)]
    return {
        "n_words": len(found),
        "word_chars": len(text) - len(_SPACES.findall(text)),
        "n_symbols": len(_SYMBOLS.findall(text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(found),
        "content": xxhash.xxh64_intdigest(text) - 2**63,
        "lines": [{"line": xxhash.xxh64_intdigest(normalise(x)) - 2**63, "words": len(words(x))} for x in lines],
    }


_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_KIND = pa.struct(
    [(c.split()[0], pa.int64()) for c in _COUNTS.split(", ")]
    + [("content", pa.int64()), ("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())])))]
)


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source) and the counts and lines of ``measure``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                found = pa.array([measure(t.as_py()) for t in part.column("text")], _KIND)
                yield pa.record_batch([part.column("doc_id"), part.column("source"), *found.flatten()], names=["doc_id", "source", *_KIND.names])

    schema = f"doc_id long, source string, {_COUNTS}, content long, lines array<struct<line: bigint, words: bigint>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(compute, schema)


def frequent_lines(found: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(host, line) of the lines above the limits; exact copies of a document count once."""
    host = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("host")
    lines = found.select(host, "content", F.explode("lines.line").alias("line")).distinct()
    sizes = found.select(host, "content").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > limits.documents)
    return counts.join(sizes, "host").where(F.col("n") > limits.share * F.col("documents")).select("host", "line")


def judge_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(doc_id, the counts, n_frequent_words, base_failed, kept) for every document.

    ``base_failed`` marks texts with fewer than ten words or more than a fifth of them in repeated windows;
    ``kept`` is false for these and for documents that the frequent lines leave depleted.  ``source`` is the
    host; null is a host of its own.  A null text has no words.  Needs unique ids.
    """
    found = stored(measured(docs))
    host = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("host")
    lines = found.select("doc_id", host, F.explode("lines").alias("of")).select("doc_id", "host", "of.line", "of.words")
    lost = lines.join(frequent_lines(found, limits), ["host", "line"]).groupBy("doc_id").agg(F.sum("words").alias("n_frequent_words"))
    failed = (F.col("n_words") < limits.fewest_words) | (100 * F.col("n_repeat_words") > limits.most_repeated_percent * F.col("n_words"))
    gone = F.coalesce("n_frequent_words", F.lit(0))
    judged = found.drop("source", "content", "lines").join(lost, "doc_id", "left").withColumn("n_frequent_words", gone)
    enough = F.col("n_words") - F.col("n_frequent_words") >= limits.left * F.col("n_words")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & enough)


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that ``judge_quality`` keeps, without their frequent lines."""
    found = stored(measured(docs))
    host = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("host")
    lines = found.select("doc_id", host, F.explode("lines.line").alias("line")).distinct()
    lost = lines.join(frequent_lines(found, limits), ["host", "line"]).groupBy("doc_id").agg(F.collect_list("line").alias("_lines"))
    kept = judge_quality(docs, limits).where("kept").select("doc_id")

    def strip(texts, lines):
        keep = lambda x, gone: not words(x) or xxhash.xxh64_intdigest(normalise(x)) - 2**63 not in gone
        return texts.combine(lines, lambda t, gone: t if gone is None else "\n".join(x for x in t.split("\n") if keep(x, set(gone))))

    stripped = F.pandas_udf(strip, "string")("text", "_lines")
    return docs.join(kept, "doc_id").join(lost, "doc_id", "left").withColumn("text", stripped).select(*docs.columns)
