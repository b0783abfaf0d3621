"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so a batch of inserts, deletes and revised counts only adds its
signed differences; the corpus is never counted again.  A batch is committed
whole under its name, once: repeating it, also after a failure, changes nothing.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hunian.llm.packing import encode
from hunian.sources.snapshot import committed_versions, publish

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for every document; a null or empty text has none."""
    version = os.path.splitext(os.path.basename(tokenizer_path))[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pa.array([len(encode(t.as_py(), tokenizer_path)) for t in batch.column("text")], pa.int64())
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "source", "lang")), n], names=["doc_id", "source", "lang", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    counted = texts.mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add documents."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take documents out, as they were counted when they came in."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from old to new counts of the same documents, also where source or language changed."""
    return deletes(before).unionByName(inserts(after))


def commit(changes: DataFrame, root: str, batch: str) -> bool:
    """Add a batch of changes to the rollup at ``root``; false, without effect, if it holds the batch already."""
    spark = changes.sparkSession
    held = _committed(spark, root)
    if held is not None and held.where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    publish(sums.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens"), root, ["batch", "attempt", *KEYS, "documents", "tokens"])
    return True


def _committed(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(*(f"{root}/{v}" for v in versions)) if versions else None


def totals(spark: SparkSession, root: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches; keys whose documents are all gone are left out.

    Where two jobs committed the same batch at once, the first counts.
    """
    held = _committed(spark, root)
    if held is None:
        raise FileNotFoundError(f"no batch committed under {root}")
    first = F.min("attempt").over(Window.partitionBy("batch"))
    once = held.withColumn("_first", first).where(F.col("attempt") == F.col("_first"))
    sums = once.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
