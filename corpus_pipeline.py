"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table that is stored and
reread as the next one's documents, so a lost executor costs part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hunian.llm import mixing, packing, passages, simhash, toxicity
from hunian.llm.jobs import tokenizer_path
from hunian.session import fresh_location
from hunian.sources.tables import read_table


def _with_lengths(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < model.threshold).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those left without words go."""
    cleaned = passages.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return _with_lengths(cleaned.select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources mixed to their target weights."""
    return _with_lengths(mixing.mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces placed in sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
