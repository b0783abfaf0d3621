"""Corpus jobs: each takes (spark, data_dir) and returns its whole result over the tables in that folder."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hunian.llm import (
    centroids,
    filter_audit,
    jaccard,
    language,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    simhash,
    token_counts,
    toxicity,
    urls,
)
from hunian.llm.texts import fold
from hunian.session import fresh_location
from hunian.sources.tables import read_table

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version, from a rollup that takes the corpus as its first batch."""
    root = fresh_location(spark, "token-counts")
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())
    token_counts.commit(token_counts.inserts(counts), root, "documents")
    return token_counts.totals(spark, root)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by models that never saw the labels of the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(read_table(spark, data_dir, "labels")))
    scored = toxicity.score_toxicity(docs, model)
    predicted = (F.col("toxicity") >= model.threshold).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("toxicity").alias("score"), predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    docs = passages.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.pandas_udf(lambda texts: pd.Series([passages.digest(t) for t in texts], dtype="object"), "string")
    return docs.select("doc_id", "n_words", "n_removed", digest("text").alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles that never saw the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    named = language.identify_languages(docs.drop("lang"), language.fit_profiles(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("source")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector of the table, and how tight the clusters are."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order they may run in."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document whose word shingles nearly equal those of others."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))
