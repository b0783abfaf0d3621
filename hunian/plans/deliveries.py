"""A landing table that grows delivery by delivery.

Every run lands the crawl files delivered since the last one.  A file with
specification keys outside the landing layout is refused whole, and a file
delivered again replaces its earlier rows.  Two append-only tables hold the
state: ``rows``, the widened lines, and ``handled``, one row per delivery with
its verdict.  ``handled`` is written last and names the run that wrote the rows,
so rows of a run that failed halfway are never seen, and the next run lands
those deliveries again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hunian.config import ATTRIBUTE_COLUMNS, LANDING_COLUMNS, LISTING_COLUMNS
from hunian.operators.reshape import drop_repeated_headers, with_pairs
from hunian.plans.crawl import widen_listings
from hunian.sources.snapshot import committed_versions, publish

HANDLED = ["delivery_id", "batch_id", "delivered_at", "n_lines", "unknown_keys", "refused", "run"]


def _all_versions(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    return spark.read.parquet(*(f"{root}/{v}" for v in versions)) if versions else None


def handled_deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    """Each delivery handled so far, with its lines, unknown keys and verdict; None before the first run.

    Where two runs handled a delivery at once, one of them counts.
    """
    log = _all_versions(spark, f"{root}/handled")
    if log is None:
        return None
    first = log.groupBy("delivery_id").agg(F.min_by(F.struct(*HANDLED), "run").alias("_h"))
    return first.select("_h.*")


def judge_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines and unknown keys of each delivery; without lines, or with unknown keys, it is refused."""
    known = F.array(*[F.lit(c) for c in ATTRIBUTE_COLUMNS])
    keys = with_pairs(lines).select("delivery_id", "line_no", F.array_except("_keys", known).alias("_unknown"))
    found = keys.select("delivery_id", "line_no", F.explode_outer("_unknown").alias("_key")).groupBy("delivery_id").agg(
        F.count_distinct("line_no").alias("n_lines"), F.array_sort(F.collect_set("_key")).alias("unknown_keys"))
    judged = deliveries.join(found, "delivery_id", "left")
    return judged.select(
        "delivery_id", "batch_id", "delivered_at",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("unknown_keys", F.array().cast("array<string>")).alias("unknown_keys"),
        (F.col("n_lines").isNull() | (F.size("unknown_keys") > 0)).alias("refused"))


def standing_deliveries(handled: DataFrame) -> DataFrame:
    """(delivery_id, run) of each file's last accepted delivery."""
    last = handled.where(~F.col("refused")).groupBy("batch_id").agg(
        F.max_by(F.struct("delivery_id", "run"), F.struct("delivered_at", "delivery_id")).alias("_last"))
    return last.select("_last.*")


def landed_deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    """Landing rows of the standing deliveries; None before the first run."""
    handled = handled_deliveries(spark, root)
    if handled is None:
        return None
    rows = _all_versions(spark, f"{root}/rows")
    return rows.join(standing_deliveries(handled), ["delivery_id", "run"], "left_semi").select(*LANDING_COLUMNS)


def landing_table(landing: DataFrame, root: str) -> DataFrame:
    """``landing`` followed by all that was delivered to ``root``."""
    added = landed_deliveries(landing.sparkSession, root)
    base = landing.select(*LANDING_COLUMNS)
    return base if added is None else base.unionByName(added)


def land_deliveries(landing: DataFrame, deliveries: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Land the deliveries that ``root`` has not handled yet; return the landing table after it.

    Added rows get ``ingest_seq`` above all existing ones, in order of delivery and line.
    Repeated rows of ``deliveries`` and repeated lines count once.
    """
    spark = landing.sparkSession
    handled = handled_deliveries(spark, root)
    new = deliveries.select("delivery_id", "batch_id", "delivered_at").dropDuplicates(["delivery_id"])
    if handled is not None:
        new = new.join(handled, "delivery_id", "left_anti")
    if new.isEmpty():
        return landing_table(landing, root)

    run = uuid.uuid4().hex
    fresh = drop_repeated_headers(lines).join(new, "delivery_id", "left_semi").dropDuplicates(["delivery_id", "line_no"])
    judged = judge_deliveries(new, fresh).withColumn("run", F.lit(run)).checkpoint()
    every = judged if handled is None else judged.unionByName(handled)
    standing = standing_deliveries(every).where(F.col("run") == run).select("delivery_id")
    accepted = fresh.join(judged.select("delivery_id", "batch_id", "delivered_at").join(standing, "delivery_id"), "delivery_id")
    order = ["delivered_at", "delivery_id", "line_no"]
    ordered = widen_listings(accepted.repartitionByRange(*order).sortWithinPartitions(*order), extra=("delivered_at", "delivery_id"))
    top = landing_table(landing, root).agg(F.max("ingest_seq")).first()[0] or 0
    rows = ordered.select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("ingest_seq"),
        "batch_id", F.col("delivered_at").alias("loaded_at"), *LISTING_COLUMNS, "delivery_id", F.lit(run).alias("run"))
    publish(rows, f"{root}/rows", [*LANDING_COLUMNS, "delivery_id", "run"])
    publish(judged.select(*HANDLED), f"{root}/handled", HANDLED)
    return landing_table(landing, root)
