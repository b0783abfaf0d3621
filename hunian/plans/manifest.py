"""Crawl manifest checks: delivered lines, landed rows, late lines, daily throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.plans.crawl import distinct_lines


def _micros_between(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def batch_reconciliation(batches: DataFrame, raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Each manifest file against its delivered lines and landed rows, with a verdict."""
    per_line = raw.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("c"))
    delivered = per_line.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_lines"),
                                                 F.max("c").alias("deliveries"))
    landed = landing.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    j = (batches.select("batch_id", "status", "rows_reported")
         .join(delivered, "batch_id", "left").join(landed, "batch_id", "left"))
    raw_lines = F.coalesce("raw_lines", F.lit(0))
    landed_rows = F.coalesce("landed_rows", F.lit(0))
    verdict = (F.when(F.col("status") == "failed", "failed")
               .when((raw_lines == 0) & (landed_rows == 0), "missing")
               .when((raw_lines > 0) & F.coalesce(F.col("rows_reported") > raw_lines, F.lit(False)), "short")
               .otherwise("ok"))
    return j.select("batch_id", "status", "rows_reported", raw_lines.alias("raw_lines"),
                    F.coalesce("deliveries", F.lit(0)).alias("deliveries"), landed_rows.alias("landed_rows"),
                    verdict.alias("verdict"))


def late_rows_report(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delivered file: lines, lines fetched before its crawl started, and the greatest lead in hours."""
    lines = distinct_lines(raw).select("batch_id", "fetched_at")
    starts = batches.select("batch_id", "started_at")
    j = lines.join(starts, "batch_id", "left")
    late = F.coalesce(F.col("fetched_at") < F.col("started_at"), F.lit(False))
    hours = _micros_between("fetched_at", "started_at") / 3.6e9
    return j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_late"),
        F.max(F.when(late, hours)).alias("max_late_hours"))


def crawl_throughput_daily(batches: DataFrame) -> DataFrame:
    """Files, failures, pages, reported lines and mean crawl minutes per start day."""
    minutes = _micros_between("started_at", "finished_at") / 6e7
    return batches.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("long").alias("n_failed"),
        F.sum(F.when(F.col("status") == "partial", 1).otherwise(0)).cast("long").alias("n_partial"),
        F.sum("pages").alias("pages"),
        F.sum("rows_reported").alias("rows_reported"),
        F.avg(F.when(F.col("finished_at").isNotNull(), minutes)).alias("mean_minutes"))
