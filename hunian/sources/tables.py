"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING = "landing_listings"
RAW = "raw_listings"
BATCHES = "crawl_batches"
PREDICTIONS = "price_predictions"
DELIVERIES = "deliveries"
DELIVERED_LINES = "delivered_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; projections and filters applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BATCHES)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTIONS)
