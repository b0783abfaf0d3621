"""Long/wide reshaping of specification pairs.

With the 29 attribute names known up front, widening is a projection: each
column looks up the first pair with its key, so a batch is widened in one
narrow stage with no shuffle and no pivot job to discover keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.config import ATTRIBUTE_COLUMNS
from hunian.functions.specs import (
    attribute_columns,
    attribute_map,
    normalised_keys,
    pair_keys,
    pair_values,
    spec_pairs,
)


def drop_repeated_headers(df: DataFrame, column: str = "spesifikasi") -> DataFrame:
    """Drop crawl lines that repeat the file header; NULL values are kept."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(column)))


def with_pairs(df: DataFrame, spec: str = "spesifikasi") -> DataFrame:
    """Add ``_keys`` (normalised), ``_raw_keys`` and ``_vals`` arrays; NULL for unreadable lists."""
    paired = df.withColumn("_pairs", spec_pairs(spec))
    return (paired.withColumn("_raw_keys", pair_keys(F.col("_pairs")))
            .withColumn("_vals", pair_values(F.col("_pairs")))
            .withColumn("_keys", normalised_keys(F.col("_raw_keys")))
            .drop("_pairs"))


def widen_pairs(df: DataFrame, keep: Sequence[str], spec: str = "spesifikasi",
                names: tuple[str, ...] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """``keep`` columns followed by one column per attribute name, first pair winning."""
    paired = with_pairs(df, spec)
    return paired.select(*keep, *attribute_columns(F.col("_keys"), F.col("_vals"), names))


def explode_pairs(df: DataFrame, keep: Sequence[str], spec: str = "spesifikasi") -> DataFrame:
    """One row per pair with its 0-based position, raw key and value."""
    paired = with_pairs(df, spec)
    zipped = F.arrays_zip(F.col("_raw_keys").alias("k"), F.col("_vals").alias("v"))
    return (paired.select(*keep, F.posexplode(zipped).alias("pos", "kv"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    F.col("kv.k").alias("spec_key"), F.col("kv.v").alias("spec_value")))


def pairs_as_map(df: DataFrame, keep: Sequence[str], spec: str = "spesifikasi") -> DataFrame:
    """Every normalised key mapped to its first value, and the number of pairs."""
    paired = with_pairs(df, spec)
    return paired.select(*keep, attribute_map(F.col("_keys"), F.col("_vals")).alias("attrs"),
                         F.when(F.col("_keys").isNotNull(), F.size("_keys")).alias("n_pairs"))


def pivot_attributes(long: DataFrame, ids: Sequence[str], key: str = "spec_key", value: str = "spec_value",
                     pos: str = "pos", keys: Sequence[str] | None = None) -> DataFrame:
    """Long pairs to one column per key, the first pair by position winning; absent keys are NULL.

    Without ``keys`` Spark first runs a job to find them (sorted); pass the
    known names to skip it and fix the column set.
    """
    grouped = long.groupBy(*ids)
    pivoted = grouped.pivot(key, list(keys)) if keys is not None else grouped.pivot(key)
    return pivoted.agg(F.min_by(value, pos))


def attach_attributes(base: DataFrame, attrs: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Align base columns and pivoted attributes one-to-one by id; rows missing on either side stay."""
    return base.join(attrs, list(ids), "full")
