"""Exact, interpolated group medians for groups of any size.

``median`` merges a group's distinct values in one task, which for near-unique
values such as a price per square metre is the whole group.  Here each group's
value range is cut into narrow slices.  Their row counts tell which slices hold
the middle ranks, and only the values in those are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hunian.operators.attach import attach_groups

# Slices per doubling of a value, and the slices of NULL and NaN at either end.
SLICES_PER_DOUBLING = 1024
NULL_SLICE, NAN_SLICE = -(1 << 62), 1 << 62


def _slice(v: Column) -> Column:
    """A whole number that never falls as the value grows."""
    place = F.floor(F.signum(v) * F.log2(F.abs(v) + 1) * SLICES_PER_DOUBLING)
    return F.when(v.isNull(), F.lit(NULL_SLICE)).when(F.isnan(v), F.lit(NAN_SLICE)).otherwise(place)


def group_median(df: DataFrame, keys: Sequence[str], value: str | Column,
                 name: str = "median", count_name: str | None = "n_rows",
                 drop_null_keys: bool = True) -> DataFrame:
    """One row per key with the interpolated median of non-null ``value`` and a row count.

    A group without a value has a NULL median.  NULL keys are left out, or
    equal each other if ``drop_null_keys`` is false.
    """
    rows = df.select(*keys, (F.col(value) if isinstance(value, str) else value).cast("double").alias("_v"))
    if drop_null_keys:
        for k in keys:
            rows = rows.filter(F.col(k).isNotNull())
    # One struct as the key, since equal structs may hold NULLs.
    counted = rows.groupBy(F.struct(*keys).alias("_key"), _slice(F.col("_v")).alias("_slice"), "_v").agg(
        F.count(F.lit(1)).alias("_n"))

    group = Window.partitionBy("_key")
    slices = counted.groupBy("_key", "_slice").agg(F.sum("_n").alias("_rows")).withColumn(
        "_values", F.when(F.col("_slice") > NULL_SLICE, F.col("_rows")).otherwise(0))
    upto = F.sum("_values").over(group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0))
    placed = slices.select("_key", "_slice", upto.alias("_last"), (upto - F.col("_values")).alias("_before"),
                           F.sum("_values").over(group).alias("_total"), F.sum("_rows").over(group).alias("_count"))
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = placed.filter((F.col("_last") >= low) & (F.col("_before") < high))

    within = Window.partitionBy("_key", "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.join(middle, ["_key", "_slice"]).withColumn("_rank", F.col("_before") + F.sum("_n").over(within))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_rank") >= rank, F.col("_v")))

    medians = ranked.groupBy("_key").agg((at(low) * 0.5 + at(high) * 0.5).alias(name), F.max("_count").alias("_count"))
    counts = [F.col("_count").alias(count_name)] if count_name else []
    return medians.select(*[F.col("_key")[k].alias(k) for k in keys], name, *counts)


def add_median(summary: DataFrame, rows: DataFrame, keys: Sequence[str], value: str | Column, name: str) -> DataFrame:
    """``summary``, one row per key of ``rows``, with the median of ``value`` of that key's rows."""
    medians = group_median(rows, keys, value, name=name, count_name=None, drop_null_keys=False)
    cond = [summary[k].eqNullSafe(medians[k]) for k in keys]
    return summary.join(medians, cond, "left").select(summary["*"], medians[name])


def median_or_own(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Give every row the median of ``value`` over its key group; a NULL key keeps its own value."""
    joined = attach_groups(df, group_median(df, keys, value, name="_median", count_name=None), keys)
    any_null = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    return joined.withColumn(name, F.when(any_null, F.col(value).cast("double")).otherwise(F.col("_median"))).drop("_median")
