"""Medians over a sliding window of days, without copying rows into every window.

Days are grouped into ranges of one, two, four and more days, each with a count per
distinct value.  A window is put together from the few ranges that cover it exactly, so
its work depends on how many distinct values it has, not on how many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def covering_ranges(last: Column, days: int) -> Column:
    """The ranges (level, place) that make up the ``days`` days up to day number ``last``; a range of a level has 2^level days."""
    low, high, found = last - (days - 1), last + 1, []
    for level in range(days.bit_length()):
        found.append(F.when((low < high) & (low % 2 != 0), F.struct(F.lit(level).alias("level"), low.alias("place"))))
        low = F.shiftright(low + 1, 1)
        found.append(F.when((low * 2 < high) & (high % 2 != 0), F.struct(F.lit(level).alias("level"), (high - 1).alias("place"))))
        high = F.shiftright(high, 1)
    return F.array_compact(F.array(*found))


def rolling_median(rows: DataFrame, group: str, day: str, value: str, days: int) -> DataFrame:
    """(day, group, n_rows, median): for every day up to the last of all rows, each group's interpolated median over the ``days`` days up to it.

    A group has no row for days whose window holds none of its rows.  NULLs in any of the three columns are left out.
    """
    counted = rows.dropna(subset=[group, day, value]).groupBy(group, F.unix_date(day).alias("_day"), F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n")).checkpoint()
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.shiftright("_day", i).alias("place")) for i in range(days.bit_length())]))
    ranges = counted.select(group, levels.alias("_range"), "_value", "_n").groupBy(group, "_range", "_value").agg(F.sum("_n").alias("_n"))
    last = counted.agg(F.max("_day")).first()[0] or 0
    spans = counted.groupBy(group).agg(F.min("_day").alias("_from"), F.least(F.max("_day") + days - 1, F.lit(last)).alias("_to"))
    windows = spans.select(group, F.explode(F.sequence("_from", "_to")).alias("_day"))
    merged = windows.select("*", F.explode(covering_ranges(F.col("_day"), days)).alias("_range")).join(ranges, [group, "_range"])
    values = merged.groupBy(group, "_day", "_value").agg(F.sum("_n").alias("_n"))
    window = Window.partitionBy(group, "_day")
    ranked = values.select("*", F.sum("_n").over(window.orderBy("_value")).alias("_upto"), F.sum("_n").over(window).alias("_total"))
    at = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_value"))).cast("double")
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    return ranked.groupBy(F.date_from_unix_date("_day").alias("day"), group).agg(
        F.sum("_n").alias("n_rows"), ((at(low) + at(high)) / 2).alias("median"))
