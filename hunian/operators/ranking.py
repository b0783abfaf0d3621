"""Exact ranks within groups without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, value: str, rank: str = "rank", size: str = "n") -> DataFrame:
    """Add ``rank`` (1 + rows of the group with a smaller value; ties share it) and the group ``size``.

    Rows are range-partitioned on ``(group, value)``, so a large group spans
    many partitions and equal values share one.  Each partition ranks its own
    slice; the rows of the same group in earlier partitions, counted in a
    small per-(partition, group) table, are added as an offset.
    """
    # Stored, since both uses below must see the same parts; recomputed ranges may differ.
    ranged = df.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    slices = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy("_part")
    offsets = slices.select(
        group, "_part",
        F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(group)).alias(size))
    local = Window.partitionBy(group, "_part").orderBy(value)
    ranked = ranged.withColumn("_local", F.rank().over(local))
    joined = ranked.join(offsets, [group, "_part"])
    return joined.withColumn(rank, (F.col("_local") + F.col("_offset")).cast("long")).drop("_part", "_local", "_offset")
