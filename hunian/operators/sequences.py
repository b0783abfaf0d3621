"""Previous row, next row and position within ordered groups, for groups of any size.

A window partitioned by the group key sorts each group in one task, so one
key holding a large share of the rows becomes one long task.  Here rows are
range-partitioned on ``(key, order)``: a large group spans many partitions
(slices).  Each slice computes its neighbours and positions locally; a small
table with one row per (key, slice) — its first row, last row and row count —
supplies the neighbour across a slice boundary and the position offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_context(df: DataFrame, keys: str | Sequence[str], order: Sequence[str], cols: Sequence[str],
                     running: Sequence[str] = ()) -> DataFrame:
    """Add ``_prev`` and ``_next`` (structs of ``cols`` from the neighbouring rows of the same key,
    NULL at the ends), ``_pos`` (1-based position within the key) and, for each column in
    ``running``, ``_sum_<column>``: its running total up to and including the row.

    Rows tied in ``order`` get distinct positions in an unspecified order, so
    ties should be exact copies.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = list(order)
    # Stored, since both uses below must see the same slices; recomputed ranges may differ.
    ranged = df.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(o) for o in order])
    slices = ranged.groupBy(*keys, "_slice").agg(
        F.min_by(payload, ordering).alias("_head"), F.max_by(payload, ordering).alias("_tail"),
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_slice_sum_{c}") for c in running])
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select(
        *keys, "_slice",
        F.lag("_tail").over(by_slice).alias("_carry_prev"),
        F.lead("_head").over(by_slice).alias("_carry_next"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_slice_sum_{c}").over(before), F.lit(0)).alias(f"_carry_sum_{c}") for c in running])
    local = Window.partitionBy(*keys, "_slice").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.select(
        "*", F.row_number().over(local).alias("_n"), F.lag(payload).over(local).alias("_lp"),
        F.lead(payload).over(local).alias("_ln"), *[F.sum(c).over(upto).alias(f"_local_sum_{c}") for c in running])
    joined = with_local.join(carry, [*keys, "_slice"])
    out = (joined.withColumn("_prev", F.when(F.col("_n") == 1, F.col("_carry_prev")).otherwise(F.col("_lp")))
           .withColumn("_next", F.coalesce(F.col("_ln"), F.col("_carry_next")))
           .withColumn("_pos", (F.col("_n") + F.col("_offset")).cast("long")))
    for c in running:
        out = out.withColumn(f"_sum_{c}", F.col(f"_local_sum_{c}") + F.col(f"_carry_sum_{c}"))
    helpers = ["_slice", "_n", "_lp", "_ln", "_carry_prev", "_carry_next", "_offset"]
    helpers += [f"_local_sum_{c}" for c in running] + [f"_carry_sum_{c}" for c in running]
    return out.drop(*helpers)


def differs_from_previous(cols: Sequence[str]) -> Column:
    """True on a key's first row and wherever a column differs (NULLs equal) from the previous row."""
    diff = F.col("_prev").isNull()
    for c in cols:
        diff = diff | ~F.col(c).eqNullSafe(F.col("_prev")[c])
    return diff


def fill_forward(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], filled_name: str) -> DataFrame:
    """Fill each NULL of ``cols`` with the column's latest earlier value of the same key, however long ago.

    ``filled_name`` counts the columns filled in a row.  Rows with a NULL key stay as they are.  ``order`` has no ties.
    """
    ranged = df.filter(F.col(key).isNotNull()).repartitionByRange(key, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(key, "_slice").orderBy(*order)
    known = ranged.select("*", *[F.last(c, ignorenulls=True).over(within).alias(f"_known_{c}") for c in cols])
    # What a slice ends with carries into the later slices of its key.  Only a key cut by a slice's edge has any, at most one per edge.
    cut = ranged.groupBy(key).agg(F.min("_slice").alias("_from"), F.max("_slice").alias("_to")).where("_from < _to").select(key)
    ends = ranged.join(F.broadcast(cut), key, "left_semi").groupBy(key, "_slice").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_end_{c}") for c in cols])
    slices = Window.partitionBy(key).orderBy("_slice")
    before = slices.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_slice", F.row_number().over(slices).alias("_nth"),
                          *[F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_carried_{c}") for c in cols])
    joined = known.join(F.broadcast(carried.filter("_nth > 1")), [key, "_slice"], "left")
    values = {c: F.coalesce(F.col(f"_known_{c}"), F.col(f"_carried_{c}")) for c in cols}
    filled = sum((F.col(c).isNull() & v.isNotNull()).cast("int") for c, v in values.items()).alias(filled_name)
    out = joined.select(*[values[c].alias(c) if c in values else F.col(c) for c in df.columns], filled)
    return out.unionByName(df.filter(F.col(key).isNull()).withColumn(filled_name, F.lit(0)))
