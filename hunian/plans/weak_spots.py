"""Where a price model fails: the kinds of houses with the greatest mean error.

A kind names a value for some of the attributes.  One that holds a value shared by too
few rows is itself too small to matter, so such values are dropped first.  At most
1 / ``least_share`` values of each attribute are left, and the combinations are counted
over sums per kind, not over scored rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hunian.config import LISTING_COLUMNS
from hunian.operators.dedupe import first_per_key
from hunian.plans.listings import typed_listing

ATTRIBUTES = ("kecamatan", "furnishing", "daya", "lb_from", "lt_from")


def house_kinds(landing: DataFrame, area_step: int = 50) -> DataFrame:
    """(id_iklan, *ATTRIBUTES) of every advert's first landed row; areas are rounded down to a multiple of ``area_step``."""
    first = first_per_key(landing.select("ingest_seq", *LISTING_COLUMNS), ["id_iklan"], ["ingest_seq"]).select(*typed_listing())
    step = lambda area: (F.floor(F.col(area) / area_step) * area_step).cast("long").alias(f"{area}_from")
    return first.select("id_iklan", "kecamatan", "furnishing", "daya", step("lb"), step("lt"))


def relative_errors(scored: DataFrame) -> DataFrame:
    """(dataset, id_iklan, error) of scored rows with a price above 0 and a prediction."""
    target, prediction = F.col("target"), F.col("prediction")
    known = (target > 0) & ~F.isnan(target) & prediction.isNotNull() & ~F.isnan(prediction)
    return scored.where(known).select("dataset", "id_iklan", (F.abs(prediction - target) / target).alias("error"))


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("error").alias("error"))


def _enough(least_share: float) -> Column:
    return F.col("n") >= F.lit(least_share) * F.col("rows")


def worst_groups(rows: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, most: int = 10, least_share: float = 0.01) -> DataFrame:
    """(dataset, rank, *attributes, n, mape): the ``most`` groups of each dataset with the greatest mean ``error``.

    ``rows`` has dataset, error and the attributes.  A group is one non-null value for each of some attributes, the
    others being null in the result; those with less than ``least_share`` of a dataset's rows are ignored.
    Ties go to fewer attributes, then to smaller values, nulls first.
    """
    cells = _sums(rows.select("dataset", *attributes, F.lit(1).alias("n"), "error"), "dataset", *attributes)
    totals = cells.groupBy("dataset").agg(F.sum("n").alias("rows"))
    common = cells.join(F.broadcast(totals), "dataset")
    for name in attributes:
        values = cells.where(F.col(name).isNotNull()).groupBy("dataset", name).agg(F.sum("n").alias("n")).join(totals, "dataset")
        values = values.where(_enough(least_share)).select("dataset", name, F.lit(True).alias(f"_{name}"))
        common = common.join(F.broadcast(values), ["dataset", name], "left")
    kept = [F.when(F.col(f"_{name}"), F.col(name)).alias(name) for name in attributes]
    common = _sums(common.select("dataset", "rows", *kept, "n", "error"), "dataset", "rows", *attributes)

    named = [set(chosen) for size in range(1, len(attributes) + 1) for chosen in combinations(attributes, size)]
    group = lambda chosen: F.when(
        reduce(Column.__and__, [F.col(a).isNotNull() for a in attributes if a in chosen]),
        F.struct(F.lit(len(chosen)).alias("size"), *(F.when(F.lit(a in chosen), F.col(a)).alias(a) for a in attributes)),
    )
    groups = common.select("dataset", "rows", "n", "error", F.explode(F.array_compact(F.array(*map(group, named)))).alias("g"))
    groups = _sums(groups.select("dataset", "rows", "n", "error", "g.*"), "dataset", "rows", "size", *attributes)
    groups = groups.where(_enough(least_share)).withColumn("mape", F.round(F.col("error") / F.col("n"), 6))
    order = [F.desc("mape"), "size", *(F.asc_nulls_first(a) for a in attributes)]
    ranked = groups.withColumn("rank", F.row_number().over(Window.partitionBy("dataset").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("dataset", "rank", *attributes, "n", "mape")
