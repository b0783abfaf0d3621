"""Judging asking prices by what similar houses cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hunian.operators.nearby import nearest_rows

COMPARABLES = 5


def median_of(values: Column) -> Column:
    """Interpolated median of a short array without nulls; NULL when it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    at = lambda i: F.get(ordered, i.cast("int")).cast("double")
    return (at(F.floor((n - 1) / 2)) + at(F.floor(n / 2))) / 2


def appraise_houses(landed: DataFrame, fresh: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """Each fresh house's asking price against the ``k`` landed houses of its district most like it in land and building area.

    Both take eligible listings.  A house is never compared with a landed row of its own advert id.  Houses
    without an id, an area or a price are left out, on both sides.
    """
    houses = ["id_iklan", "kecamatan", "lt", "lb", "price"]
    landed, fresh = (df.select(*houses).dropna(subset=["id_iklan", "lt", "lb", "price"]) for df in (landed, fresh))
    # One more than needed, as one of them may be the house's own advert.
    near = nearest_rows(fresh, landed.select("id_iklan", "kecamatan", "lt", "lb", "price"), "kecamatan", "lt", "lb", "id_iklan", k + 1)
    judged = fresh.join(near, ["kecamatan", "lt", "lb"], "left")
    others = F.slice(F.filter("nearest", lambda n: n["row_id"] != F.col("id_iklan")), 1, k)
    judged = judged.withColumn("_others", F.coalesce(others, F.slice("nearest", 1, 0)))
    typical = median_of(F.transform("_others", lambda n: n["row"]["price"]))
    priced = judged.select("id_iklan", "kecamatan", "price",
                           F.coalesce(F.transform("_others", lambda n: n["row_id"]), F.array().cast("array<string>")).alias("comparables"),
                           typical.alias("typical_price"))
    return priced.withColumn("diff_pct", F.try_divide(F.col("price") - F.col("typical_price"), F.col("typical_price")) * 100)
