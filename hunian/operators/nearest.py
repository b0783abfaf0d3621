"""Nearest-class imputation of a missing category from one numeric feature.

The listing pipeline fills a missing category (power rating, furnishing) from
the row's own numeric feature: every donor of a class carries that class's
median feature, so a k-nearest-neighbour search over donors collapses to a
ranking of classes:

1. summarise donors as ``(by, class, median(feature), donors)``;
2. for a row without a class, order its group's classes by
   ``(|feature - median|, class)``;
3. take donors in that order until ``min(k, all donors)`` are taken and
   average their class values (``k = 1`` returns the nearest class itself).

The work is rows × classes, never rows × donors.  Each row meets its group's
class list in one expression; a list is as long as the category has values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hunian.operators.attach import attach_groups
from hunian.operators.medians import group_median


def class_summary(df: DataFrame, target: str, feature: str, by: Sequence[str] = ()) -> DataFrame:
    """Donor classes with their median feature and donor count; classes without a median are dropped."""
    donors = df.filter(F.col(target).isNotNull())
    medians = group_median(donors, [*by, target], feature, name="_m", count_name="_n", drop_null_keys=False)
    return medians.filter(F.col("_m").isNotNull())


def _choose(classes: Column, x: Column, k: int) -> Column:
    scored = F.array_sort(F.transform(classes, lambda c: F.struct(
        F.abs(x - c["_m"]).alias("d"), c["_t"].alias("t"), c["_n"].alias("n"))))
    if k == 1:
        pick = F.get(scored, 0)["t"]
    else:
        start = F.struct(F.lit(0).cast("long").alias("taken"), F.lit(0.0).alias("s"))

        def step(acc: Column, c: Column) -> Column:
            take = F.least(c["n"], F.lit(k).cast("long") - acc["taken"])
            return F.struct((acc["taken"] + take).alias("taken"),
                            (acc["s"] + take * c["t"].cast("double")).alias("s"))

        acc = F.aggregate(scored, start, step)
        pick = F.when(acc["taken"] > 0, acc["s"] / acc["taken"])
    return F.when(x.isNotNull(), pick)


def _listed(summary: DataFrame) -> Column:
    """The classes of the whole table, one per value of the category, as a constant."""
    kind = summary.schema["_class"].dataType
    classes = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(kind, row[0])]) for row in summary.collect()]
    return F.array(*classes).cast(ArrayType(kind))


def impute_nearest(df: DataFrame, target: str, feature: str, out: str, by: Sequence[str] = (), k: int = 1) -> DataFrame:
    """Add ``out``: the known ``target``, else the value imputed from the nearest classes.

    ``by`` restricts donors to the row's group.  For ``k > 1`` the result is the
    mean class value, a double that can be fractional.  A row whose feature is
    NULL, or whose group has no class with a median, gets NULL.
    """
    x = F.col(feature).cast("double")
    known = F.col(target) if k == 1 else F.col(target).cast("double")
    summary = class_summary(df, target, feature, by).select(*by, F.struct("_m", F.col(target).alias("_t"), "_n").alias("_class"))
    if by:
        joined = attach_groups(df, summary.groupBy(*by).agg(F.collect_list("_class").alias("_classes")), by)
    else:
        joined = df.withColumn("_classes", _listed(summary))
    return joined.withColumn(out, F.coalesce(known, F.when(F.col(target).isNull(), _choose(F.col("_classes"), x, k)))).drop("_classes")
