"""Keep-first de-duplication and whole-row distinct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of every key by ``order``; NULL keys form one group.

    Spark plans ``row_number() == 1`` with a partial group limit before the
    shuffle, so a hot key sends at most one row per input partition across the
    network.
    """
    rn = "__first_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The last row of every key by ``order`` (all ``order`` columns ascending)."""
    desc = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    return first_per_key(df, keys, desc)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal."""
    return df.distinct()
