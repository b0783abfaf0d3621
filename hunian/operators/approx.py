"""Distinct counts per group for dashboards at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(rows: DataFrame, keys: Sequence[str], value: str, out: str = "n_est") -> DataFrame:
    """Number of distinct non-null values per group.

    Distinct (group, value) pairs spread over all tasks, so no group falls to one of them.
    """
    pairs = rows.select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(value).cast("double").alias(out))
