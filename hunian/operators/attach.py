"""Giving rows the values of their group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of groups sent to every executor.
MAX_BROADCAST_GROUPS = 100_000


def attach_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the other columns of ``groups``, which has one row per key; NULL keys equal each other.

    The other columns need names that ``df`` lacks.  The groups are stored and
    counted first.  Up to a fixed number they are broadcast, so that the rows of
    a large group stay where they are; more are joined by key.
    """
    groups = groups.checkpoint()
    few = groups.count() <= MAX_BROADCAST_GROUPS
    renamed = groups.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return df.join(F.broadcast(renamed) if few else renamed, cond, "left").drop(*[f"_of_{k}" for k in keys])
