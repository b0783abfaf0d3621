"""Row filters and key-based patching used by the cleaning jobs.

Each is a one-step ``DataFrame -> DataFrame`` so jobs read as a chain of named
steps; Catalyst merges the filters into one predicate and pushes what it can
to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hunian.config import DASHBOARD_CAPS


def cap_condition(cap: tuple[str, str, int]) -> Column:
    """True when the capped column is non-null and within its bound."""
    name, op, bound = cap
    c = F.col(name)
    passed = {"<": c < bound, "<=": c <= bound}[op]
    return F.coalesce(passed, F.lit(False))


def cap_name(cap: tuple[str, str, int]) -> str:
    return f"{cap[0]}{cap[1]}{cap[2]}"


def filter_outliers(df: DataFrame, caps: Sequence[tuple[str, str, int]] = DASHBOARD_CAPS) -> DataFrame:
    """Keep rows within every cap; a NULL in a capped column drops the row."""
    cond = None
    for cap in caps:
        c = cap_condition(cap)
        cond = c if cond is None else (cond & c)
    return df.filter(cond)


def filter_price_band(df: DataFrame, low: int, high: int, column: str = "price") -> DataFrame:
    """Keep ``low < price < high``, both ends exclusive; a NULL price is dropped."""
    return df.filter((F.col(column) > low) & (F.col(column) < high))


def patch_nulls(base: DataFrame, patch: DataFrame, key: str, columns: Sequence[str],
                filled_name: str | None = None) -> DataFrame:
    """Fill NULLs of ``base`` from the ``patch`` row with the same key; existing values win.

    ``patch`` holds at most one row per key.  With ``filled_name``, adds the
    number of columns that took a patch value.
    """
    p = patch.select(F.col(key).alias("_pk"), *[F.col(c).alias(f"_p_{c}") for c in columns])
    joined = base.join(p, base[key].eqNullSafe(p["_pk"]), "left")
    others = [c for c in base.columns if c not in columns]
    out = [F.col(c) for c in others] + [F.coalesce(F.col(c), F.col(f"_p_{c}")).alias(c) for c in columns]
    if filled_name:
        filled = sum(((F.col(c).isNull() & F.col(f"_p_{c}").isNotNull()).cast("int") for c in columns), F.lit(0))
        out.append(filled.cast("int").alias(filled_name))
    return joined.select(*out).select(*base.columns, *([filled_name] if filled_name else []))
