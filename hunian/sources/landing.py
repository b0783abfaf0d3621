"""Landing table appends.

The landing table is append-only Parquet: 32 text listing columns plus the
ingest order, source file and load time.  A batch is matched to the listing
columns by name, so a crawl file missing a key lands NULL there and extra keys
never shift other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.config import LANDING_COLUMNS, LISTING_COLUMNS


class ExtraColumnsError(ValueError):
    """A batch carries columns outside the landing layout and strict mode is on."""


def conform_to_listing(batch: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns then the 32 listing columns by name; absent ones are NULL text.

    Column names are matched case-insensitively after lower-casing, the way the
    landing table stores them.  With ``strict`` a column that is neither kept
    nor a listing column is an error; otherwise it is dropped.
    """
    by_lower = {c.lower(): c for c in batch.columns}
    extra = sorted(set(by_lower) - set(LISTING_COLUMNS) - {k.lower() for k in keep})
    if strict and extra:
        raise ExtraColumnsError(f"columns outside the landing layout: {extra}")
    cols = [F.col(k) for k in keep]
    for name in LISTING_COLUMNS:
        src = by_lower.get(name)
        cols.append((F.col(src).cast("string") if src else F.lit(None).cast("string")).alias(name))
    return batch.select(*cols)


def order_lines(lines: DataFrame) -> DataFrame:
    """Range-partition and sort crawl lines by ``(batch_id, line_no)``.

    No task orders a whole file: a large file spans several ranges.  Order
    raw lines before widening them, so sampling the range bounds reads only
    the scan.
    """
    return lines.repartitionByRange("batch_id", "line_no").sortWithinPartitions("batch_id", "line_no")


def append_batches(landing: DataFrame, batch: DataFrame, target: str, strict: bool = False,
                   ordered: bool = False) -> DataFrame:
    """Append a widened batch after the existing landing rows and return the appended rows.

    Appended rows get ``ingest_seq`` values above every existing one and
    increasing in ``(batch_id, line_no)`` order: the batch is range-partitioned
    and sorted on that key (see :func:`order_lines`; pass ``ordered=True`` when
    it already is) and numbered by partition and position.  ``loaded_at`` is the append time, never
    earlier than any existing load.  Duplicates are allowed: a file delivered
    twice lands twice, as an append does.
    """
    bounds = landing.agg(F.max("ingest_seq"), F.max("loaded_at")).collect()[0]
    top_seq = bounds[0] if bounds[0] is not None else 0
    loaded = F.current_timestamp().cast("timestamp_ntz")
    if bounds[1] is not None:
        loaded = F.greatest(loaded, F.lit(bounds[1]).cast("timestamp_ntz"))
    conformed = conform_to_listing(batch, strict=strict, keep=("batch_id", "line_no"))
    rows = (conformed if ordered else order_lines(conformed)).select(
        (F.lit(top_seq + 1) + F.monotonically_increasing_id()).alias("ingest_seq"),
        "batch_id",
        loaded.alias("loaded_at"),
        *LISTING_COLUMNS,
    )
    rows.write.mode("append").parquet(target)
    return landing.sparkSession.read.parquet(target).select(*LANDING_COLUMNS)


def landed_after_append(landing: DataFrame, appended: DataFrame) -> DataFrame:
    """The landing table as it stands after an append."""
    return landing.select(*LANDING_COLUMNS).unionByName(appended.select(*LANDING_COLUMNS))
