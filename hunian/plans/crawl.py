"""Jobs over raw crawl lines: widening, pair views, key audits and quarantine.

A crawl file may be delivered twice; ``(batch_id, line_no)`` identifies a line
and its copies are identical, so audits count distinct lines while widening
keeps every delivered row, the way the landing append always has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hunian.config import ATTRIBUTE_COLUMNS, BASE_COLUMNS, LISTING_COLUMNS
from hunian.functions.specs import spec_problem
from hunian.operators.reshape import drop_repeated_headers, explode_pairs, pairs_as_map, widen_pairs, with_pairs

LINE_KEY = ("batch_id", "line_no")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``(batch_id, line_no)``; copies of a line are identical, so any copy serves."""
    return raw.dropDuplicates(list(LINE_KEY))


def widen_listings(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw crawl lines as widened listing rows with the fixed 32 listing columns.

    Header lines repeated inside files are dropped; every other delivered line
    stays, repeats included.  An unreadable list gives NULL attributes.
    """
    rows = drop_repeated_headers(raw)
    wide = widen_pairs(rows, keep=[*LINE_KEY, *extra, *BASE_COLUMNS])
    return wide.select(*LINE_KEY, *extra, *LISTING_COLUMNS)


def widen_as_landing(raw: DataFrame) -> DataFrame:
    """Widened crawl lines shaped like landing rows, in crawl order.

    ``ingest_seq`` follows ``(batch_id, line_no)`` and ``loaded_at`` is the
    fetch time, so landing rules (first row per advert) apply to new crawls.
    Lines are ordered before they are widened, so the range sampling pass
    reads only the scan.
    """
    from hunian.sources.landing import order_lines
    ordered = widen_listings(order_lines(raw), extra=("fetched_at",))
    return ordered.select(
        F.monotonically_increasing_id().alias("ingest_seq"),
        "batch_id",
        F.col("fetched_at").alias("loaded_at"),
        *LISTING_COLUMNS,
    )


def spec_pairs_long(raw: DataFrame) -> DataFrame:
    """One row per pair of every readable list, with its position, raw key and value."""
    return explode_pairs(drop_repeated_headers(raw), keep=list(LINE_KEY))


def spec_attribute_map(raw: DataFrame) -> DataFrame:
    """Every key of a line, known or not, mapped to its first value; NULL for unreadable lists."""
    return pairs_as_map(drop_repeated_headers(raw), keep=list(LINE_KEY))


def _unknown(key_col: str = "spec_key"):
    return ~F.col(key_col).isin(*ATTRIBUTE_COLUMNS)


def unknown_spec_keys(raw: DataFrame) -> DataFrame:
    """Keys outside the known attributes: lines carrying them, pairs, and the smallest value."""
    pairs = spec_pairs_long(distinct_lines(raw)).withColumn(
        "spec_key", F.translate(F.lower("spec_key"), " ", "_"))
    unknown = pairs.filter(_unknown())
    per_line = unknown.groupBy("spec_key", *LINE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("spec_value").alias("v"))
    return per_line.groupBy("spec_key").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n").alias("n_pairs"), F.min("v").alias("example_value"))


def quarantine_bad_specs(raw: DataFrame) -> DataFrame:
    """Distinct non-header lines whose list is NULL, empty or unreadable, with the reason."""
    lines = drop_repeated_headers(distinct_lines(raw))
    return (lines.select(*LINE_KEY, spec_problem("spesifikasi").alias("reason"),
                         F.col("spesifikasi").alias("raw_value"))
            .filter(F.col("reason").isNotNull()))


def readable_lines(raw: DataFrame) -> DataFrame:
    """Non-header lines whose list can be used (the complement of the quarantine)."""
    return drop_repeated_headers(raw).filter(spec_problem("spesifikasi").isNull())


def batch_schema_check(raw: DataFrame) -> DataFrame:
    """Per crawl file: lines, unreadable lines, unknown keys and a verdict, before landing."""
    lines = drop_repeated_headers(distinct_lines(raw))
    counts = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(spec_problem("spesifikasi")).alias("n_unreadable"))
    keys = (with_pairs(lines).select("batch_id", F.explode("_keys").alias("k"))
            .filter(_unknown("k")).groupBy("batch_id").agg(F.collect_set("k").alias("_unknown")))
    joined = counts.join(keys, "batch_id", "left")
    unknown = F.array_sort(F.coalesce(F.col("_unknown"), F.array().cast("array<string>")))
    return joined.select(
        "batch_id", "n_lines", "n_unreadable", unknown.alias("unknown_keys"),
        F.when(F.size(unknown) == 0, F.lit("ok")).otherwise(F.lit("unknown_keys")).alias("verdict"))


# Text columns of a crawl file as the crawler writes it, in file order.
CRAWL_FILE_SCHEMA = ("harga string, alamat string, fasilitas string, spesifikasi string, fetched_at string")


def scan_crawl_csv(spark, root: str) -> DataFrame:
    """Read crawl files written as headed, quoted CSV, one per crawl file, into typed raw lines.

    Every value is read as text with an explicit schema; ``batch_id`` comes
    from the file's folder (``batch_id=<name>``) and ``line_no`` from the line's
    position in its file.  Header lines repeated inside a file are data.
    """
    from hunian.sources.csv import read_csv_files
    rows = read_csv_files(spark, root, CRAWL_FILE_SCHEMA)
    return rows.select(
        "batch_id",
        F.col("_pos").alias("line_no"),
        F.to_timestamp_ntz("fetched_at", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).alias("fetched_at"),
        "harga", "alamat", "fasilitas", "spesifikasi",
    )
