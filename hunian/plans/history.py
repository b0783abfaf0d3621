"""Advert history over landed rows and new crawl lines.

Landed rows come first, in ingest order, then widened crawl lines in
``(batch_id, line_no)`` order; a row's time is its load time or fetch time.
Latest-wins merges are plain grouped aggregates (partial on the map side), so
an advert re-posted millions of times still ships one row per input
partition.  Versioning and price changes need each advert's rows in order;
they take neighbours and positions from range slices
(:mod:`hunian.operators.sequences`), never a sort of one advert in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hunian.config import DEFAULT_RULES, LANDING_COLUMNS, LISTING_COLUMNS, ListingRules
from hunian.functions.parsing import parse_price
from hunian.functions.text import city, district, in_city
from hunian.operators.cleaning import patch_nulls
from hunian.operators.dedupe import first_per_key, last_per_key
from hunian.operators.rolling import rolling_median
from hunian.operators.sequences import differs_from_previous, fill_forward, sequence_context
from hunian.plans.crawl import distinct_lines, widen_listings
from hunian.plans.listings import dedupe_first_listing


def drop_replayed_rows(landing: DataFrame) -> DataFrame:
    """Rows equal in file and all 32 listing columns collapse to the earliest appended one."""
    return first_per_key(landing, ["batch_id", *LISTING_COLUMNS], ["ingest_seq"]).select(*LANDING_COLUMNS)


def landing_batch_summary(landing: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows, load span, and whether every row arrived twice or more."""
    per_row = landing.groupBy("batch_id", *LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("c"), F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi"))
    return per_row.groupBy("batch_id").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("lo").alias("first_loaded_at"),
        F.max("hi").alias("last_loaded_at"),
        (F.min("c") >= 2).alias("replayed"),
    )


def repost_history(landing: DataFrame) -> DataFrame:
    """Per advert id: landed rows, distinct asking-price texts, and the span of its loads."""
    rows = landing.filter(F.col("id_iklan").isNotNull())
    return rows.groupBy("id_iklan").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("harga").alias("n_prices"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def source_rows(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed rows then widened crawl lines, with an ordering struct ``_order`` and time ``_at``."""
    landed = landing.select(
        F.struct(F.lit(0).alias("src"), F.col("ingest_seq").alias("seq"),
                 F.lit(None).cast("string").alias("batch"), F.lit(None).cast("long").alias("line")).alias("_order"),
        F.col("loaded_at").alias("_at"), F.lit("landing").alias("source"), *LISTING_COLUMNS)
    crawled = widen_listings(raw, extra=("fetched_at",)).select(
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("long").alias("seq"),
                 F.col("batch_id").alias("batch"), F.col("line_no").alias("line")).alias("_order"),
        F.col("fetched_at").alias("_at"), F.lit("raw").alias("source"), *LISTING_COLUMNS)
    return landed.unionByName(crawled)


def upsert_current_listings(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """One current row per advert id: the last source row wins wholesale, NULLs included."""
    rows = source_rows(landing, raw).filter(F.col("id_iklan").isNotNull())
    payload = F.struct(*LISTING_COLUMNS, "source")
    merged = rows.groupBy("id_iklan").agg(
        F.max_by(payload, F.col("_order")).alias("_win"), F.count(F.lit(1)).alias("n_versions"))
    return merged.select(*[F.col("_win")[c].alias(c) for c in LISTING_COLUMNS],
                         F.col("_win.source").alias("source"), "n_versions")


def _ordered_rows(landing: DataFrame, raw: DataFrame, cols: list[str]) -> DataFrame:
    """Source rows with a known advert id, flattened to sortable order columns."""
    rows = source_rows(landing, raw).filter(F.col("id_iklan").isNotNull())
    return rows.select("id_iklan", *[F.col("_order")[f].alias(f"_o_{f}") for f in ORDER_FIELDS], "_at", *cols)


ORDER_FIELDS = ("src", "seq", "batch", "line")
_ORDER = [f"_o_{f}" for f in ORDER_FIELDS]


def listing_history_scd2(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Versions of each advert's price, furnishing and condition with validity periods.

    Consecutive source rows equal in the three values (NULLs equal) are one
    version; a version is valid from its first row's time until the next
    version starts.  Neighbours and positions come from range slices, so an
    advert with a great many rows is still spread over many tasks.
    """
    tracked = ["harga", "kondisi_perabotan", "kondisi_properti"]
    rows = _ordered_rows(landing, raw, tracked)
    order = _ORDER
    starts = sequence_context(rows, "id_iklan", order, tracked).filter(differs_from_previous(tracked))
    starts = starts.drop("_prev", "_next", "_pos")
    versions = sequence_context(starts, "id_iklan", order, ["_at"])
    return versions.select(
        "id_iklan",
        F.col("_pos").cast("int").alias("version"),
        *tracked,
        F.col("_at").alias("valid_from"),
        F.col("_next._at").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def price_changes(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Every change of an advert's parsed asking price, in source order."""
    rows = (_ordered_rows(landing, raw, ["harga"])
            .withColumn("p", parse_price("harga")).filter(F.col("p").isNotNull()))
    order = _ORDER
    ctx = sequence_context(rows, "id_iklan", order, ["p"])
    changes = ctx.filter(F.col("_prev").isNotNull() & (F.col("_prev.p") != F.col("p"))).select(
        "id_iklan", *order, "_at", F.col("_prev.p").alias("old_price"), F.col("p").alias("new_price"))
    numbered = sequence_context(changes, "id_iklan", order, [])
    return numbered.select(
        "id_iklan",
        F.col("_pos").cast("int").alias("seq"),
        "old_price",
        "new_price",
        (F.try_divide((F.col("new_price") - F.col("old_price")).cast("double"),
                      F.col("old_price").cast("double")) * 100.0).alias("change_pct"),
        F.col("_at").alias("at_time"),
    )


def market_supply_monthly(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Adverts on the market, newly listed and last seen per month and current district.

    An advert is on the market from its first to its last sighting.  Rather than
    one row per advert and month, only first and last months are counted; what
    is on the market follows from their running totals over each district's months.
    """
    # A replayed row is no sighting, but may still be the advert's last word on its address.
    seen = source_rows(drop_replayed_rows(landing), raw).where("id_iklan is not null").groupBy("id_iklan").agg(
        F.trunc(F.min("_at"), "month").alias("first"), F.trunc(F.max("_at"), "month").alias("last"))
    now = source_rows(landing, raw).where("id_iklan is not null").groupBy("id_iklan").agg(
        F.max_by(F.struct("alamat"), "_order").alias("_now"))
    adverts = seen.join(now, "id_iklan").where("first is not null")
    placed = adverts.select("first", "last", city("_now.alamat").alias("kota"), district("_now.alamat").alias("kecamatan"))
    place = ["kota", "kecamatan"]
    ends = placed.groupBy("first", "last", *place).agg(F.count("*").alias("n"))
    starts = ends.select(F.col("first").alias("month"), *place, F.col("n").alias("n_new"), F.lit(0).alias("n_last"))
    stops = ends.select(F.col("last").alias("month"), *place, F.lit(0).alias("n_new"), F.col("n").alias("n_last"))
    spans = ends.groupBy(*place).agg(F.min("first").alias("lo"), F.max("last").alias("hi"))
    idle = spans.select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month"), *place,
                        F.lit(0).alias("n_new"), F.lit(0).alias("n_last"))
    months = starts.unionByName(stops).unionByName(idle).groupBy("month", *place).agg(
        F.sum("n_new").alias("n_new"), F.sum("n_last").alias("n_last"))
    before = F.sum(F.col("n_new") - F.col("n_last")).over(Window.partitionBy(*place).orderBy("month"))
    active = months.withColumn("n_active", before + F.col("n_last"))
    return active.where("n_active > 0").select("month", *place, "n_active", "n_new", "n_last")


def patch_listing_gaps(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Fill NULLs of each advert's first landed row from its last crawl line; existing values win."""
    base = dedupe_first_listing(landing).filter(F.col("id_iklan").isNotNull()).select("ingest_seq", *LISTING_COLUMNS)
    crawled = widen_listings(raw).filter(F.col("id_iklan").isNotNull())
    patch = last_per_key(crawled, ["id_iklan"], ["batch_id", "line_no"])
    return patch_nulls(base, patch, "id_iklan", [c for c in LISTING_COLUMNS if c != "id_iklan"],
                       filled_name="n_filled")


def listings_as_known(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Every sighting of every advert, its gaps filled with what earlier sightings of the advert had shown."""
    sighted = lambda df, source, row_no, at: df.select(
        F.lit(source).alias("source"), "batch_id", F.col(row_no).alias("row_no"), F.col(at).alias("seen_at"), *LISTING_COLUMNS)
    # Stored, since ordering the rows reads them more than once and widening is the dearest step.
    crawled = widen_listings(distinct_lines(raw), extra=("fetched_at",)).checkpoint()
    rows = sighted(landing, "landing", "ingest_seq", "loaded_at").unionByName(sighted(crawled, "raw", "line_no", "fetched_at"))
    # At equal times landing rows come first, in ingest order, then crawl lines file by file.
    rows = rows.withColumn("_file", F.when(F.col("source") == "raw", F.col("batch_id")))
    others = [c for c in LISTING_COLUMNS if c != "id_iklan"]
    return fill_forward(rows, "id_iklan", ["seen_at", "source", "_file", "row_no"], others, "n_filled").drop("_file")


def freehold_sightings(landing: DataFrame, raw: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """(day, kecamatan, price) of every sighting of a freehold house in the city that names a price; replays are no sightings."""
    rows = source_rows(drop_replayed_rows(landing), distinct_lines(raw))
    wanted = in_city(city("alamat"), rules.city) & (F.col("tipe_properti") == rules.property_type) & (F.col("sertifikat") == rules.certificate)
    return rows.where(wanted).select(F.to_date("_at").alias("day"), district("alamat").alias("kecamatan"), parse_price("harga").alias("price"))


def rolling_median_prices(landing: DataFrame, raw: DataFrame, days: int = 90) -> DataFrame:
    """For every day, each district's median asking price over the ``days`` days up to it."""
    medians = rolling_median(freehold_sightings(landing, raw), "kecamatan", "day", "price", days)
    return medians.withColumnsRenamed({"n_rows": "n_sightings", "median": "median_price"})
