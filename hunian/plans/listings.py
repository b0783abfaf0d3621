"""The cleaning prefix shared by the dashboard and the price model, and both outputs.

Landing rows go through one chain of narrow expressions after a keep-first
de-duplication by advert id, so the only shuffles are the de-duplication, the
small class summaries behind the two imputations, and the final distinct.

* :func:`eligible_listings` — first row per advert, freehold houses in the
  city, typed and filled;
* :func:`with_power` / :func:`with_furnishing` — nearest-class imputation of a
  missing power rating (over the whole table) and furnishing (per district);
* :func:`dashboard_table` — 14 distinct, capped columns the dashboard shows;
* :func:`feature_table` — six columns the price model trains and is monitored on.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hunian.config import DASHBOARD_COLUMNS, DEFAULT_RULES, FEATURE_COLUMNS, LISTING_COLUMNS, ListingRules
from hunian.functions.parsing import area_m2, parse_price, power_watt, whole_number
from hunian.functions.text import (
    any_present,
    city,
    condition_label,
    contains_any,
    district,
    furnishing_code,
    furnishing_from_code,
    furnishing_label,
    in_city,
)
from hunian.operators.cleaning import filter_outliers, filter_price_band
from hunian.operators.dedupe import distinct_rows, first_per_key
from hunian.operators.medians import group_median
from hunian.operators.nearest import impute_nearest


def dedupe_first_listing(landing: DataFrame) -> DataFrame:
    """The first loaded row of every advert id; NULL ids form one group.

    A later re-post never replaces the first row, even when the first fails a
    later filter.
    """
    return first_per_key(landing, ["id_iklan"], ["ingest_seq"])


def address_parts(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    kota = city("alamat")
    return landing.select("ingest_seq", district("alamat").alias("kecamatan"), kota.alias("kota"),
                          in_city(kota, rules.city).alias("in_city"))


def parsed_prices(landing: DataFrame) -> DataFrame:
    return landing.select("ingest_seq", "harga", parse_price("harga").alias("price"),
                          parse_price("harga", exact=True).alias("price_exact"))


def floors_from_area(jumlah_lantai: Column, lb_text: Column, lt_text: Column, numeric: bool = False) -> Column:
    """Known floor count, else 2 when the building is larger than the land, else 1.

    The dashboard compares the area texts by code point (``'90 m²' > '120 m²'``);
    ``numeric=True`` compares the areas as numbers instead.
    """
    if numeric:
        lb, lt = area_m2(lb_text), area_m2(lt_text)
        bigger = F.coalesce(lb > lt, F.lit(False))
    else:
        bigger = lb_text > lt_text
    return whole_number(F.coalesce(jumlah_lantai, F.when(bigger, F.lit("2")).otherwise(F.lit("1"))))


def infer_floors(landing: DataFrame) -> DataFrame:
    rows = landing.filter(F.col("luas_tanah").isNotNull())
    lb_text = F.coalesce("luas_bangunan", "luas_tanah")
    return rows.select(
        "ingest_seq",
        floors_from_area(F.col("jumlah_lantai"), lb_text, F.col("luas_tanah")).alias("floors_text"),
        floors_from_area(F.col("jumlah_lantai"), lb_text, F.col("luas_tanah"), numeric=True).alias("floors_numeric"),
    )


def _room(name: str, rules: ListingRules) -> Column:
    default = dict(rules.room_defaults)[name]
    return whole_number(F.coalesce(F.col(name), F.lit(default)))


def eligibility(rules: ListingRules = DEFAULT_RULES) -> Column:
    """A freehold house in the target city with a land area."""
    return (in_city(city("alamat"), rules.city)
            & F.coalesce(F.col("tipe_properti") == rules.property_type, F.lit(False))
            & F.coalesce(F.col("sertifikat") == rules.certificate, F.lit(False))
            & F.col("luas_tanah").isNotNull())


def typed_listing(rules: ListingRules = DEFAULT_RULES) -> list[Column]:
    """The typed columns of one landing row; every expression is row-local."""
    lb_text = F.coalesce("luas_bangunan", "luas_tanah")
    return [
        "ingest_seq",
        "id_iklan",
        district("alamat").alias("kecamatan"),
        parse_price("harga").alias("price"),
        contains_any("fasilitas", rules.estate_words).alias("komplek"),
        any_present("carport", "garasi").alias("carport_garage"),
        furnishing_label("kondisi_perabotan", rules.unfurnished_words, rules.furnished_words).alias("furnishing"),
        condition_label("kondisi_properti", rules.unfurnished_words).alias("condition"),
        floors_from_area(F.col("jumlah_lantai"), lb_text, F.col("luas_tanah")).alias("lantai"),
        area_m2("luas_tanah").alias("lt"),
        area_m2(lb_text).alias("lb"),
        power_watt("daya_listrik", rules.power_sentinels).alias("daya"),
        _room("kamar_mandi", rules).alias("km"),
        _room("kamar_tidur", rules).alias("kt"),
        _room("kamar_mandi_pembantu", rules).alias("kmp"),
        _room("kamar_pembantu", rules).alias("kp"),
    ]


def _marked_firsts(landing: DataFrame, rules: ListingRules) -> DataFrame:
    """First row per advert with ``_eligible``; rows that aren't travel without their texts."""
    marked = landing.withColumn("_eligible", eligibility(rules))
    texts = [F.when(F.col("_eligible"), F.col(c)).alias(c) for c in LISTING_COLUMNS if c != "id_iklan"]
    return first_per_key(marked.select("ingest_seq", "id_iklan", "_eligible", *texts), ["id_iklan"], ["ingest_seq"])


def eligible_listings(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """First row per advert, kept when it is a freehold house in the city with a land area, typed.

    The filter applies to each advert's first row only, so it comes after the
    keep-first shuffle, and only the rows that pass are parsed.
    """
    return _marked_firsts(landing, rules).filter(F.col("_eligible")).select(*typed_listing(rules))


def typed_firsts(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """First row per advert, typed, with ``_eligible``; store it to add later rows by :func:`eligible_with_added`."""
    return _marked_firsts(landing, rules).select("_eligible", *typed_listing(rules))


def eligible_with_added(firsts: DataFrame, added: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """:func:`eligible_listings` of a table with these ``typed_firsts`` and the ``added`` rows, all loaded after it.

    An added row counts only if its advert is new, so the table's own rows are neither ordered nor parsed again.
    """
    seen = firsts.select(F.col("id_iklan").alias("_seen"))
    new = typed_firsts(added, rules).filter(F.col("_eligible")).join(seen, F.col("id_iklan").eqNullSafe(F.col("_seen")), "left_anti")
    return firsts.filter(F.col("_eligible")).unionByName(new).drop("_eligible")


def price_per_m2(price: Column | str = "price", lt: Column | str = "lt", lb: Column | str = "lb") -> Column:
    """price / (land + building); NULL when a part is NULL or the areas sum to 0."""
    p, a, b = (F.col(c) if isinstance(c, str) else c for c in (price, lt, lb))
    return F.try_divide(p.cast("double"), (a + b).cast("double"))


def median_area_by_power(eligible: DataFrame) -> DataFrame:
    return group_median(eligible, ["daya"], "lb", name="median_lb")


def median_price_per_m2(eligible: DataFrame) -> DataFrame:
    rows = eligible.withColumn("ppm", price_per_m2())
    return group_median(rows, ["kecamatan", "furnishing"], "ppm", name="median_ppm")


def with_power(eligible: DataFrame) -> DataFrame:
    """Add ``daya_imputed``: the nearest power rating by median building area, over the whole table."""
    return impute_nearest(eligible, "daya", "lb", out="daya_imputed")


def with_furnishing(eligible: DataFrame, k: int = 1) -> DataFrame:
    """Add the furnishing imputed per district from the price per square metre.

    ``k = 1`` adds ``furnishing_k1`` (a label); other ``k`` add ``code_k3``-style
    mean codes as ``code_k{k}``.
    """
    rows = eligible.withColumn("_ppm", price_per_m2()).withColumn("_code", furnishing_code("furnishing"))
    out = "_code_k1" if k == 1 else f"code_k{k}"
    filled = impute_nearest(rows, "_code", "_ppm", out=out, by=["kecamatan"], k=k)
    if k == 1:
        filled = filled.withColumn("furnishing_k1", furnishing_from_code(F.col("_code_k1").cast("double")))
        filled = filled.drop("_code_k1")
    return filled.drop("_ppm", "_code")


def impute_power(eligible: DataFrame) -> DataFrame:
    return with_power(eligible).select("ingest_seq", "daya_imputed", F.col("daya").isNull().alias("imputed"))


def impute_furnishing(eligible: DataFrame) -> DataFrame:
    return with_furnishing(eligible).select("ingest_seq", "furnishing_k1",
                                            F.col("furnishing").isNull().alias("imputed"))


def impute_furnishing_k3(eligible: DataFrame, k: int = 3) -> DataFrame:
    return with_furnishing(eligible, k=k).select("ingest_seq", F.col(f"code_k{k}").alias("code_k3"),
                                                 F.col("furnishing").isNull().alias("imputed"))


def shared_prefix(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Eligible rows with power imputed, the common start of both outputs.

    Nothing is cached, so the power class list and the rows that use it each
    run the de-duplication; jobs that write outputs use :func:`cached_prefix`
    to run it once.
    """
    return with_power(eligible_listings(landing, rules))


@contextmanager
def cached_prefix(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> Iterator[DataFrame]:
    """The shared prefix, persisted while the block runs and released after it.

    Power imputation collects its small class list first, and both outputs
    read the prefix again, so persisting it runs the de-duplication shuffle once.
    """
    with cached_power(eligible_listings(landing, rules)) as powered:
        yield powered


@contextmanager
def cached_power(eligible: DataFrame) -> Iterator[DataFrame]:
    """Eligible rows with power imputed, persisted while the block runs."""
    eligible = eligible.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield with_power(eligible)
    finally:
        eligible.unpersist()


def dashboard_columns(powered: DataFrame) -> DataFrame:
    """The 14 dashboard columns before distinct and caps."""
    rows = with_furnishing(powered)
    return rows.select(
        "price",
        F.col("kecamatan").alias("Kecamatan"),
        "komplek",
        F.col("daya_imputed").try_cast("bigint").alias("Listrik"),
        F.col("lantai").alias("Lantai"),
        F.col("km").alias("KM"),
        F.col("kmp").alias("KMP"),
        F.col("kp").alias("KP"),
        F.col("kt").alias("KT"),
        F.col("furnishing_k1").alias("Kondisi"),
        F.col("condition").alias("kondisi_properti"),
        F.col("lb").alias("LB"),
        F.col("lt").alias("LT"),
        "carport_garage",
    )


def apply_caps(df: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    return filter_outliers(df, rules.caps)


def dashboard_from_prefix(powered: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    return apply_caps(distinct_rows(dashboard_columns(powered)), rules).select(*DASHBOARD_COLUMNS)


def dashboard_table(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Distinct cleaned freehold houses in the city, 14 columns, outliers capped."""
    return dashboard_from_prefix(shared_prefix(landing, rules), rules)


def feature_from_prefix(powered: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    k = rules.feature_neighbours
    rows = with_furnishing(powered, k=k)
    six = rows.select(
        "price",
        F.col("kecamatan").alias("Kecamatan"),
        furnishing_from_code(F.col(f"code_k{k}")).alias("label"),
        F.col("lb").alias("luas_bangunan"),
        F.col("lt").alias("luas_tanah"),
        F.col("daya_imputed").alias("daya_listrik"),
    )
    kept = filter_price_band(distinct_rows(six), rules.price_low, rules.price_high)
    coded = kept.withColumn("kondisi_perabotan",
                            F.when(F.col("label") == "Furnished", F.lit(2)).otherwise(F.lit(1)).cast("int"))
    return coded.select(*FEATURE_COLUMNS)


def feature_table(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Six model columns; a fractional three-donor furnishing code is encoded as 1."""
    return feature_from_prefix(shared_prefix(landing, rules), rules)
