"""Reports over the landing table, the cleaning prefix and the dashboard table.

Every report is a grouped aggregate or a bounded per-group ranking.  Shares are
taken from the grouped counts, so no total needs a pass of its own.  Per-group top-k uses ``row_number`` so Spark applies the
limit partially before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hunian.config import DEFAULT_RULES, LISTING_COLUMNS, ListingRules
from hunian.functions.parsing import (
    is_decimal_number,
    is_whole_number,
    parse_price,
    price_unit_word,
    strip_unit,
)
from hunian.functions.text import amenity_list, city, district, in_city, is_blank
from hunian.operators.attach import attach_groups
from hunian.operators.dedupe import distinct_rows
from hunian.operators.medians import add_median
from hunian.operators.ranking import rank_within
from hunian.operators.sequences import sequence_context
from hunian.operators.cleaning import cap_condition, cap_name
from hunian.plans.listings import (
    dashboard_columns,
    dedupe_first_listing,
    infer_floors,
    median_price_per_m2,
    parsed_prices,
    price_per_m2,
    with_furnishing,
)


def _share_of_all(n: str) -> Column:
    """Share of a group's count in the sum over all groups, of which there are few."""
    return F.col(n).cast("double") / F.sum(n).over(Window.partitionBy())


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


# ---------------------------------------------------------------- prefix reports

def district_price_stats(eligible: DataFrame) -> DataFrame:
    rows = eligible.filter(F.col("price").isNotNull()).withColumn("ppm", price_per_m2())
    stats = rows.groupBy("kecamatan").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.median(F.col("price").cast("double")).alias("median_price"),
        F.avg("price").alias("mean_price"),
    )
    return add_median(stats, rows, ["kecamatan"], "ppm", "median_ppm")


def top_priced_per_district(eligible: DataFrame, k: int = 10) -> DataFrame:
    rows = eligible.filter(F.col("price").isNotNull())
    w = Window.partitionBy("kecamatan").orderBy(F.col("price").desc(), F.col("id_iklan").asc_nulls_last(),
                                                F.col("ingest_seq"))
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("kecamatan", F.col("rank").cast("int"), "ingest_seq", "id_iklan", "price", "lt", "lb"))


def price_per_m2_rank(eligible: DataFrame) -> DataFrame:
    """Each house's rank and percentile of price per m² within its district (ties share the lower rank)."""
    rows = eligible.withColumn("ppm", price_per_m2()).filter(F.col("ppm").isNotNull()).select(
        "ingest_seq", "kecamatan", "ppm")
    ranked = rank_within(rows, "kecamatan", "ppm", rank="rank", size="_n")
    pct = F.when(F.col("_n") > 1, (F.col("rank") - 1).cast("double") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return ranked.select("ingest_seq", "kecamatan", "ppm", "rank", pct.alias("pct"))


def power_imputation_audit(powered: DataFrame) -> DataFrame:
    imputed = F.col("daya").isNull()
    return powered.groupBy("daya_imputed").agg(
        _count_if(~imputed).alias("n_known"), _count_if(imputed).alias("n_imputed"))


def furnishing_k1_k3_disagreement(eligible: DataFrame) -> DataFrame:
    both = with_furnishing(with_furnishing(eligible, k=1), k=3).filter(F.col("furnishing").isNull())
    k1_code = F.when(F.col("furnishing_k1") == "Furnished", 2).otherwise(1)
    k3_code = F.when(F.col("code_k3") == 2.0, 2).otherwise(1)
    fractional = F.col("code_k3").isNotNull() & ~F.col("code_k3").isin(1.0, 2.0)
    return both.groupBy("kecamatan").agg(
        F.count(F.lit(1)).alias("n_missing"),
        F.count("furnishing_k1").alias("n_filled_k1"),
        _count_if(fractional).alias("n_fractional"),
        _count_if(k1_code != k3_code).alias("n_disagree"),
    )


def districts_without_donors(eligible: DataFrame) -> DataFrame:
    per = eligible.groupBy("kecamatan").agg(
        F.count(F.lit(1)).alias("n_rows"), _count_if(F.col("furnishing").isNull()).alias("n_missing"))
    classes = (median_price_per_m2(eligible).filter(F.col("median_ppm").isNotNull())
               .select("kecamatan").distinct())
    return (per.join(classes, per["kecamatan"].eqNullSafe(classes["kecamatan"]), "left_anti")
            .filter(F.col("n_missing") > 0).select("kecamatan", "n_rows", "n_missing"))


def repost_clusters(eligible: DataFrame, tolerance_pct: int = 5) -> DataFrame:
    """Adverts that are probably one house: same district and areas, prices within a tolerance.

    Links join adverts whose prices differ by at most ``tolerance_pct`` percent
    of the smaller one; components are closed transitively.  Within one
    (district, land, building) block, sorted by price, an advert linked to any
    other is linked to its price neighbour, so components are exactly the runs
    of consecutive linked prices: no graph iteration.  Runs are numbered by a
    running count of run starts taken over range slices, so a huge block still
    spans many tasks; cluster ids and sizes are a grouped aggregate.
    """
    nodes = eligible.filter(F.col("id_iklan").isNotNull() & F.col("kecamatan").isNotNull()
                            & F.col("lt").isNotNull() & F.col("lb").isNotNull() & F.col("price").isNotNull())
    block = ["kecamatan", "lt", "lb"]
    rows = nodes.select(*block, "id_iklan", "price")
    ctx = sequence_context(rows, block, ["price", "id_iklan"], ["price"])
    prev = F.col("_prev.price")
    linked = prev.isNotNull() & ((F.col("price") - prev) * 100 <= prev * tolerance_pct)
    starts = ctx.select(*block, "id_iklan", "price", F.when(linked, 0).otherwise(1).alias("_start"))
    runs = sequence_context(starts, block, ["price", "id_iklan"], [], running=["_start"]).select(
        *block, "id_iklan", F.col("_sum__start").alias("_run"))
    sizes = runs.groupBy(*block, "_run").agg(F.min("id_iklan").alias("cluster_id"),
                                             F.count(F.lit(1)).alias("cluster_size"))
    return (runs.join(sizes.filter(F.col("cluster_size") >= 2), [*block, "_run"])
            .select("id_iklan", "cluster_id", "cluster_size"))


def landed_vs_raw_price_drift(landed: DataFrame, fresh: DataFrame) -> DataFrame:
    def stats(df: DataFrame, n: str, m: str) -> DataFrame:
        return df.groupBy("kecamatan").agg(F.count("price").alias(n),
                                           F.median(F.col("price").cast("double")).alias(m))

    a = stats(landed, "n_landed", "median_landed")
    b = stats(fresh, "n_fresh", "median_fresh")
    j = a.join(b, a["kecamatan"].eqNullSafe(b["kecamatan"]), "full")
    change = F.try_divide(F.col("median_fresh") - F.col("median_landed"), F.col("median_landed")) * 100.0
    return j.select(F.coalesce(a["kecamatan"], b["kecamatan"]).alias("kecamatan"),
                    F.coalesce("n_landed", F.lit(0)).alias("n_landed"),
                    F.coalesce("n_fresh", F.lit(0)).alias("n_fresh"),
                    "median_landed", "median_fresh", change.alias("change_pct"))


def approx_price_quantiles_by_district(eligible: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 90th percentile per district from a mergeable quantile sketch.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    rows = eligible.filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("kecamatan").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("kecamatan", "n", *[F.col("_q")[i].cast("long").alias(n)
                                         for i, n in enumerate(["p25", "p50", "p75", "p90"])])


# ---------------------------------------------------------------- landing reports

def district_inventory(landing: DataFrame) -> DataFrame:
    first = dedupe_first_listing(landing)
    return first.groupBy(city("alamat").alias("kota"), district("alamat").alias("kecamatan")).agg(
        F.count(F.lit(1)).alias("n_adverts"), _count_if(F.col("tipe_properti") == "Rumah").alias("n_houses"))


def _advert_amenities(landing: DataFrame) -> DataFrame:
    return dedupe_first_listing(landing).filter(F.col("fasilitas").isNotNull())


def amenity_frequency(landing: DataFrame) -> DataFrame:
    """Adverts per amenity and their share of the adverts that list any; NULL stands for every advert while counting."""
    listed = F.array_append(amenity_list("fasilitas"), F.lit(None).cast("string"))
    counts = (_advert_amenities(landing).select(F.explode(listed).alias("amenity"))
              .groupBy("amenity").agg(F.count(F.lit(1)).alias("n_listings")))
    adverts = F.max(F.when(F.col("amenity").isNull(), F.col("n_listings"))).over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_listings").cast("double") / adverts).filter(F.col("amenity").isNotNull())


def top_amenities_by_district(landing: DataFrame, k: int = 5) -> DataFrame:
    adverts = _advert_amenities(landing).withColumn("kecamatan", district("alamat")).filter(
        F.col("kecamatan").isNotNull())
    counts = (adverts.select("kecamatan", F.explode(amenity_list("fasilitas")).alias("amenity"))
              .groupBy("kecamatan", "amenity").agg(F.count(F.lit(1)).alias("n_listings")))
    w = Window.partitionBy("kecamatan").orderBy(F.col("n_listings").desc(), F.col("amenity"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("kecamatan", F.col("rank").cast("int"), "amenity", "n_listings"))


def approx_top_amenities(landing: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most listed amenities; counts are exact, which is within any approximation bound.

    Counting is a grouped aggregate over the amenity vocabulary with partial
    aggregation, so it scales with the number of distinct amenities.
    """
    counts = amenity_frequency(landing)
    return counts.orderBy(F.col("n_listings").desc(), F.col("amenity")).limit(k).select(
        "amenity", F.col("n_listings").alias("n_est"))


def null_profile(landing: DataFrame) -> DataFrame:
    """Nulls, blanks and distinct values of every listing column.

    The 32 columns are unpivoted once and counted per (column, value) with
    partial aggregation, then per column.
    """
    long = landing.select(*LISTING_COLUMNS).unpivot([], list(LISTING_COLUMNS), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    order = F.array_position(F.array(*map(F.lit, LISTING_COLUMNS)), F.col("column_name"))
    found = per_value.groupBy("column_name").agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).alias("n_null"),
        F.sum(F.when(is_blank("value"), F.col("c")).otherwise(0)).alias("n_blank"),
        F.count("value").alias("n_distinct"),
    )
    # An empty table still has its columns.
    every = landing.sparkSession.createDataFrame([(c,) for c in LISTING_COLUMNS], "column_name string")
    return every.join(found, "column_name", "left").fillna(0).orderBy(order)


_WHOLE_COLUMNS = ("kamar_tidur", "kamar_mandi", "kamar_mandi_pembantu", "kamar_pembantu",
                  "jumlah_lantai", "carport", "garasi")


def unparseable_values(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """One row per landed value that cannot be typed, with its column and original text."""
    checks: list[tuple[str, Column]] = [("harga", parse_price("harga").isNull())]
    for c in ("luas_tanah", "luas_bangunan"):
        checks.append((c, ~is_whole_number(strip_unit(c, "m²"))))
    checks.append(("daya_listrik", ~F.col("daya_listrik").isin(*rules.power_sentinels)
                   & ~is_decimal_number(strip_unit("daya_listrik", "Watt"))))
    for c in _WHOLE_COLUMNS:
        checks.append((c, ~is_whole_number(c)))
    bad = F.array(*[F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("column_name"),
                                                                F.col(c).alias("value")))
                    for c, bad in checks])
    return (landing.select("ingest_seq", F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b"))
            .select("ingest_seq", "b.column_name", "b.value"))


def price_unit_census(landing: DataFrame) -> DataFrame:
    return landing.groupBy(price_unit_word("harga").alias("unit"),
                           parse_price("harga").isNotNull().alias("parses")).agg(
        F.count(F.lit(1)).alias("n"))


def floors_rule_disagreement(landing: DataFrame) -> DataFrame:
    floors = infer_floors(landing)
    rows = landing.filter(F.col("luas_tanah").isNotNull() & F.col("jumlah_lantai").isNull())
    j = rows.select("ingest_seq", F.coalesce("luas_bangunan", "luas_tanah").alias("lb_text"), "luas_tanah").join(
        floors, "ingest_seq")
    return j.filter(~F.col("floors_text").eqNullSafe(F.col("floors_numeric"))).select(
        "ingest_seq", "lb_text", "luas_tanah", "floors_text", "floors_numeric")


def price_rounding_audit(landing: DataFrame) -> DataFrame:
    p = parsed_prices(landing)
    return p.filter(F.col("price").isNotNull() & F.col("price_exact").isNotNull()
                    & (F.col("price") != F.col("price_exact"))).select(
        "ingest_seq", "harga", "price", "price_exact", (F.col("price_exact") - F.col("price")).alias("diff"))


def monthly_price_index(deduped_replays: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Monthly median asking price per district; re-posts count in every month they were loaded."""
    rows = deduped_replays.filter(in_city(city("alamat"), rules.city)
                                  & (F.col("tipe_properti") == rules.property_type)
                                  & (F.col("sertifikat") == rules.certificate))
    rows = rows.select(F.trunc(F.to_date("loaded_at"), "month").alias("month"),
                       district("alamat").alias("kecamatan"), "id_iklan",
                       parse_price("harga").alias("price")).filter(F.col("price").isNotNull())
    return rows.groupBy("month", "kecamatan").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id_iklan").alias("n_adverts"),
        F.median(F.col("price").cast("double")).alias("median_price"))


def cross_posted_houses(landing: DataFrame) -> DataFrame:
    """Houses posted under several advert ids with otherwise identical listings."""
    first = dedupe_first_listing(landing).filter(F.col("id_iklan").isNotNull())
    others = [c for c in LISTING_COLUMNS if c != "id_iklan"]
    groups = first.groupBy(*others).agg(F.array_sort(F.collect_list("id_iklan")).alias("ids"),
                                        F.count(F.lit(1)).alias("n_ids"))
    return groups.filter(F.col("n_ids") >= 2).select("ids", "n_ids", "harga", "alamat")


def stratified_sample_by_district(landing: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each advert kept independently with probability ``fraction``; every district keeps one at least.

    The draw is a seeded hash of the ingest order, so a seed gives the same
    rows whatever the partitioning.  A district with no drawn row keeps its
    row with the smallest draw.
    """
    first = dedupe_first_listing(landing).withColumn("kecamatan", district("alamat")).filter(
        F.col("kecamatan").isNotNull())
    u = (F.abs(F.xxhash64(F.col("ingest_seq"), F.lit(seed))) % F.lit(1 << 40)).cast("double") / float(1 << 40)
    drawn = first.withColumn("_u", u)
    low = drawn.groupBy("kecamatan").agg(F.min("_u").alias("_min_u"))
    kept = attach_groups(drawn, low, ["kecamatan"]).filter((F.col("_u") < fraction) | (F.col("_u") == F.col("_min_u")))
    return kept.select("kecamatan", *[c for c in first.columns if c != "kecamatan"])


# ---------------------------------------------------------------- dashboard reports

def price_histogram(dashboard: DataFrame, width: int = 500) -> DataFrame:
    bands = dashboard.groupBy(F.floor(F.col("price") / width).cast("long").alias("band")).agg(
        F.count(F.lit(1)).alias("n"))
    return bands.select("band", (F.col("band") * width).alias("band_low"), "n",
                        _share_of_all("n").alias("share"))


def bedroom_bathroom_matrix(dashboard: DataFrame, top: int = 9) -> DataFrame:
    counts = [_count_if(F.col("KM") == i).alias(f"km_{i}") for i in range(1, top + 1)]
    other = _count_if(~F.col("KM").between(1, top) | F.col("KM").isNull()).alias("km_other")
    return dashboard.groupBy("KT").agg(*counts, other)


def district_furnishing_pivot(dashboard: DataFrame) -> DataFrame:
    return dashboard.groupBy("Kecamatan").agg(
        _count_if(F.col("Kondisi") == "Furnished").alias("n_furnished"),
        _count_if(F.col("Kondisi") == "Unfurnished").alias("n_unfurnished"),
        _count_if(F.col("Kondisi").isNull()).alias("n_unknown"))


def power_rating_mix(dashboard: DataFrame) -> DataFrame:
    g = dashboard.groupBy("Listrik").agg(F.count(F.lit(1)).alias("n"),
                                         F.median(F.col("LB").cast("double")).alias("median_lb"))
    return g.select("Listrik", "n", _share_of_all("n").alias("share"), "median_lb")


def dashboard_kpis(dashboard: DataFrame) -> DataFrame:
    area = F.col("LT") + F.col("LB")
    ppm = F.when(area > 0, F.col("price").cast("double") / area)
    n_known = F.count("Kondisi")
    columns = ["Kecamatan", "n_houses", "median_price", "median_price_per_m2", "share_komplek", "share_carport", "share_furnished"]
    kpis = dashboard.groupBy("Kecamatan").agg(
        F.count(F.lit(1)).alias("n_houses"),
        F.median(F.col("price").cast("double")).alias("median_price"),
        F.avg(F.col("komplek").cast("double")).alias("share_komplek"),
        F.avg(F.col("carport_garage").cast("double")).alias("share_carport"),
        F.try_divide(_count_if(F.col("Kondisi") == "Furnished").cast("double"),
                     n_known.cast("double")).alias("share_furnished"),
    )
    return add_median(kpis, dashboard, ["Kecamatan"], ppm, "median_price_per_m2").select(*columns)


def outlier_report(powered: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Per cap, the distinct uncapped dashboard rows it removes, and those only it removes."""
    rows = distinct_rows(dashboard_columns(powered))
    fails = [(~cap_condition(cap)).cast("int") for cap in rules.caps]
    n_fail = fails[0]
    for f in fails[1:]:
        n_fail = n_fail + f
    flagged = rows.select(*[f.alias(f"_f{i}") for i, f in enumerate(fails)], n_fail.alias("_nf"))
    aggs = [F.count(F.lit(1)).alias("n_input")]
    for i in range(len(fails)):
        aggs.append(F.sum(f"_f{i}").cast("long").alias(f"_failed{i}"))
        aggs.append(_count_if((F.col(f"_f{i}") == 1) & (F.col("_nf") == 1)).alias(f"_only{i}"))
    totals = flagged.agg(*aggs)
    per_cap = F.array(*[F.struct(F.lit(cap_name(cap)).alias("cap"), F.col(f"_failed{i}").alias("n_failed"),
                                 F.col(f"_only{i}").alias("n_only")) for i, cap in enumerate(rules.caps)])
    return totals.select("n_input", F.explode(per_cap).alias("c")).select(
        "c.cap", "n_input", F.coalesce("c.n_failed", F.lit(0)).alias("n_failed"),
        F.coalesce("c.n_only", F.lit(0)).alias("n_only"))


def cleaning_funnel(landing: DataFrame, rules: ListingRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each cleaning step, in step order, to see where listings drop out.

    Steps: loaded rows; first row per advert; then, cumulatively, in the city,
    a house, freehold, with a land area; then distinct dashboard rows before
    and after the outlier caps.  The landing steps are one pass of
    conditional counts over the de-duplicated rows.
    """
    from hunian.plans.listings import shared_prefix

    first = dedupe_first_listing(landing)
    c_city = in_city(city("alamat"), rules.city)
    c_house = c_city & F.coalesce(F.col("tipe_properti") == rules.property_type, F.lit(False))
    c_free = c_house & F.coalesce(F.col("sertifikat") == rules.certificate, F.lit(False))
    c_land = c_free & F.col("luas_tanah").isNotNull()
    counts = first.agg(F.count(F.lit(1)).alias("first_per_advert"), _count_if(c_city).alias("in_city"),
                       _count_if(c_house).alias("house"), _count_if(c_free).alias("freehold"),
                       _count_if(c_land).alias("with_land_area"))
    loaded = landing.agg(F.count(F.lit(1)).alias("loaded"))
    uncapped = distinct_rows(dashboard_columns(shared_prefix(landing, rules)))
    within = reduce(lambda a, b: a & b, map(cap_condition, rules.caps))
    distinct = uncapped.agg(F.struct(F.count(F.lit(1)).alias("all"), F.count(F.when(within, 1)).alias("within"))).scalar()
    steps = ["loaded", "first_per_advert", "in_city", "house", "freehold", "with_land_area",
             "distinct_rows", "within_caps"]
    values = {"loaded": loaded.scalar(), "distinct_rows": distinct["all"], "within_caps": distinct["within"]}
    row = counts.select(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"),
                                   (values[s] if s in values else F.col(s)).cast("long").alias("n_rows")).alias(s)
                          for i, s in enumerate(steps)])
    return row.select(F.explode(F.array(*row.columns)).alias("s")).select("s.step_no", "s.step", "s.n_rows")


def advert_lifetime(landing: DataFrame, crawled_as_landing: DataFrame) -> DataFrame:
    """Time on site per district: days between each advert's first and last sighting.

    Sightings are landed rows (load time) and crawl lines (fetch time) with an
    advert id; an advert's district is that of its first landed row, else its
    first crawl line ('unknown' when missing).  One row per district:
    adverts, the median and mean days on site, and adverts seen only once.
    """
    from hunian.plans.monitoring import advert_districts

    seen = (landing.select("id_iklan", "loaded_at")
            .unionByName(crawled_as_landing.select("id_iklan", "loaded_at"))
            .filter(F.col("id_iklan").isNotNull()))
    spans = seen.groupBy("id_iklan").agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"),
                                         F.count(F.lit(1)).alias("sightings"))
    days = F.expr("timestampdiff(MICROSECOND, first, last)") / 8.64e10
    per_advert = spans.join(advert_districts(landing, crawled_as_landing), "id_iklan", "left").select(
        F.coalesce("kecamatan", F.lit("unknown")).alias("kecamatan"), days.alias("days"), "sightings")
    summary = per_advert.groupBy("kecamatan").agg(
        F.count(F.lit(1)).alias("n_adverts"), F.avg("days").alias("mean_days"),
        _count_if(F.col("sightings") == 1).alias("n_seen_once"))
    return add_median(summary, per_advert, ["kecamatan"], "days", "median_days").select(
        "kecamatan", "n_adverts", "median_days", "mean_days", "n_seen_once")


def district_alias_audit(landing: DataFrame) -> DataFrame:
    """District spellings that differ only in case or spacing from a more common spelling.

    Over the first row of every advert, the district (text before the first
    comma) is normalised: lower case, every white-space run (non-breaking
    spaces included) made one space, ends trimmed.  For each normalised name
    with more than one spelling: every spelling, its adverts, and the
    canonical spelling (most adverts, ties to the smallest by code point).
    """
    from hunian.functions.parsing import WHITESPACE

    first = dedupe_first_listing(landing).select(district("alamat").alias("spelling")).filter(
        F.col("spelling").isNotNull())
    spaces = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"
    norm = F.trim(F.regexp_replace(F.lower("spelling"), spaces, " "))
    counts = first.groupBy(norm.alias("normalised"), "spelling").agg(F.count(F.lit(1)).alias("n_adverts"))
    by_name = Window.partitionBy("normalised")
    ranked = counts.withColumn("_spellings", F.count(F.lit(1)).over(by_name)).withColumn(
        "canonical", F.first("spelling").over(by_name.orderBy(F.col("n_adverts").desc(), F.col("spelling"))
                                              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return ranked.filter(F.col("_spellings") > 1).select(
        "normalised", "spelling", "n_adverts", "canonical", (F.col("spelling") == F.col("canonical")).alias("is_canonical"))
