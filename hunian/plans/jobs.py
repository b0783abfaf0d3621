"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads whole tables by path, runs one plan, writes the tables it owns
under the session's warehouse folder, and returns the result as a DataFrame.
Jobs that replace a served or exported table write it before returning, and
return what was written, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hunian.config import BASE_COLUMNS, DASHBOARD_COLUMNS, DASHBOARD_PUBLISHED_NAMES, DEFAULT_RULES, LANDING_COLUMNS
from hunian.plans import appraisal, crawl, extras, gazetteer, history, listings, manifest, monitoring, reports, weak_spots
from hunian.plans import deliveries as delivered
from hunian.session import fresh_location, table_location
from hunian.sources import csv as csv_io
from hunian.sources import landing as landing_io
from hunian.sources import snapshot
from hunian.sources.tables import DELIVERED_LINES, DELIVERIES, LANDING, RAW, batches, landing, predictions, raw, read_table

DASHBOARD_SCHEMA = ("price bigint, Kecamatan string, komplek int, Listrik bigint, Lantai bigint, KM bigint, "
                    "KMP bigint, KP bigint, KT bigint, Kondisi string, kondisi_properti string, LB bigint, "
                    "LT bigint, `carport/Garage` int")
FEATURE_SCHEMA = ("price bigint, Kecamatan string, kondisi_perabotan int, luas_bangunan bigint, "
                  "luas_tanah bigint, daya_listrik double")
LANDING_SCHEMA = ("ingest_seq bigint, batch_id string, loaded_at timestamp_ntz, "
                  + ", ".join(f"{c} string" for c in LANDING_COLUMNS[3:]))


def _replace(df: DataFrame, path: str) -> DataFrame:
    """Commit ``df`` as the newest version of the table at ``path`` and return it read back.

    Earlier versions stay, so a failed write keeps the old table and no other run's result loses its files.
    """
    return df.sparkSession.read.parquet(f"{path}/{snapshot.publish(df, path, df.columns)}")


def _published(dashboard: DataFrame) -> DataFrame:
    return dashboard.select(*DASHBOARD_COLUMNS).toDF(*DASHBOARD_PUBLISHED_NAMES)


def _unpublished(df: DataFrame) -> DataFrame:
    return df.toDF(*DASHBOARD_COLUMNS)


def _eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.eligible_listings(landing(spark, data_dir))


def _fresh_as_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.widen_as_landing(read_table(spark, data_dir, RAW))


# ------------------------------------------------------------- cleaning prefix

def parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.parsed_prices(landing(spark, data_dir))


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.address_parts(landing(spark, data_dir))


def recode_furnishing(spark: SparkSession, data_dir: str) -> DataFrame:
    from hunian.functions.text import furnishing_code, furnishing_label
    lan = landing(spark, data_dir)
    label = furnishing_label("kondisi_perabotan")
    return lan.select("ingest_seq", "kondisi_perabotan", label.alias("furnishing"),
                      furnishing_code(label).alias("code"))


def recode_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    from hunian.functions.text import condition_label
    lan = landing(spark, data_dir)
    return lan.select("ingest_seq", "kondisi_properti", condition_label("kondisi_properti").alias("condition"))


def infer_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.infer_floors(landing(spark, data_dir))


def eligible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _eligible(spark, data_dir)


def median_area_by_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.median_area_by_power(_eligible(spark, data_dir))


def median_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.median_price_per_m2(_eligible(spark, data_dir))


def impute_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.impute_power(_eligible(spark, data_dir))


def impute_furnishing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.impute_furnishing(_eligible(spark, data_dir))


def impute_furnishing_k3(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.impute_furnishing_k3(_eligible(spark, data_dir))


# ------------------------------------------------------------- outputs

def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table from the whole landing table and replace the stored one."""
    with listings.cached_prefix(landing(spark, data_dir)) as prefix:
        out = listings.dashboard_from_prefix(prefix)
        return _unpublished(_replace(_published(out), table_location(spark, "dashboard_table")))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model feature table from the whole landing table and replace the stored one."""
    with listings.cached_prefix(landing(spark, data_dir)) as prefix:
        return _replace(listings.feature_from_prefix(prefix), table_location(spark, "feature_table"))


def build_outputs(eligible: DataFrame, dashboard_path: str, feature_path: str) -> DataFrame:
    """Both outputs from the eligible listings of one landed snapshot, sharing one persisted prefix; returns the dashboard."""
    with listings.cached_power(eligible) as prefix:
        dash = _replace(_published(listings.dashboard_from_prefix(prefix)), dashboard_path)
        _replace(listings.feature_from_prefix(prefix), feature_path)
    return _unpublished(dash)


def export_outputs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the headed CSV exports of both outputs for downstream tools; return the dashboard file read back."""
    dash_root, feat_root = table_location(spark, "exports", "dashboard_csv"), table_location(spark, "exports", "feature_csv")
    with listings.cached_prefix(landing(spark, data_dir)) as prefix:
        csv_io.publish_csv(_published(listings.dashboard_from_prefix(prefix)), dash_root)
        csv_io.publish_csv(listings.feature_from_prefix(prefix), feat_root)
    return _unpublished(csv_io.read_csv(spark, csv_io.latest_csv(spark, dash_root), DASHBOARD_SCHEMA, lossless=True))


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest dashboard table as the served snapshot and return what is served."""
    root = table_location(spark, "served", "dashboard")
    with listings.cached_prefix(landing(spark, data_dir)) as prefix:
        snapshot.publish(_published(listings.dashboard_from_prefix(prefix)), root, DASHBOARD_PUBLISHED_NAMES)
    return _unpublished(snapshot.read_snapshot(spark, root))


# ------------------------------------------------------------- crawl lines

def widen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen every crawl line and write the widened batch."""
    out = crawl.widen_listings(raw(spark, data_dir))
    return _replace(out, table_location(spark, "widened_listings"))


def spec_pairs_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.spec_pairs_long(raw(spark, data_dir))


def spec_attribute_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.spec_attribute_map(raw(spark, data_dir))


def unknown_spec_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.unknown_spec_keys(raw(spark, data_dir))


def quarantine_bad_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unreadable lines to a side table and the remaining lines widened; return the side table."""
    r = raw(spark, data_dir)
    side = _replace(crawl.quarantine_bad_specs(r), table_location(spark, "quarantine", "bad_specs"))
    _replace(crawl.widen_listings(crawl.readable_lines(r)), table_location(spark, "quarantine", "widened_readable"))
    return side


def batch_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.batch_schema_check(raw(spark, data_dir))


def land_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every widened crawl line to the landing table; return the landing table after it."""
    lan = read_table(spark, data_dir, LANDING)
    target = fresh_location(spark, "landing_appends")
    lines = landing_io.order_lines(read_table(spark, data_dir, RAW))
    appended = landing_io.append_batches(lan, crawl.widen_listings(lines), target, ordered=True)
    return landing_io.landed_after_append(lan, appended)


def refresh_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new crawl files, then rebuild both outputs from all landed history."""
    landed = land_batch(spark, data_dir)
    return build_outputs(listings.eligible_listings(landed), table_location(spark, "refresh", "dashboard_table"),
                         table_location(spark, "refresh", "feature_table"))


def dashboard_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a refresh adds to or removes from the dashboard table."""
    landed = land_batch(spark, data_dir)
    with listings.cached_prefix(landing(spark, data_dir)) as old, listings.cached_prefix(landed) as new:
        before, after = listings.dashboard_from_prefix(old), listings.dashboard_from_prefix(new)
        added = after.subtract(before).select(F.lit("added").alias("change"), "*")
        removed = before.subtract(after).select(F.lit("removed").alias("change"), "*")
        diff = added.unionByName(removed).toDF("change", *DASHBOARD_PUBLISHED_NAMES)
        return _replace(diff, table_location(spark, "dashboard_changes")).toDF("change", *DASHBOARD_COLUMNS)


# ------------------------------------------------------------- deliveries

def _state(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps what it carries from run to run for the tables in ``data_dir``."""
    return table_location(spark, name, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def land_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the crawl files delivered since the last run; return the landing table after it."""
    return delivered.land_deliveries(
        read_table(spark, data_dir, LANDING), read_table(spark, data_dir, DELIVERIES),
        read_table(spark, data_dir, DELIVERED_LINES), _state(spark, data_dir, "delivered_landing"))


RUN_SCHEMA = ("run_month date, n_deliveries bigint, n_refused bigint, landing_rows bigint, dashboard_rows bigint, "
              "feature_rows bigint, median_price double")


def scheduled_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run per month of deliveries: land them, rebuild both outputs, log the run.

    Months in the log are not run again.  A month that failed halfway is: its
    deliveries land once, whichever step failed, and the outputs are replaced.
    The first rows of the adverts landed before all runs are found once for all months.
    """
    root = _state(spark, data_dir, "scheduled")
    base, lines = read_table(spark, data_dir, LANDING), read_table(spark, data_dir, DELIVERED_LINES)
    month = F.trunc("delivered_at", "month")
    deliveries = read_table(spark, data_dir, DELIVERIES)
    log = spark.createDataFrame([], RUN_SCHEMA)
    for version in snapshot.committed_versions(spark, f"{root}/runs"):
        log = log.unionByName(spark.read.parquet(f"{root}/runs/{version}"))
    done = {r.run_month for r in log.select("run_month").collect()}
    months = [r.m for r in deliveries.select(month.alias("m")).where("m is not null").distinct().orderBy("m").collect()]
    months = [m for m in months if m not in done]
    if months:
        firsts = _replace(listings.typed_firsts(base), f"{root}/first_rows")
    for due in months:
        landed = delivered.land_deliveries(base, deliveries.where(month == F.lit(due)), lines, f"{root}/landing")
        eligible = listings.eligible_with_added(firsts, delivered.landed_deliveries(spark, f"{root}/landing"))
        dashboard = build_outputs(eligible, f"{root}/dashboard_table", f"{root}/feature_table")
        handled = delivered.handled_deliveries(spark, f"{root}/landing").where(month == F.lit(due))
        n_deliveries, n_refused = handled.agg(F.count("*"), F.count_if("refused")).first()
        dashboard_rows, median_price = dashboard.agg(F.count("*"), F.median("price")).first()
        features = snapshot.read_snapshot(spark, f"{root}/feature_table").count()
        entry = spark.createDataFrame(
            [(due, n_deliveries, n_refused, landed.count(), dashboard_rows, features, median_price)], RUN_SCHEMA)
        snapshot.publish(entry, f"{root}/runs", entry.columns)
        log = log.unionByName(entry)
    return log.dropDuplicates(["run_month"])


def land_extra_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land crawled and delivered lines with all their specification keys; list the keys without a column from what landed."""
    columns = ["batch_id", "line_no", *BASE_COLUMNS, "spesifikasi"]
    delivered_lines = extras.latest_delivered_lines(read_table(spark, data_dir, DELIVERIES), read_table(spark, data_dir, DELIVERED_LINES))
    lines = crawl.distinct_lines(raw(spark, data_dir)).select(*columns).unionByName(delivered_lines.select(*columns))
    return extras.extra_specs(_replace(extras.widen_with_extras(lines), table_location(spark, "landing_with_extras")))


# ------------------------------------------------------------- landing table

def dedupe_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.dedupe_first_listing(landing(spark, data_dir)).select(*LANDING_COLUMNS)


def drop_replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landing table without rows appended again by a replayed file."""
    out = history.drop_replayed_rows(landing(spark, data_dir))
    return _replace(out, table_location(spark, "landing_without_replays"))


def landing_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.landing_batch_summary(landing(spark, data_dir))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landing table as headed CSV and read it back unchanged."""
    path = fresh_location(spark, "exports", "landing_csv")
    csv_io.write_csv(landing(spark, data_dir), path, lossless=True)
    return csv_io.read_csv(spark, path, LANDING_SCHEMA, lossless=True)


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = history.upsert_current_listings(landing(spark, data_dir), raw(spark, data_dir))
    return _replace(out, table_location(spark, "current_listings"))


def listing_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    out = history.listing_history_scd2(landing(spark, data_dir), raw(spark, data_dir))
    return _replace(out, table_location(spark, "listing_history"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_changes(landing(spark, data_dir), raw(spark, data_dir))


def repost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.repost_history(landing(spark, data_dir))


def patch_listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.patch_listing_gaps(landing(spark, data_dir), raw(spark, data_dir))


def listings_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.listings_as_known(landing(spark, data_dir), raw(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repost_clusters(_eligible(spark, data_dir))


def cross_posted_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_posted_houses(landing(spark, data_dir))


# ------------------------------------------------------------- reports

def district_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_price_stats(_eligible(spark, data_dir))


def district_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_inventory(landing(spark, data_dir))


def amenity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amenity_frequency(landing(spark, data_dir))


def top_amenities_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_amenities_by_district(landing(spark, data_dir))


def top_priced_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_priced_per_district(_eligible(spark, data_dir))


def price_per_m2_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_per_m2_rank(_eligible(spark, data_dir))


def _dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.dashboard_table(landing(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_histogram(_dashboard(spark, data_dir))


def bedroom_bathroom_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bedroom_bathroom_matrix(_dashboard(spark, data_dir))


def district_furnishing_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_furnishing_pivot(_dashboard(spark, data_dir))


def power_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.power_rating_mix(_dashboard(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_kpis(_dashboard(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outlier_report(listings.shared_prefix(landing(spark, data_dir)))


def advert_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.advert_lifetime(landing(spark, data_dir), _fresh_as_landing(spark, data_dir))


def district_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_alias_audit(landing(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cleaning_funnel(landing(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_profile(landing(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landed values that cannot be typed to a quarantine table and return it."""
    out = reports.unparseable_values(landing(spark, data_dir), DEFAULT_RULES)
    return _replace(out, table_location(spark, "quarantine", "unparseable_values"))


def price_unit_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_unit_census(landing(spark, data_dir))


def power_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.power_imputation_audit(listings.with_power(_eligible(spark, data_dir)))


def furnishing_k1_k3_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.furnishing_k1_k3_disagreement(_eligible(spark, data_dir))


def districts_without_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.districts_without_donors(_eligible(spark, data_dir))


def floors_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.floors_rule_disagreement(landing(spark, data_dir))


def price_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_rounding_audit(landing(spark, data_dir))


def market_supply_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.market_supply_monthly(landing(spark, data_dir), raw(spark, data_dir))


def rolling_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rolling_median_prices(landing(spark, data_dir), raw(spark, data_dir))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_price_index(history.drop_replayed_rows(landing(spark, data_dir)))


def approx_price_quantiles_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_price_quantiles_by_district(_eligible(spark, data_dir))


def approx_distinct_adverts_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    from hunian.operators.approx import distinct_per_group
    rows = landing(spark, data_dir).select("alamat", "id_iklan").unionByName(
        crawl.widen_listings(raw(spark, data_dir)).select("alamat", "id_iklan"))
    rows = rows.filter(F.col("alamat").isNotNull() & F.col("id_iklan").isNotNull()).select(
        F.get(F.split("alamat", ","), 0).alias("kecamatan"), "id_iklan")
    return distinct_per_group(rows, ["kecamatan"], "id_iklan", out="n_est")


def approx_top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_amenities(landing(spark, data_dir))


def stratified_sample_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stratified_sample_by_district(landing(spark, data_dir))


def landed_vs_raw_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    fresh = listings.eligible_listings(_fresh_as_landing(spark, data_dir))
    return reports.landed_vs_raw_price_drift(_eligible(spark, data_dir), fresh)


def locate_typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gazetteer.locate_listings(read_table(spark, data_dir, "typed_listings"), read_table(spark, data_dir, "places"))


def appraise_new_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly crawled houses priced against the most similar landed ones of their district."""
    fresh = listings.eligible_listings(_fresh_as_landing(spark, data_dir))
    return appraisal.appraise_houses(_eligible(spark, data_dir), fresh)


# ------------------------------------------------------------- manifest

def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.batch_reconciliation(batches(spark, data_dir), raw(spark, data_dir), landing(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.late_rows_report(raw(spark, data_dir), batches(spark, data_dir))


def crawl_throughput_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.crawl_throughput_daily(batches(spark, data_dir))


# ------------------------------------------------------------- price model

def _scoring_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored feature tables of the landed and of the newly crawled houses."""
    with listings.cached_prefix(landing(spark, data_dir)) as prefix:
        ref = _replace(listings.feature_from_prefix(prefix), table_location(spark, "models", "ref_features"))
    with listings.cached_prefix(_fresh_as_landing(spark, data_dir)) as prefix:
        return ref, _replace(listings.feature_from_prefix(prefix), table_location(spark, "models", "curr_features"))


def score_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model on landed houses, save it for later runs, score landed and newly crawled houses."""
    ref, curr = _scoring_features(spark, data_dir)
    scored = monitoring.score_prices(ref, curr, model_dir=_state(spark, data_dir, "price_model"))
    return _replace(scored, table_location(spark, "scored_prices"))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges meant to hold nine asking prices in ten, for newly crawled houses and for landed ones held out to check them."""
    ref, curr = _scoring_features(spark, data_dir)
    held_out = monitoring.row_part(5, seed=0) == 0
    saved = _state(spark, data_dir, "price_ranges")
    monitoring.fit_price_ranges(ref.where(~held_out)).save(saved)
    ranges = monitoring.PriceRanges.load(spark, saved)
    scored = monitoring.score_with(ranges.model, held_out=ref.where(held_out), curr=curr)
    return _replace(ranges.transform(scored), table_location(spark, "price_ranges"))


def model_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of one saved price model on each later month's houses.

    The model is fitted and saved by the first run over ``data_dir``; every report loads it.
    """
    base = read_table(spark, data_dir, LANDING)
    saved = _state(spark, data_dir, "ageing_model")
    if not monitoring.PriceModel.is_saved(spark, saved):
        with listings.cached_prefix(base) as prefix:
            monitoring.fit_price_model(listings.feature_from_prefix(prefix)).save(saved)
    model = monitoring.PriceModel.load(spark, saved)
    land_deliveries(spark, data_dir)
    added = delivered.landed_deliveries(spark, _state(spark, data_dir, "delivered_landing"))
    if added is None:
        added = base.limit(0)
    month = F.trunc("loaded_at", "month")
    scored = model.transform(listings.feature_table(base.limit(0))).withColumn("month", F.lit(None).cast("date"))
    for (each,) in added.select(month.alias("m")).distinct().orderBy("m").collect():
        features = listings.feature_table(added.where(month == F.lit(each)))
        scored = scored.unionByName(model.transform(features).withColumn("month", F.lit(each)))
    return monitoring.quality_by_month(_replace(scored, table_location(spark, "ageing_scores")))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far newly crawled houses have moved from the landed ones, per feature."""
    fresh = listings.feature_table(_fresh_as_landing(spark, data_dir))
    return monitoring.feature_drift(listings.feature_table(landing(spark, data_dir)), fresh)


def price_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring run: rebuild features, score both datasets with the saved model, and report quality per target bin.

    The model is the one that ``score_prices`` saved last for ``data_dir``; the first report fits one.
    """
    saved = _state(spark, data_dir, "price_model")
    if monitoring.PriceModel.is_saved(spark, saved):
        ref, curr = _scoring_features(spark, data_dir)
        scored = monitoring.score_with(monitoring.PriceModel.load(spark, saved), ref=ref, curr=curr)
        scored = _replace(scored, table_location(spark, "scored_prices"))
    else:
        scored = score_prices(spark, data_dir)
    return monitoring.regression_quality(monitoring.as_scored(scored))


def regression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.regression_quality(predictions(spark, data_dir))


def regression_quality_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.regression_quality_by_model(predictions(spark, data_dir))


def prediction_error_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    districts = monitoring.advert_districts(landing(spark, data_dir), _fresh_as_landing(spark, data_dir))
    return monitoring.prediction_error_by_district(predictions(spark, data_dir), districts)


def model_weak_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten kinds of houses per dataset whose prices the model misses by most."""
    kinds = weak_spots.house_kinds(land_batch(spark, data_dir))
    errors = weak_spots.relative_errors(predictions(spark, data_dir))
    return weak_spots.worst_groups(errors.join(kinds, "id_iklan", "left"))
