"""Every job with reference SQL matches it in DuckDB, row for row, on the shared and odd tables."""

from __future__ import annotations

import pytest

from hunian.plans import jobs
from hunian.plans import listings_sql as L
from hunian.plans import reports_sql as R

from compare import assert_same, duckdb_connection

CASES = {
    "parsed_prices": (jobs.parsed_prices, L.PARSED_PRICES_SQL),
    "address_parts": (jobs.address_parts, R.ADDRESS_PARTS_SQL),
    "recode_furnishing": (jobs.recode_furnishing, R.RECODE_FURNISHING_SQL),
    "recode_condition": (jobs.recode_condition, R.RECODE_CONDITION_SQL),
    "infer_floors": (jobs.infer_floors, R.INFER_FLOORS_SQL),
    "eligible_listings": (jobs.eligible_listings, L.ELIGIBLE_LISTINGS_SQL),
    "median_area_by_power": (jobs.median_area_by_power, L.MEDIAN_AREA_BY_POWER_SQL),
    "median_price_per_m2": (jobs.median_price_per_m2, L.MEDIAN_PRICE_PER_M2_SQL),
    "impute_power": (jobs.impute_power, L.IMPUTE_POWER_SQL),
    "impute_furnishing": (jobs.impute_furnishing, L.IMPUTE_FURNISHING_SQL),
    "impute_furnishing_k3": (jobs.impute_furnishing_k3, L.IMPUTE_FURNISHING_K3_SQL),
    "dashboard_table": (jobs.dashboard_table, L.DASHBOARD_TABLE_SQL),
    "feature_table": (jobs.feature_table, L.FEATURE_TABLE_SQL),
    "district_price_stats": (jobs.district_price_stats, R.DISTRICT_PRICE_STATS_SQL),
    "district_inventory": (jobs.district_inventory, R.DISTRICT_INVENTORY_SQL),
    "amenity_frequency": (jobs.amenity_frequency, R.AMENITY_FREQUENCY_SQL),
    "top_amenities_by_district": (jobs.top_amenities_by_district, R.TOP_AMENITIES_BY_DISTRICT_SQL),
    "top_priced_per_district": (jobs.top_priced_per_district, R.TOP_PRICED_PER_DISTRICT_SQL),
    "price_per_m2_rank": (jobs.price_per_m2_rank, R.PRICE_PER_M2_RANK_SQL),
    "price_histogram": (jobs.price_histogram, R.PRICE_HISTOGRAM_SQL),
    "bedroom_bathroom_matrix": (jobs.bedroom_bathroom_matrix, R.BEDROOM_BATHROOM_MATRIX_SQL),
    "district_furnishing_pivot": (jobs.district_furnishing_pivot, R.DISTRICT_FURNISHING_PIVOT_SQL),
    "power_rating_mix": (jobs.power_rating_mix, R.POWER_RATING_MIX_SQL),
    "dashboard_kpis": (jobs.dashboard_kpis, R.DASHBOARD_KPIS_SQL),
    "outlier_report": (jobs.outlier_report, R.OUTLIER_REPORT_SQL),
    "null_profile": (jobs.null_profile, R.NULL_PROFILE_SQL),
    "unparseable_values": (jobs.unparseable_values, R.UNPARSEABLE_VALUES_SQL),
    "price_unit_census": (jobs.price_unit_census, R.PRICE_UNIT_CENSUS_SQL),
    "power_imputation_audit": (jobs.power_imputation_audit, R.POWER_IMPUTATION_AUDIT_SQL),
    "furnishing_k1_k3_disagreement": (jobs.furnishing_k1_k3_disagreement, R.FURNISHING_K1_K3_DISAGREEMENT_SQL),
    "districts_without_donors": (jobs.districts_without_donors, R.DISTRICTS_WITHOUT_DONORS_SQL),
    "floors_rule_disagreement": (jobs.floors_rule_disagreement, R.FLOORS_RULE_DISAGREEMENT_SQL),
    "price_rounding_audit": (jobs.price_rounding_audit, R.PRICE_ROUNDING_AUDIT_SQL),
    "monthly_price_index": (jobs.monthly_price_index, R.MONTHLY_PRICE_INDEX_SQL),
    "dedupe_first_listing": (jobs.dedupe_first_listing, R.DEDUPE_FIRST_LISTING_SQL),
    "drop_replayed_rows": (jobs.drop_replayed_rows, R.DROP_REPLAYED_ROWS_SQL),
    "landing_batch_summary": (jobs.landing_batch_summary, R.LANDING_BATCH_SUMMARY_SQL),
    "repost_history": (jobs.repost_history, R.REPOST_HISTORY_SQL),
    "cross_posted_houses": (jobs.cross_posted_houses, R.CROSS_POSTED_HOUSES_SQL),
    "repost_clusters": (jobs.repost_clusters, R.REPOST_CLUSTERS_SQL),
    "batch_reconciliation": (jobs.batch_reconciliation, R.BATCH_RECONCILIATION_SQL),
    "late_rows_report": (jobs.late_rows_report, R.LATE_ROWS_REPORT_SQL),
    "crawl_throughput_daily": (jobs.crawl_throughput_daily, R.CRAWL_THROUGHPUT_DAILY_SQL),
    "regression_quality": (jobs.regression_quality, R.REGRESSION_QUALITY_SQL),
    "regression_quality_by_model": (jobs.regression_quality_by_model, R.REGRESSION_QUALITY_BY_MODEL_SQL),
    "csv_roundtrip": (jobs.csv_roundtrip, "SELECT * FROM landing_listings"),
    "cleaning_funnel": (jobs.cleaning_funnel, R.CLEANING_FUNNEL_SQL),
    "district_alias_audit": (jobs.district_alias_audit, R.DISTRICT_ALIAS_AUDIT_SQL),
}


@pytest.fixture(scope="module", params=["sf01", "odd"])
def tables(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, duckdb_connection(data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    data_dir, con = tables
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), con, sql)
