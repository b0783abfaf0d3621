"""Reports over an empty landing table still list what they report on."""

from __future__ import annotations

from hunian.config import DEFAULT_RULES, LISTING_COLUMNS
from hunian.plans import listings, reports
from hunian.sources.tables import landing


def test_null_profile_lists_every_column(spark, sf001):
    found = reports.null_profile(landing(spark, sf001).limit(0)).collect()
    assert [tuple(r) for r in found] == [(c, 0, 0, 0, 0) for c in LISTING_COLUMNS]


def test_outlier_report_counts_nothing(spark, sf001):
    found = reports.outlier_report(listings.shared_prefix(landing(spark, sf001).limit(0))).collect()
    assert len(found) == len(DEFAULT_RULES.caps)
    assert {tuple(r)[1:] for r in found} == {(0, 0, 0)}
