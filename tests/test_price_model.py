"""Price ranges, reports from a saved model, and exports that replace each other."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hunian.plans import jobs, monitoring


@pytest.fixture
def big(sf01):
    return sf01.removesuffix("sf0.01") + "sf0.1"


def test_ranges_hold_nine_prices_in_ten(spark, big):
    rows = jobs.price_ranges(spark, big).persist()
    ordered = (F.col("low") >= 0) & (F.col("low") <= F.col("prediction")) & (F.col("prediction") <= F.col("high")) & (F.col("high") < math.inf)
    assert rows.where(~F.coalesce(ordered, F.lit(False))).count() == 0
    inside = F.avg(F.col("price").between(F.col("low"), F.col("high")).cast("int"))
    width = F.median((F.col("high") - F.col("low")) / F.col("price"))
    found = {r[0]: r for r in rows.groupBy("dataset").agg(F.count("*").alias("n"), inside.alias("inside"), width.alias("width")).collect()}
    assert found["held_out"].n > 1_000
    assert 0.87 <= found["held_out"].inside <= 0.93
    assert 0.85 <= found["curr"].inside <= 0.95
    assert found["held_out"].width < 1.5
    rows.unpersist()


def test_unseen_districts_and_missing_features_have_ranges(spark):
    kind = "price long, Kecamatan string, kondisi_perabotan int, luas_bangunan long, luas_tanah long, daya_listrik double"
    train = spark.createDataFrame([(500 + i, "A", 1 + i % 2, 60 + i, 80 + i, 2200.0) for i in range(80)], kind)
    ranges = monitoring.fit_price_ranges(train)
    odd = spark.createDataFrame([(700, "Z", 1, 90, 100, 900.0), (700, None, None, None, None, None)], kind)
    for r in ranges.transform(ranges.model.transform(odd)).collect():
        assert 0 <= r.low <= r.prediction <= r.high < math.inf
    assert monitoring.fit_price_ranges(train.limit(1)).spread >= 0


def test_report_scores_with_the_saved_model(spark, odd, monkeypatch):
    first = jobs.price_model_report(spark, odd).collect()
    monkeypatch.setattr(monitoring, "fit_price_model", lambda train: pytest.fail("fitted again"))
    assert sorted(jobs.price_model_report(spark, odd).collect(), key=str) == sorted(first, key=str)
