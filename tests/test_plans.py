"""Plan shape: built-in operators only, no single-partition steps, no shuffle to widen, round trips hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hunian.config import ATTRIBUTE_COLUMNS, BASE_COLUMNS
from hunian.operators.reshape import attach_attributes, pivot_attributes
from hunian.plans import crawl, listings
from hunian.sources.tables import landing, raw, read_table
from compare import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", ["dashboard", "feature", "widen", "eligible"])
def test_no_python_and_no_single_partition(spark, sf001, build):
    lan, rw = landing(spark, sf001), raw(spark, sf001)
    df = {"dashboard": lambda: listings.dashboard_table(lan), "feature": lambda: listings.feature_table(lan),
          "widen": lambda: crawl.widen_listings(rw), "eligible": lambda: listings.eligible_listings(lan)}[build]()
    plan = physical(df)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_widening_needs_no_shuffle(spark, sf001):
    plan = physical(crawl.widen_listings(read_table(spark, sf001, "raw_listings")))
    assert "Exchange" not in plan


def test_dedupe_limits_before_the_shuffle(spark, sf001):
    plan = physical(listings.eligible_listings(read_table(spark, sf001, "landing_listings")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_explode_then_pivot_reproduces_widening(spark, sf01):
    lines = crawl.distinct_lines(read_table(spark, sf01, "raw_listings"))
    long = crawl.spec_pairs_long(lines).withColumn("spec_key", F.translate(F.lower("spec_key"), " ", "_"))
    attrs = pivot_attributes(long, ["batch_id", "line_no"], keys=ATTRIBUTE_COLUMNS)
    base = lines.filter(~F.col("spesifikasi").eqNullSafe("spesifikasi")).select("batch_id", "line_no", *BASE_COLUMNS)
    rebuilt = attach_attributes(base, attrs, ["batch_id", "line_no"])
    want = crawl.widen_listings(lines).select("batch_id", "line_no", *BASE_COLUMNS, *ATTRIBUTE_COLUMNS)
    assert rows_of(rebuilt.select(*want.columns)) == rows_of(want)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    lan = read_table(spark, sf01, "landing_listings")
    assert rows_of(listings.dashboard_table(lan)) == rows_of(listings.dashboard_table(lan.repartition(13)))
