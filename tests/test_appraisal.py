"""Appraisals against a full comparison of every new house with every landed one."""

from __future__ import annotations

import random
from statistics import median

import pytest

from hunian.operators import nearby
from hunian.operators.nearby import nearest_rows
from hunian.plans import jobs
from hunian.plans.appraisal import appraise_houses
from hunian.plans.crawl import widen_as_landing
from hunian.plans.listings import eligible_listings
from hunian.sources.tables import landing, raw

HOUSES = "id_iklan string, kecamatan string, lt long, lb long, price long"


def brute_appraisal(landed, fresh, k=5):
    usable = lambda rows: [r for r in rows if None not in (r.id_iklan, r.lt, r.lb, r.price)]
    by_district = {}
    for r in usable(landed):
        by_district.setdefault(r.kecamatan, []).append(r)
    out = {}
    for f in usable(fresh):
        others = [r for r in by_district.get(f.kecamatan, []) if r.id_iklan != f.id_iklan and f.kecamatan is not None]
        best = sorted(others, key=lambda r: (abs(r.lt - f.lt) + abs(r.lb - f.lb), r.id_iklan.encode()))[:k]
        typical = median(r.price for r in best) if best else None
        diff = (f.price - typical) / typical * 100 if typical else None
        out[f.id_iklan] = (f.kecamatan, f.price, [r.id_iklan for r in best], typical, None if diff is None else pytest.approx(diff))
    return out


def appraised(df):
    return {r.id_iklan: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_job_equals_full_comparison(spark, request, folder):
    data = request.getfixturevalue(folder)
    landed = eligible_listings(landing(spark, data)).collect()
    fresh = eligible_listings(widen_as_landing(raw(spark, data))).collect()
    assert appraised(jobs.appraise_new_houses(spark, data)) == brute_appraisal(landed, fresh)


def test_ties_copies_and_far_houses(spark):
    draw = random.Random(5)
    size = lambda: draw.choice([60, 60, 60, 90, draw.randrange(1, 400), draw.randrange(10**6)])
    landed = [(f"h{i}", draw.choice(["A", "A", "A", "B", None]), size(), size(), draw.randrange(0, 900)) for i in range(900)]
    landed += [("lone", "C", 5, 5, 0), ("x", "A", None, 3, 4), (None, "A", 60, 60, 5)]
    fresh = [(f"h{i}" if i % 2 else f"n{i}", draw.choice(["A", "B", "C", "D", None]), size(), size(), 500) for i in range(300)]
    tables = [spark.createDataFrame(rows, HOUSES) for rows in (landed, fresh)]
    assert appraised(appraise_houses(*tables)) == brute_appraisal(*(t.collect() for t in tables))
    assert appraise_houses(tables[0].limit(0), tables[1]).where("typical_price is null and size(comparables) = 0").count() == len(appraised(appraise_houses(*tables)))


def test_search_is_dealt_by_cell(spark):
    """One district holds all rows, and still each join key is a small cell."""
    rows = spark.range(5_000).selectExpr("'A' as g", "id % 70 as x", "id div 70 as y", "id")
    near = nearest_rows(rows, rows, "g", "x", "y", "id", 3)
    assert near.count() == 5_000
    assert near.where("nearest[0].distance = 0 and nearest[2].distance = 1").count() == 5_000


def test_crowded_points_never_meet_wide_cells(spark, monkeypatch):
    """With enough rows at a point itself, those further away are not joined to it."""
    widths, around = [], nearby._around
    monkeypatch.setattr(nearby, "_around", lambda name, width: widths.append(width) or around(name, width))
    rows = spark.range(2_000).selectExpr("'A' as g", "id % 20 as x", "id div 20 % 20 as y", "id")
    assert nearest_rows(rows, rows, "g", "x", "y", "id", 3).where("nearest[2].distance = 0").count() == 400
    assert set(widths) == {1}
