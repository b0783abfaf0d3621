"""Crawl-line jobs against Python's literal parser, and append/refresh jobs against their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hunian.config import ATTRIBUTE_COLUMNS, LISTING_COLUMNS
from hunian.plans import crawl, jobs
from hunian.sources.tables import landing, raw, read_table
from compare import rows_of
from test_specs import literal_pairs


def norm(key):
    return key.lower().replace(" ", "_")


@pytest.fixture(scope="module", params=["sf01", "odd"])
def raw_rows(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, read_table(spark, data_dir, "raw_listings").collect()


def _lines(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["batch_id"], r["line_no"]), r)
    return list(seen.values())


def test_widen_listings(spark, raw_rows):
    data_dir, rows = raw_rows
    want = Counter()
    for r in rows:
        if r["spesifikasi"] == "spesifikasi":
            continue
        pairs = literal_pairs(r["spesifikasi"]) or []
        attrs = {}
        for k, v in pairs:
            attrs.setdefault(norm(k), v)
        want[(r["batch_id"], r["line_no"], r["harga"], r["alamat"], r["fasilitas"],
              *[attrs.get(c) for c in ATTRIBUTE_COLUMNS])] += 1
    got = crawl.widen_listings(raw(spark, data_dir)).select("batch_id", "line_no", "harga", "alamat", "fasilitas",
                                                           *ATTRIBUTE_COLUMNS)
    assert rows_of(got) == want


def test_unknown_keys_and_schema_check(spark, raw_rows):
    data_dir, rows = raw_rows
    lines = [r for r in _lines(rows) if r["spesifikasi"] != "spesifikasi"]
    per_key = defaultdict(lambda: [set(), 0, None])
    per_batch = defaultdict(lambda: [0, 0, set()])
    for r in lines:
        pairs = literal_pairs(r["spesifikasi"])
        b = per_batch[r["batch_id"]]
        b[0] += 1
        if pairs is None or not pairs:
            b[1] += 1
        for k, v in pairs or []:
            k = norm(k)
            if k in ATTRIBUTE_COLUMNS:
                continue
            entry = per_key[k]
            entry[0].add((r["batch_id"], r["line_no"]))
            entry[1] += 1
            entry[2] = v if entry[2] is None else min(entry[2], v)
            b[2].add(k)
    want_keys = Counter((k, len(e[0]), e[1], e[2]) for k, e in per_key.items())
    assert rows_of(crawl.unknown_spec_keys(raw(spark, data_dir))) == want_keys
    want_batches = Counter((b, n, bad, tuple(sorted(keys)), "ok" if not keys else "unknown_keys")
                           for b, (n, bad, keys) in per_batch.items())
    assert rows_of(crawl.batch_schema_check(raw(spark, data_dir))) == want_batches


def test_quarantine_reasons(spark, raw_rows):
    data_dir, rows = raw_rows
    want = Counter()
    for r in _lines(rows):
        s = r["spesifikasi"]
        if s == "spesifikasi":
            continue
        pairs = literal_pairs(s)
        reason = "null" if s is None else ("empty" if pairs == [] and s.strip() == "[]" else
                                          ("unreadable" if pairs is None else None))
        if pairs == [] and reason is None:
            reason = "empty"
        if reason:
            want[(r["batch_id"], r["line_no"], reason, s)] += 1
    assert rows_of(crawl.quarantine_bad_specs(raw(spark, data_dir))) == want


def test_land_batch_appends_after_existing(spark, sf01):
    landed = jobs.land_batch(spark, sf01)
    base = landing(spark, sf01)
    widened = crawl.widen_listings(raw(spark, sf01))
    assert landed.count() == base.count() + widened.count()
    top = base.agg({"ingest_seq": "max"}).collect()[0][0]
    new = landed.filter(f"ingest_seq > {top}")
    assert rows_of(new.select("batch_id", *LISTING_COLUMNS)) == rows_of(widened.select("batch_id", *LISTING_COLUMNS))


def test_append_numbers_in_file_and_line_order(spark, tmp_path):
    import random
    from hunian.sources.landing import append_batches
    keys = [(f"b{b}", n) for b in range(5) for n in range(1, 41)]
    random.Random(3).shuffle(keys)
    # Made-up batch rows whose price text marks their file and line.
    batch = spark.createDataFrame([(b, n, f"{b}-{n:03d}") for b, n in keys],
                                  "batch_id string, line_no long, harga string").repartition(7)
    empty = spark.createDataFrame([], "ingest_seq long, loaded_at timestamp_ntz")
    out = append_batches(empty, batch, str(tmp_path / "app"))
    marks = [r["harga"] for r in out.orderBy("ingest_seq").collect()]
    assert marks == sorted(marks) and len(set(r["ingest_seq"] for r in out.collect())) == 200


def test_refresh_equals_dashboard_over_appended_table(spark, sf01):
    from hunian.plans import listings
    refreshed = jobs.refresh_outputs(spark, sf01)
    appended = jobs.land_batch(spark, sf01)
    assert rows_of(refreshed) == rows_of(listings.dashboard_table(appended))
    diff = jobs.dashboard_snapshot_diff(spark, sf01)
    before = rows_of(listings.dashboard_table(landing(spark, sf01)))
    after = rows_of(refreshed)
    added = {k for k in after if k not in before}
    removed = {k for k in before if k not in after}
    got = rows_of(diff)
    assert got == Counter({("added", *k): 1 for k in added} | {("removed", *k): 1 for k in removed})


def test_exports_and_snapshot_equal_dashboard(spark, sf01):
    dash = rows_of(jobs.dashboard_table(spark, sf01))
    assert rows_of(jobs.export_outputs_csv(spark, sf01)) == dash
    assert rows_of(jobs.publish_snapshot(spark, sf01)) == dash


def test_spec_attribute_map(spark, raw_rows):
    data_dir, rows = raw_rows
    want = Counter()
    for r in rows:
        if r["spesifikasi"] == "spesifikasi":
            continue
        pairs = literal_pairs(r["spesifikasi"])
        if pairs is None:
            want[(r["batch_id"], r["line_no"], None, None)] += 1
            continue
        attrs = {}
        for k, v in pairs:
            attrs.setdefault(norm(k), v)
        want[(r["batch_id"], r["line_no"], tuple(sorted(attrs.items())), len(pairs))] += 1
    assert rows_of(crawl.spec_attribute_map(raw(spark, data_dir))) == want
