"""Price model quality, error reports, and the approximate and sampling jobs within their bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hunian.plans import jobs, listings
from hunian.plans.reports import amenity_frequency
from hunian.sources.tables import landing
from compare import duckdb_connection, rows_of


def test_score_prices_quality(spark, sf01):
    scored = jobs.score_prices(spark, sf01)
    rows = scored.collect()
    assert {r["dataset"] for r in rows} == {"ref", "curr"}
    assert all(r["prediction"] is not None and math.isfinite(r["prediction"]) and r["prediction"] >= 0 for r in rows)
    curr = [(float(r["price"]), r["prediction"]) for r in rows if r["dataset"] == "curr"]
    mean = sum(t for t, _ in curr) / len(curr)
    r2 = 1 - sum((p - t) ** 2 for t, p in curr) / sum((t - mean) ** 2 for t, _ in curr)
    ape = sorted(abs(p - t) / t for t, p in curr)
    assert r2 >= 0.5 and ape[len(ape) // 2] < 0.3
    report = jobs.price_model_report(spark, sf01)
    assert report.filter("dataset = 'curr'").agg(F.sum("n")).collect()[0][0] == len(curr)


def test_prediction_error_by_district(spark, sf01):
    import statistics
    from hunian.plans import crawl
    from hunian.sources.tables import raw
    district = {}
    for r in landing(spark, sf01).select("ingest_seq", "id_iklan", "alamat").orderBy("ingest_seq").collect():
        if r["id_iklan"] is not None and r["id_iklan"] not in district:
            district[r["id_iklan"]] = r["alamat"].split(",")[0] if r["alamat"] is not None else None
    lines = crawl.widen_listings(raw(spark, sf01)).select("batch_id", "line_no", "id_iklan", "alamat").collect()
    for r in sorted(lines, key=lambda r: (r["batch_id"], r["line_no"])):
        if r["id_iklan"] is not None and r["id_iklan"] not in district:
            district[r["id_iklan"]] = r["alamat"].split(",")[0] if r["alamat"] is not None else None
    groups = defaultdict(list)
    for r in spark.read.parquet(sf01 + "/price_predictions.parquet").collect():
        t, p = r["target"], r["prediction"]
        if t is None or p is None or math.isnan(t) or math.isnan(p):
            continue
        k = district.get(r["id_iklan"])
        groups[(r["dataset"], "unknown" if k is None else k)].append((t, p))
    want = Counter()
    for (ds, k), tp in groups.items():
        apes = [abs(p - t) / abs(t) for t, p in tp if t != 0]
        want[(ds, k, len(tp), round(sum(abs(p - t) for t, p in tp) / len(tp), 6),
              round(statistics.median(apes), 6) if apes else None)] += 1
    assert rows_of(jobs.prediction_error_by_district(spark, sf01)) == want


def test_approx_quantiles_within_rank_band(spark, sf01):
    elig = listings.eligible_listings(landing(spark, sf01)).filter("price IS NOT NULL")
    prices = defaultdict(list)
    for r in elig.select("kecamatan", "price").collect():
        prices[r[0]].append(r[1])
    for r in jobs.approx_price_quantiles_by_district(spark, sf01).collect():
        vals = sorted(prices[r["kecamatan"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_bounds(spark, sf01):
    from hunian.plans import crawl
    from hunian.sources.tables import raw
    rows = (landing(spark, sf01).select("alamat", "id_iklan").collect()
            + crawl.widen_listings(raw(spark, sf01)).select("alamat", "id_iklan").collect())
    ids = defaultdict(set)
    for r in rows:
        if r["alamat"] is not None and r["id_iklan"] is not None:
            ids[r["alamat"].split(",")[0]].add(r["id_iklan"])
    got = {r[0]: r[1] for r in jobs.approx_distinct_adverts_by_district(spark, sf01).collect()}
    assert set(got) == set(ids)
    for k, s in ids.items():
        n = len(s)
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_price_drift_matches_python(spark, sf01):
    import statistics
    from hunian.plans import crawl
    from hunian.sources.tables import read_table
    landed = listings.eligible_listings(landing(spark, sf01)).select("kecamatan", "price").collect()
    fresh = listings.eligible_listings(crawl.widen_as_landing(read_table(spark, sf01, "raw_listings"))).select(
        "kecamatan", "price").collect()
    groups = defaultdict(lambda: ([], []))
    for side, rows in ((0, landed), (1, fresh)):
        for r in rows:
            vals = groups[r["kecamatan"]][side]
            if r["price"] is not None:
                vals.append(r["price"])
    want = Counter()
    for k, (a, b) in groups.items():
        ma = statistics.median(a) if a else None
        mb = statistics.median(b) if b else None
        pct = None if ma is None or mb is None or ma == 0 else round((mb - ma) / ma * 100, 6)
        want[(k, len(a), len(b), None if ma is None else round(float(ma), 6),
              None if mb is None else round(float(mb), 6), pct)] += 1
    assert rows_of(jobs.landed_vs_raw_price_drift(spark, sf01)) == want


def test_approx_top_amenities_bounds(spark, sf01):
    exact = {r["amenity"]: r["n_listings"] for r in amenity_frequency(landing(spark, sf01)).collect()}
    got = {r["amenity"]: r["n_est"] for r in jobs.approx_top_amenities(spark, sf01).collect()}
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for a, c in exact.items():
        if c > twentieth:
            assert a in got
    assert all(got[a] == exact[a] for a in got)


def test_stratified_sample_bounds_and_repeatable(spark, sf01):
    first = rows_of(jobs.dedupe_first_listing(spark, sf01).select("ingest_seq", F.get(F.split("alamat", ","), 0)))
    per = Counter(k[1] for k in first if k[1] is not None)
    sample = jobs.stratified_sample_by_district(spark, sf01)
    got = Counter(r["kecamatan"] for r in sample.collect())
    for k, n in per.items():
        assert got[k] >= 1
        assert abs(got[k] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1 or got[k] == 1
    assert rows_of(sample) == rows_of(jobs.stratified_sample_by_district(spark, sf01))


def test_advert_lifetime_matches_python(spark, sf01):
    import statistics
    from hunian.plans import crawl
    from hunian.sources.tables import raw
    land = landing(spark, sf01).select("ingest_seq", "id_iklan", "alamat", "loaded_at").collect()
    lines = crawl.widen_listings(raw(spark, sf01), extra=("fetched_at",)).select(
        "batch_id", "line_no", "id_iklan", "alamat", "fetched_at").collect()
    district, times = {}, defaultdict(list)
    for r in sorted(land, key=lambda r: r["ingest_seq"]):
        if r["id_iklan"] is not None:
            district.setdefault(r["id_iklan"], r["alamat"].split(",")[0] if r["alamat"] is not None else None)
            times[r["id_iklan"]].append(r["loaded_at"])
    for r in sorted(lines, key=lambda r: (r["batch_id"], r["line_no"])):
        if r["id_iklan"] is not None:
            district.setdefault(r["id_iklan"], r["alamat"].split(",")[0] if r["alamat"] is not None else None)
            times[r["id_iklan"]].append(r["fetched_at"])
    per = defaultdict(list)
    for i, ts in times.items():
        k = district.get(i)
        per["unknown" if k is None else k].append(((max(ts) - min(ts)).total_seconds() / 86400, len(ts)))
    want = Counter()
    for k, v in per.items():
        d = [x for x, _ in v]
        want[(k, len(v), round(statistics.median(d), 6), round(sum(d) / len(d), 6),
              sum(1 for _, n in v if n == 1))] += 1
    assert rows_of(jobs.advert_lifetime(spark, sf01)) == want
