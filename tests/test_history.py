"""Advert history jobs against plain Python walks over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hunian.config import LISTING_COLUMNS
from hunian.functions.parsing import parse_price
from hunian.plans import crawl, history, reports
from hunian.plans.listings import eligible_listings
from hunian.sources.tables import landing, raw
from compare import rows_of


@pytest.fixture(scope="module", params=["sf01", "odd"])
def sources(request, spark):
    data_dir = request.getfixturevalue(request.param)
    lan, rw = landing(spark, data_dir), raw(spark, data_dir)
    landed = lan.select("ingest_seq", "loaded_at", parse_price("harga").alias("_p"), *LISTING_COLUMNS).collect()
    crawled = crawl.widen_listings(rw, extra=("fetched_at",)).withColumn("_p", parse_price("harga")).collect()
    ordered = ([("landing", (0, r["ingest_seq"], "", 0), r["loaded_at"], r) for r in landed]
               + [("raw", (1, 0, r["batch_id"], r["line_no"]), r["fetched_at"], r) for r in crawled])
    ordered.sort(key=lambda t: t[1])
    per_id = defaultdict(list)
    for src, order, at, r in ordered:
        if r["id_iklan"] is not None:
            per_id[r["id_iklan"]].append((src, order, at, r))
    return lan, rw, per_id


def test_upsert_latest_wins(sources):
    lan, rw, per_id = sources
    want = Counter()
    for i, rows in per_id.items():
        src, _, _, r = rows[-1]
        want[tuple(r[c] for c in LISTING_COLUMNS) + (src, len(rows))] += 1
    assert rows_of(history.upsert_current_listings(lan, rw)) == want


def test_history_versions(sources):
    lan, rw, per_id = sources
    want = Counter()
    for i, rows in per_id.items():
        versions = []
        for _, _, at, r in rows:
            vals = (r["harga"], r["kondisi_perabotan"], r["kondisi_properti"])
            if not versions or versions[-1][0] != vals:
                versions.append((vals, at))
        for n, (vals, at) in enumerate(versions):
            nxt = versions[n + 1][1] if n + 1 < len(versions) else None
            want[(i, n + 1, *vals, at, nxt, nxt is None and n + 1 == len(versions))] += 1
    got = history.listing_history_scd2(lan, rw)
    assert rows_of(got) == want


def test_price_changes(sources):
    lan, rw, per_id = sources
    want = Counter()
    for i, rows in per_id.items():
        prev, seq = None, 0
        for _, _, at, r in rows:
            p = r["_p"]
            if p is None:
                continue
            if prev is not None and p != prev:
                seq += 1
                pct = None if prev == 0 else round((p - prev) / prev * 100, 6)
                want[(i, seq, prev, p, pct, at)] += 1
            prev = p
    assert rows_of(history.price_changes(lan, rw)) == want


def test_patch_gaps(sources):
    lan, rw, per_id = sources
    want = Counter()
    for i, rows in per_id.items():
        landed = [t for t in rows if t[0] == "landing"]
        if not landed:
            continue
        base = landed[0][3]
        crawled = [t for t in rows if t[0] == "raw"]
        patch = crawled[-1][3] if crawled else None
        vals, filled = [], 0
        for c in LISTING_COLUMNS:
            v = base[c]
            if v is None and patch is not None and patch[c] is not None:
                v, filled = patch[c], filled + 1
            vals.append(v)
        want[(base["ingest_seq"], *vals, filled)] += 1
    assert rows_of(history.patch_listing_gaps(lan, rw)) == want


def test_repost_clusters_are_transitive_components(spark, sf01):
    elig = eligible_listings(landing(spark, sf01)).collect()
    nodes = [r for r in elig if all(r[c] is not None for c in ("id_iklan", "kecamatan", "lt", "lb", "price"))]
    parent = {r["id_iklan"]: r["id_iklan"] for r in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    blocks = defaultdict(list)
    for r in nodes:
        blocks[(r["kecamatan"], r["lt"], r["lb"])].append(r)
    for members in blocks.values():
        for a in members:
            for b in members:
                lo, hi = sorted((a["price"], b["price"]))
                if a["id_iklan"] < b["id_iklan"] and (hi - lo) * 100 <= lo * 5:
                    parent[find(a["id_iklan"])] = find(b["id_iklan"])
    comps = defaultdict(list)
    for i in parent:
        comps[find(i)].append(i)
    want = Counter()
    for ids in comps.values():
        if len(ids) >= 2:
            for i in ids:
                want[(i, min(ids), len(ids))] += 1
    assert rows_of(reports.repost_clusters(eligible_listings(landing(spark, sf01)))) == want
