"""Deliveries landing in a growing table, and the monthly reports over them, against plain Python."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hunian.config import FEATURE_COLUMNS, LANDING_COLUMNS
from hunian.plans import deliveries, history, jobs, monitoring
from hunian.plans.listings import eligible_listings, eligible_with_added, feature_table, typed_firsts
from hunian.sources.snapshot import publish
from hunian.sources.tables import landing, raw, read_table

SPEC = "[('ID Iklan', '%s'), ('Luas Tanah', '90 m²')]"
# Made-up deliveries: (delivery_id, file, day of January, advert ids or whole lists of its lines).
DELIVERED = [
    (1, "a", 2, ["hos1", "hos2"]),
    (2, "b", 3, ["hos3"]),
    (3, "a", 5, ["hos1"]),                                # delivered again with a line missing
    (4, "b", 6, ["hos3", "[('Nomor Lantai', '3')]"]),     # unknown key
    (5, "c", 7, ["spesifikasi"]),                         # only a header line
    (6, "d", 8, []),
    (7, "e", 9, ["[('ID Iklan'", "hos9"]),                # a list cut short does not refuse the file
]


@pytest.fixture(scope="module")
def tables(spark):
    sent = [(i, f, datetime(2025, 1, day)) for i, f, day, _ in DELIVERED]
    lines = [(i, n, "Rp 700 Juta", "Karang, Tangerang", None, s if s[0] in "[s" else SPEC % s)
             for i, _, _, specs in DELIVERED for n, s in enumerate(specs, 1)]
    base = spark.createDataFrame(
        [(5, "old", datetime(2024, 12, 1), *[None] * 32)],
        "ingest_seq long, batch_id string, loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in LANDING_COLUMNS[3:]))
    return (base, spark.createDataFrame(sent + sent[:2], "delivery_id long, batch_id string, delivered_at timestamp_ntz"),
            spark.createDataFrame(lines + lines[:3], "delivery_id long, line_no long, harga string, alamat string, fasilitas string, spesifikasi string"))


WANT = [("old", None), ("b", "hos3"), ("a", "hos1"), ("e", None), ("e", "hos9")]


def landed(df):
    return [(r.batch_id, r.id_iklan) for r in df.orderBy("ingest_seq").collect()]


def test_one_run(spark, tables, tmp_path):
    base, sent, lines = tables
    assert landed(deliveries.land_deliveries(base, sent, lines, str(tmp_path))) == WANT
    verdicts = {r.delivery_id: (r.refused, r.unknown_keys) for r in deliveries.handled_deliveries(spark, str(tmp_path)).collect()}
    assert {i for i, (refused, _) in verdicts.items() if refused} == {4, 5, 6}
    assert verdicts[4] == (True, ["nomor_lantai"])


def test_several_runs_and_repeats(tables, tmp_path):
    base, sent, lines = tables
    for upto in (1, 2, 2, 4, 7, 7):
        out = deliveries.land_deliveries(base, sent.where(f"delivery_id <= {upto}"), lines, str(tmp_path))
    assert landed(out) == WANT


def test_rows_of_a_failed_run_stay_unseen(spark, tables, tmp_path):
    base, sent, lines = tables
    deliveries.land_deliveries(base, sent, lines, str(tmp_path / "other"))
    rows = deliveries._all_versions(spark, str(tmp_path / "other/rows"))
    publish(rows, str(tmp_path / "store/rows"), rows.columns)
    assert landed(deliveries.land_deliveries(base, sent, lines, str(tmp_path / "store"))) == WANT


def test_monthly_runs_end_where_one_run_ends(spark, sf001):
    runs = jobs.scheduled_refreshes(spark, sf001).orderBy("run_month").collect()
    assert runs[-1].landing_rows == jobs.land_deliveries(spark, sf001).count()
    assert sum(r.n_deliveries for r in runs) == read_table(spark, sf001, "deliveries").count()
    assert jobs.scheduled_refreshes(spark, sf001).orderBy("run_month").collect() == runs


def test_added_rows_join_known_adverts(spark, sf001):
    """Later rows count only for new adverts, null ids included, whether or not the first row was eligible."""
    rows = landing(spark, sf001).checkpoint()
    middle = rows.agg(F.median("ingest_seq")).first()[0]
    for before in (F.col("ingest_seq") <= middle, F.col("ingest_seq") < 0, F.col("id_iklan").isNotNull() & (F.col("ingest_seq") <= middle)):
        parts = rows.where(before), rows.where(~before).withColumn("ingest_seq", F.col("ingest_seq") + 10**9)
        want = eligible_listings(parts[0].unionByName(parts[1]))
        got = eligible_with_added(typed_firsts(parts[0]), parts[1])
        assert got.columns == want.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_saved_model_scores_alike(spark, sf001, tmp_path):
    rows = feature_table(landing(spark, sf001)).checkpoint()
    model = monitoring.fit_price_model(rows)
    assert not monitoring.PriceModel.is_saved(spark, str(tmp_path / "model"))
    model.save(str(tmp_path / "model"))
    loaded = monitoring.PriceModel.load(spark, str(tmp_path / "model"))
    assert Counter(map(tuple, loaded.transform(rows).collect())) == Counter(map(tuple, model.transform(rows).collect()))


def test_feature_drift(spark):
    kind = "price long, Kecamatan string, kondisi_perabotan int, luas_bangunan long, luas_tanah long, daya_listrik double"
    old = [(700, "A", 1, 90, 100, 2200.0), (800, "A", 2, 60, None, 1300.0), (900, "B", 1, 60, 80, None), (900, None, 1, 70, 85, 900.0)]
    new = [(800, "B", 1, 90, None, None), (950, "C", 1, 95, None, None)]

    def drift(i):
        a, b = ([r[i] for r in rows if r[i] is not None] for rows in (old, new))
        if not a or not b:
            return None
        if FEATURE_COLUMNS[i] in monitoring.NAMED_FEATURES:
            return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
        return max(abs(bisect.bisect_right(sorted(a), v) / len(a) - bisect.bisect_right(sorted(b), v) / len(b)) for v in a + b)

    found = {r.feature: r for r in monitoring.feature_drift(spark.createDataFrame(old, kind), spark.createDataFrame(new, kind)).collect()}
    for i, name in enumerate(FEATURE_COLUMNS):
        assert found[name].drift == (None if drift(i) is None else pytest.approx(drift(i)))
        assert found[name].null_ref == sum(r[i] is None for r in old) / 4
    empty = monitoring.feature_drift(spark.createDataFrame([], kind), spark.createDataFrame(new, kind)).collect()
    assert {(r.n_ref, r.n_curr, r.null_ref, r.drift) for r in empty} == {(0, 2, None, None)}


def test_market_supply(spark, odd):
    lan, rw = landing(spark, odd), raw(spark, odd)
    seen = defaultdict(list)
    for r in history.source_rows(history.drop_replayed_rows(lan), rw).where("id_iklan is not null").select("id_iklan", "_at").collect():
        seen[r.id_iklan].append(r._at.year * 12 + r._at.month - 1)
    want = defaultdict(lambda: [0, 0, 0])
    for r in history.upsert_current_listings(lan, rw).select("id_iklan", "alamat").collect():
        parts = [*(r.alamat.split(",") if r.alamat is not None else [None]), None]
        lo, hi = min(seen[r.id_iklan]), max(seen[r.id_iklan])
        for m in range(lo, hi + 1):
            cell = want[date(m // 12, m % 12 + 1, 1), parts[1], parts[0]]
            cell[0], cell[1], cell[2] = cell[0] + 1, cell[1] + (m == lo), cell[2] + (m == hi)
    found = {(r.month, r.kota, r.kecamatan): [r.n_active, r.n_new, r.n_last]
             for r in history.market_supply_monthly(lan, rw).collect()}
    assert found == want
