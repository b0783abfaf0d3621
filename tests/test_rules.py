"""Cleaning rules on small handwritten landing rows (all listings are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hunian.config import DASHBOARD_PUBLISHED_NAMES, LANDING_COLUMNS, LISTING_COLUMNS
from hunian.functions.parsing import area_m2, parse_price, power_watt
from hunian.plans import listings, monitoring
from hunian.plans.jobs import LANDING_SCHEMA
from hunian.sources import landing as landing_io
from hunian.sources import snapshot

BASE = {
    "harga": "Rp 1 Miliar", "alamat": "Kec1, Tangerang", "tipe_properti": "Rumah",
    "sertifikat": "SHM - Sertifikat Hak Milik", "luas_tanah": "100 m²", "luas_bangunan": "80 m²",
    "daya_listrik": "2200 Watt", "kondisi_perabotan": "Furnished", "jumlah_lantai": "1",
}


def landing_rows(spark, rows):
    """Landing rows from partial dicts; ingest order follows list order."""
    t0 = dt.datetime(2024, 1, 1)
    data = []
    for i, r in enumerate(rows):
        full = {**BASE, "id_iklan": f"hos{i}", **r}
        data.append((i + 1, "b1", t0 + dt.timedelta(minutes=i), *[full.get(c) for c in LISTING_COLUMNS]))
    return spark.createDataFrame(data, LANDING_SCHEMA)


def test_first_row_wins_even_when_it_fails_a_filter(spark):
    df = landing_rows(spark, [{"id_iklan": "hosA", "tipe_properti": "Apartemen"}, {"id_iklan": "hosA"},
                              {"id_iklan": None, "harga": "Rp 1 Juta"}, {"id_iklan": None, "harga": "Rp 2 Juta"}])
    assert listings.eligible_listings(df).filter("id_iklan = 'hosA'").count() == 0
    nulls = listings.dedupe_first_listing(df).filter(F.col("id_iklan").isNull()).collect()
    assert [r["harga"] for r in nulls] == ["Rp 1 Juta"]


def test_city_match_is_exact_and_untrimmed(spark):
    addrs = ["A,Tangerang", "A, Tangerang Selatan", "A", None, "A, B, Tangerang", "A, tangerang", "A, Tangerang"]
    df = landing_rows(spark, [{"alamat": a} for a in addrs])
    assert [r["kecamatan"] for r in listings.eligible_listings(df).collect()] == ["A"]


@pytest.mark.parametrize("text,want,exact", [
    ("Rp 700 Juta", 700, 700), ("Rp 2,2 Miliar", 2200, 2200), ("Rp 1,5 Triliun", 1500000, 1500000),
    ("Rp 99,9 Juta", 99, 99), ("Rp 2,01 Miliar", 2009, 2010), ("Rp 500 Ribu", None, None),
    ("Rp 1.250,5 Juta", None, None), (None, None, None), ("Rp 1.250 Juta", 1, 1), ("Nego", None, None),
    ("Rp 2,45 miliar", None, None),
])
def test_price_parse(spark, text, want, exact):
    row = spark.createDataFrame([(text,)], "h string").select(
        parse_price("h").alias("p"), parse_price("h", exact=True).alias("e")).collect()[0]
    assert (row["p"], row["e"]) == (want, exact)


def test_floors_compare_area_text(spark):
    df = landing_rows(spark, [{"jumlah_lantai": None, "luas_bangunan": "90 m²", "luas_tanah": "120 m²"}])
    row = listings.infer_floors(df).collect()[0]
    assert (row["floors_text"], row["floors_numeric"]) == (2, 1)


def test_areas_and_power(spark):
    df = spark.createDataFrame([("1.200 m²", "2.200 Watt"), (" 90 m² ", "Lainnya Watt"), ("90 m²", "2200 watt")],
                               "a string, w string")
    got = [(r[0], r[1]) for r in df.select(area_m2("a"), power_watt("w")).collect()]
    assert got == [(None, 2.2), (90, None), (90, None)]


def test_district_without_known_furnishing(spark):
    df = landing_rows(spark, [{"alamat": "Sepi, Tangerang", "kondisi_perabotan": None}])
    dash = listings.dashboard_table(df).collect()
    feat = listings.feature_table(df).collect()
    assert dash[0]["Kondisi"] is None and feat[0]["kondisi_perabotan"] == 1


def test_fractional_codes_become_equal_rows(spark):
    rows = [{"alamat": "Q, Tangerang", "kondisi_perabotan": "Furnished", "harga": "Rp 500 Juta"},
            {"alamat": "Q, Tangerang", "kondisi_perabotan": "Furnished", "harga": "Rp 500 Juta"},
            {"alamat": "Q, Tangerang", "kondisi_perabotan": "Unfurnished", "harga": "Rp 900 Juta"},
            {"alamat": "Q, Tangerang", "kondisi_perabotan": None, "harga": "Rp 510 Juta"},
            {"alamat": "Q, Tangerang", "kondisi_perabotan": "Unfurnished", "harga": "Rp 510 Juta"}]
    feat = listings.feature_table(landing_rows(spark, rows)).filter("price = 510").collect()
    assert len(feat) == 2 and len({tuple(r) for r in feat}) == 1


def test_dashboard_caps_at_their_bounds(spark):
    ok = {"harga": "Rp 9999 Juta"}
    cases = [ok, {"harga": "Rp 10 Miliar"}, {"daya_listrik": "20000 Watt"}, {"kamar_mandi": "10"},
             {"jumlah_lantai": "4"}, {"kamar_mandi_pembantu": "2"}, {"kamar_pembantu": "2"},
             {"kamar_tidur": "20"}, {"luas_bangunan": "1000 m²"}, {"luas_tanah": "1000 m²", "luas_bangunan": "1 m²"},
             {"jumlah_lantai": "3,5"}]
    df = landing_rows(spark, [{**c, "alamat": f"K{i}, Tangerang"} for i, c in enumerate(cases)])
    kept = sorted(r["Kecamatan"] for r in listings.dashboard_table(df).collect())
    assert kept == ["K0", "K4", "K5", "K6", "K7", "K8", "K9"]


def test_feature_price_band_is_exclusive(spark):
    df = landing_rows(spark, [{"harga": f"Rp {p} Juta", "alamat": f"K{p}, Tangerang"} for p in (150, 151, 9999, 10000)])
    assert sorted(r["price"] for r in listings.feature_table(df).collect()) == [151, 9999]


def test_snapshot_replaced_whole_and_kept_on_bad_columns(spark, tmp_path):
    root = str(tmp_path / "served")
    big = spark.range(10).select(*[F.lit(1).alias(c) for c in DASHBOARD_PUBLISHED_NAMES])
    snapshot.publish(big, root, DASHBOARD_PUBLISHED_NAMES)
    snapshot.publish(big.limit(5), root, DASHBOARD_PUBLISHED_NAMES)
    assert snapshot.read_snapshot(spark, root).count() == 5
    with pytest.raises(snapshot.SnapshotSchemaError):
        snapshot.publish(big.drop("LT"), root, DASHBOARD_PUBLISHED_NAMES)
    assert snapshot.read_snapshot(spark, root).count() == 5


def test_append_conforms_by_name_and_orders(spark, tmp_path):
    existing = landing_rows(spark, [{}])
    batch = spark.createDataFrame([("b9", 2, "Rp 2 Miliar", "hosZ"), ("b9", 1, "Rp 1 Miliar", "hosY")],
                                  "batch_id string, line_no long, harga string, ID_IKLAN string")
    appended = landing_io.append_batches(existing, batch, str(tmp_path / "app")).orderBy("ingest_seq").collect()
    assert [r["id_iklan"] for r in appended] == ["hosY", "hosZ"]
    assert all(r["ingest_seq"] > 1 and r["hook"] is None for r in appended)
    assert appended[0]["loaded_at"] >= existing.collect()[0]["loaded_at"]
    with pytest.raises(landing_io.ExtraColumnsError):
        landing_io.conform_to_listing(batch.withColumn("nomor_lantai", F.lit("1")), strict=True)
    assert landing_io.landed_after_append(existing, spark.read.parquet(str(tmp_path / "app"))).columns == \
        list(LANDING_COLUMNS)


def test_one_row_bin_has_no_r2(spark):
    rows = [("ref", 100.0, 110.0), ("ref", 900.0, 800.0), ("ref", 1000.0, 990.0), ("curr", 500.0, float("nan"))]
    df = spark.createDataFrame(rows, "dataset string, target double, prediction double")
    out = {r["bin"]: r for r in monitoring.regression_quality(df).collect()}
    assert {b: r["n"] for b, r in out.items()} == {1: 1, 9: 1, 10: 1}
    assert all(r["r2"] is None for r in out.values())
    assert out[10]["bin_low"] == pytest.approx(910.0) and out[10]["bin_high"] == pytest.approx(1000.0)


def test_group_median_null_keys_keep_their_own_value(spark):
    from hunian.operators.medians import median_or_own
    rows = [(1, None, 10), (2, None, 30), (3, 2200.0, 50), (4, 2200.0, 150), (5, 2200.0, 200)]
    df = spark.createDataFrame(rows, "id long, daya double, lb long")
    got = dict(median_or_own(df, ["daya"], "lb", "m").select("id", "m").collect())
    assert got == {1: 10.0, 2: 30.0, 3: 150.0, 4: 150.0, 5: 150.0}


def test_district_alias_audit_normalises_case_and_spaces(spark):
    from hunian.plans.reports import district_alias_audit
    # Made-up addresses: one district written four ways, one written once.
    addrs = ["Kebon Jeruk, Tangerang", "Kebon Jeruk, Tangerang", "kebon  jeruk, Tangerang",
             "Kebon Jeruk, Tangerang", " Kebon Jeruk , Tangerang", "Cipete, Tangerang"]
    df = landing_rows(spark, [{"alamat": a} for a in addrs])
    got = {r["spelling"]: (r["normalised"], r["n_adverts"], r["canonical"], r["is_canonical"])
           for r in district_alias_audit(df).collect()}
    assert set(got) == {"Kebon Jeruk", "kebon  jeruk", "Kebon Jeruk", " Kebon Jeruk "}
    assert all(v[0] == "kebon jeruk" and v[2] == "Kebon Jeruk" for v in got.values())
    assert got["Kebon Jeruk"][1:] == (2, "Kebon Jeruk", True) and got["kebon  jeruk"][3] is False
