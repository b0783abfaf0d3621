"""Streaming jobs over small made-up crawl files, with replays and a restart mid-way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hunian.functions.parsing import parse_price
from hunian.plans import crawl
from hunian.streaming import crawl_stream
from compare import rows_of

T0 = dt.datetime(2024, 5, 1, 8, 0)


def spec(i, price_id):
    return f"[('ID Iklan', '{price_id}'), ('Kamar Tidur', '{i % 4 + 1}')]"


# Made-up crawl files: (batch_id, [(line_no, harga, alamat, spesifikasi)]).
FILES = [
    ("b1", [(1, "Rp 900 Juta", "A, Tangerang", spec(1, "hos1")),
            (2, "harga", "alamat", "spesifikasi"),
            (3, "Rp 800 Juta", "B, Tangerang", "[('ID Iklan', 'hos2'), ('Luas"),
            (4, "Rp 700 Juta", None, spec(4, "hos3"))]),
    ("b2", [(1, "Rp 850 Juta", "A, Tangerang", spec(5, "hos1")),
            (2, "Rp 1 Miliar", "C, Tangerang", spec(6, "hos9")),
            (3, None, "C, Tangerang", "[]")]),
    ("b1", [(1, "Rp 900 Juta", "A, Tangerang", spec(1, "hos1")),
            (4, "Rp 700 Juta", None, spec(4, "hos3"))]),
    ("b3", [(1, "Rp 600 Juta", "A,Tangerang", spec(7, "hos1")),
            (2, "Rp 990 Juta", "C, Tangerang", spec(8, "hos9")),
            (3, "Nego", "C, Tangerang", spec(9, "hos9")),
            (4, "Rp 980 Juta", "D, Tangerang", None)]),
]


def fetched(batch, line_no):
    """Copies of a line are identical, so the fetch time depends on the line alone."""
    return T0 + dt.timedelta(days=int(batch[1:]), minutes=line_no)


def write_file(spark, root, n):
    batch, lines = FILES[n]
    rows = [(batch, ln, fetched(batch, ln), h, a, None, s) for ln, h, a, s in lines]
    spark.createDataFrame(rows, crawl_stream.RAW_SCHEMA).coalesce(1).write.parquet(f"{root}/file{n}")


def all_lines(spark):
    rows = [(b, ln, fetched(b, ln), h, a, None, s) for b, lines in FILES for ln, h, a, s in lines]
    return spark.createDataFrame(rows, crawl_stream.RAW_SCHEMA)


def run_twice(spark, tmp_path, job):
    """Deliver two files, run, deliver the rest, run again on the same checkpoint."""
    src = str(tmp_path / "src")
    for n in range(2):
        write_file(spark, src, n)
    job(src)
    for n in range(2, len(FILES)):
        write_file(spark, src, n)
    return job(src)


def test_incremental_ingest_lands_each_line_once(spark, tmp_path):
    out, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    got = run_twice(spark, tmp_path, lambda src: crawl_stream.incremental_ingest(spark, src, out, ckpt, 1))
    want = crawl.widen_listings(crawl.distinct_lines(all_lines(spark)), extra=("fetched_at",)).select(*got.columns)
    assert rows_of(got) == rows_of(want)
    assert got.count() == 10


def test_stream_quarantine_matches_batch(spark, tmp_path):
    q, landed, ckpt = str(tmp_path / "q"), str(tmp_path / "landed"), str(tmp_path / "ckpt")
    got = run_twice(spark, tmp_path, lambda src: crawl_stream.stream_quarantine(spark, src, landed, q, ckpt, 1))
    assert rows_of(got) == rows_of(crawl.quarantine_bad_specs(all_lines(spark)))
    assert sorted(r["reason"] for r in got.collect()) == ["empty", "null", "unreadable"]
    assert crawl_stream.landed_files(spark, landed, crawl_stream.LANDED_SCHEMA).count() == 7


def test_stream_district_counts(spark, tmp_path):
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    got = run_twice(spark, tmp_path, lambda src: crawl_stream.stream_district_counts(spark, src, out, ckpt, 1))
    lines = crawl.distinct_lines(all_lines(spark)).filter(~F.col("spesifikasi").eqNullSafe("spesifikasi")
                                                          & F.col("alamat").isNotNull())
    want = lines.groupBy(F.get(F.split("alamat", ","), 0).alias("kecamatan"),
                         F.to_date("fetched_at").alias("fetch_day")).count()
    assert rows_of(got.select("kecamatan", "fetch_day", "n_lines")) == rows_of(want)


def test_stream_new_adverts(spark, tmp_path):
    landing = spark.createDataFrame([(1, "hos2", "Rp 1 Miliar"), (2, None, None)],
                                    "ingest_seq long, id_iklan string, harga string")
    out, ckpt = str(tmp_path / "new"), str(tmp_path / "ckpt")
    got = run_twice(spark, tmp_path, lambda src: crawl_stream.stream_new_adverts(spark, src, landing, out, ckpt, 1))
    by_id = {r["id_iklan"]: (r["first_batch_id"], r["first_line_no"], r["n_lines"]) for r in got.collect()}
    assert by_id == {"hos1": ("b1", 1, 3), "hos3": ("b1", 4, 1), "hos9": ("b2", 2, 3)}


def test_stream_price_drops_matches_a_walk_in_crawl_order(spark, tmp_path):
    landing = spark.createDataFrame([(1, "hos9", "Rp 2 Miliar"), (2, "hos9", "Rp 995 Juta"), (3, "hos3", None)],
                                    "ingest_seq long, id_iklan string, harga string")
    out, ckpt = str(tmp_path / "drops"), str(tmp_path / "ckpt")
    got = run_twice(spark, tmp_path,
                    lambda src: crawl_stream.stream_price_drops(spark, src, landing, out, ckpt, 1))
    lines = crawl.widen_listings(crawl.distinct_lines(all_lines(spark))).select(
        "batch_id", "line_no", "id_iklan", parse_price("harga").alias("p")).orderBy("batch_id", "line_no").collect()
    last = {"hos9": 995}
    want = set()
    for r in lines:
        if r["id_iklan"] is None or r["p"] is None:
            continue
        if r["id_iklan"] in last and r["p"] < last[r["id_iklan"]]:
            want.add((r["batch_id"], r["line_no"], r["id_iklan"], last[r["id_iklan"]], r["p"]))
        last[r["id_iklan"]] = r["p"]
    assert {tuple(r) for r in got.collect()} == want
    assert got.count() == len(want) == 3


def test_stop_while_a_file_is_replaced_loses_nothing(spark, tmp_path):
    """The first run stops after a micro-batch has written half of its files; the next one takes it up again."""
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "landed", "ckpt"))
    write_file(spark, src, 0)
    crawl_stream.incremental_ingest(spark, src, out, ckpt, 1)
    write_file(spark, src, 2)
    # Made up for the test: an uncommitted folder, as a stop in the middle of writing leaves it.
    (tmp_path / "landed" / f"{1:012d}" / "v-0-stopped").mkdir(parents=True)
    (tmp_path / "landed" / f"{1:012d}" / "v-0-stopped" / "part-0.parquet").write_bytes(b"half")
    assert crawl_stream.landed_files(spark, out, crawl_stream.LANDED_SCHEMA).count() == 3
    assert crawl_stream.incremental_ingest(spark, src, out, ckpt, 1).count() == 3


def test_micro_batch_that_runs_again_counts_once(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "counts", "ckpt"))
    for n in range(3):
        write_file(spark, src, n)
    want = rows_of(crawl_stream.stream_district_counts(spark, src, out, ckpt, 1))
    # The last micro-batch did its work, but stopped before that was recorded.
    last = max(tmp_path.glob("ckpt/commits/[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    assert rows_of(crawl_stream.stream_district_counts(spark, src, out, ckpt, 1)) == want


def test_marks_of_lines_beyond_one_entry(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "counts", "ckpt"))
    lines = spark.range(0, 150_000, 7).selectExpr(
        "'b1' as batch_id", "id as line_no", "timestamp_ntz'2024-05-01 00:00:00' as fetched_at", "'x' as harga",
        "'A, Tangerang' as alamat", "cast(null as string) as fasilitas", "'[]' as spesifikasi")
    for copy in range(2):
        lines.where(f"line_no % 2 = 0 or {copy} = 1").write.parquet(f"{src}/{copy}")
    found = crawl_stream.stream_district_counts(spark, src, out, ckpt, 1).collect()
    assert [r.n_lines for r in found] == [lines.count()]


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "landed", "ckpt"))
    lines = all_lines(spark)
    for copy in range(10):
        lines.withColumn("batch_id", F.concat("batch_id", F.lit(f"-{copy}"))).coalesce(1).write.parquet(f"{src}/{copy}")
    assert crawl_stream.incremental_ingest(spark, src, out, ckpt).count() == 100
    assert len(list((tmp_path / "landed").iterdir())) == 1


def test_price_drops_keep_no_state_per_advert(spark, tmp_path):
    """Known prices are rows of the alerts' own table, which many adverts don't slow down."""
    landing = spark.createDataFrame([(1, "hos9", "Rp 2 Miliar")], "ingest_seq long, id_iklan string, harga string")
    out, ckpt = str(tmp_path / "drops"), str(tmp_path / "ckpt")
    got = run_twice(spark, tmp_path, lambda src: crawl_stream.stream_price_drops(spark, src, landing, out, ckpt, 1))
    assert {(r.batch_id, r.line_no, r.old_price) for r in got.collect()} == {("b2", 1, 900), ("b3", 1, 850), ("b2", 2, 2000), ("b3", 2, 1000)}
    assert not (tmp_path / "ckpt" / "state").exists()


def test_state_has_at_most_one_partition_per_core(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "counts", "ckpt"))
    write_file(spark, src, 0)
    name, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * cores))
    try:
        crawl_stream.stream_district_counts(spark, src, out, ckpt)
        assert spark.conf.get(name) == str(4 * cores)
    finally:
        spark.conf.set(name, before)
    assert 0 < len(list((tmp_path / "ckpt/state/0").glob("[0-9]*"))) <= cores
