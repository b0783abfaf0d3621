"""Filled-in sightings, rolling medians, extra specifications and misspelt places, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from hunian.config import ATTRIBUTE_COLUMNS, LISTING_COLUMNS
from hunian.operators.rolling import rolling_median
from hunian.operators.sequences import fill_forward
from hunian.plans import crawl, gazetteer, history, jobs
from hunian.sources.tables import landing, raw, read_table


# ------------------------------------------------------------- gaps filled with what was known

def walked(rows, key, order, cols):
    known, out = defaultdict(dict), []
    for r in sorted(rows, key=order):
        n = 0
        if r[key] is not None:
            for c in cols:
                if r[c] is not None:
                    known[r[key]][c] = r[c]
                elif c in known[r[key]]:
                    r[c], n = known[r[key]][c], n + 1
        out.append({**r, "n_filled": n})
    return out


def as_counter(rows):
    return Counter(tuple(sorted(r.items())) for r in rows)


def test_listings_as_known_equal_a_walk_in_order(spark, odd):
    lan, rw = landing(spark, odd), raw(spark, odd)
    sightings = [{"source": "landing", "row_no": r.ingest_seq, "seen_at": r.loaded_at, **{c: r[c] for c in ["batch_id", *LISTING_COLUMNS]}} for r in lan.collect()]
    crawled = crawl.widen_listings(rw.dropDuplicates(["batch_id", "line_no"]), extra=("fetched_at",))
    sightings += [{"source": "raw", "row_no": r.line_no, "seen_at": r.fetched_at, **{c: r[c] for c in ["batch_id", *LISTING_COLUMNS]}} for r in crawled.collect()]
    order = lambda r: (r["seen_at"], r["source"], r["batch_id"] if r["source"] == "raw" else "", r["row_no"])
    want = walked(sightings, "id_iklan", order, [c for c in LISTING_COLUMNS if c != "id_iklan"])
    assert as_counter(r.asDict() for r in history.listings_as_known(lan, rw).collect()) == as_counter(want)


def test_crawl_lines_are_widened_once(spark, odd):
    known = history.listings_as_known(landing(spark, odd), raw(spark, odd))
    assert "spesifikasi" not in known._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def many_slices(spark):
    """Keeps small ranges apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_one_advert_over_many_slices(spark, many_slices):
    draw = random.Random(6)
    rows = [{"k": "hot" if i % 10 else draw.choice(["a", None]), "at": i, "x": draw.choice([None] * 400 + [i]), "y": str(i) if i < 3 else None} for i in range(6_000)]
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "k string, at long, x long, y string").repartition(8)
    slices = table.repartitionByRange("k", "at").select("k", F.spark_partition_id().alias("p")).where("k = 'hot'").distinct().count()
    assert slices > 3
    got = fill_forward(table, "k", ["at"], ["x", "y"], "n_filled")
    assert as_counter(r.asDict() for r in got.collect()) == as_counter(walked(rows, "k", lambda r: r["at"], ["x", "y"]))


# ------------------------------------------------------------- rolling medians

def brute_medians(rows, days):
    by_group, last = defaultdict(list), max(r[1] for r in rows)
    for group, day, value in rows:
        by_group[group].append((day, value))
    out = {}
    for group, seen in by_group.items():
        first = min(d for d, _ in seen)
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(n)
            inside = [v for d, v in seen if 0 <= (day - d).days < days]
            if inside:
                out[day, group] = (len(inside), median(inside))
    return out


@pytest.mark.parametrize("days", [1, 2, 7, 64, 90])
def test_rolling_median_equals_full_windows(spark, days):
    draw = random.Random(days)
    day = lambda: dt.date(1969, 11, 20) + dt.timedelta(draw.choice([draw.randrange(60), draw.randrange(200)]))
    rows = [(draw.choice("AAAB"), day(), draw.randrange(40)) for _ in range(400)]
    table = spark.createDataFrame([*rows, (None, day(), 1), ("A", None, 1), ("A", day(), None)], "g string, at date, v long")
    got = {(r.day, r.g): (r.n_rows, r.median) for r in rolling_median(table, "g", "at", "v", days).collect()}
    assert got == brute_medians(rows, days)
    assert rolling_median(table.limit(0), "g", "at", "v", days).count() == 0


def test_rolling_median_prices(spark, odd):
    sightings = history.freehold_sightings(landing(spark, odd), raw(spark, odd)).where("price is not null")
    rows = [(r.kecamatan, r.day, r.price) for r in sightings.collect()]
    got = {(r.day, r.kecamatan): (r.n_sightings, r.median_price) for r in jobs.rolling_median_prices(spark, odd).collect()}
    assert got == brute_medians(rows, 90)


# ------------------------------------------------------------- specifications without a column

@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_extra_specs_equal_the_pairs_of_each_line(spark, request, folder):
    data = request.getfixturevalue(folder)
    delivered = defaultdict(dict)
    for r in read_table(spark, data, "delivered_lines").collect():
        if r.spesifikasi != "spesifikasi":
            delivered[r.delivery_id][r.line_no] = r.spesifikasi
    last = {}
    for r in sorted(read_table(spark, data, "deliveries").collect(), key=lambda r: (r.delivered_at, r.delivery_id)):
        if r.delivery_id in delivered:
            last[r.batch_id] = r.delivery_id
    lines = {(r.batch_id, r.line_no): r.spesifikasi for r in raw(spark, data).collect()}
    lines |= {(batch, "delivered", n): spec for batch, d in last.items() for n, spec in delivered[d].items()}
    table = spark.createDataFrame([(str(i), 0, spec) for i, spec in enumerate(lines.values())], "batch_id string, line_no long, spesifikasi string")
    want = Counter()
    for r in crawl.spec_attribute_map(table).where("attrs is not null").collect():
        want.update((k, v) for k, v in r.attrs.items() if k not in ATTRIBUTE_COLUMNS)
    got = jobs.land_extra_specs(spark, data).collect()
    assert {(r.spec_key, r.value): r.n_rows for r in got} == want
    for r in got:
        kind = "integer" if re.fullmatch("[0-9]+", r.value.strip(" ")) else "decimal" if re.fullmatch("[0-9]+,[0-9]+", r.value.strip(" ")) else "text"
        assert r.value_type == kind


# ------------------------------------------------------------- misspelt places

def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def brute_places(listings, places):
    plain = lambda s: None if s is None else " ".join(s.lower().split())
    known = [(plain(p.nama), plain(p.kota), p) for p in places if plain(p.nama)]
    seen, out = {}, {}
    for r in listings:
        parts = [plain(x) for x in r.alamat.split(",")] + [None] if r.alamat is not None else [None, None]
        name, city = parts[:2]
        if (name, city) not in seen:
            near = [(distance(name, n), c is None or c != city, p.place_id, p) for n, c, p in known if name and abs(len(n) - len(name)) <= 2]
            best = min((x for x in near if x[0] <= 2), key=lambda x: x[:3], default=None)
            seen[name, city] = (best[2], best[0], best[3].latitude, best[3].longitude) if best else (None,) * 4
        out[r.listing_id] = seen[name, city]
    return out


def test_typed_listings_find_the_nearest_name(spark, odd):
    listings, places = (read_table(spark, odd, t) for t in ("typed_listings", "places"))
    got = {r.listing_id: tuple(r)[1:] for r in jobs.locate_typed_listings(spark, odd).collect()}
    assert got == brute_places(listings.collect(), places.collect())


def test_short_long_and_twice_misspelt_names(spark):
    draw = random.Random(7)
    name = lambda n: "".join(draw.choices("abé", k=n))
    names = [name(n) for n in (1, 2, 3, 5, 15, 16, 17, 18, 40) for _ in range(4)] + ["x" * 5_000]
    places = [(i, n, draw.choice(["p", "q", None]), 1.0 * i, 0.0) for i, n in enumerate(names + names[:9] + [None, "  "])]

    def misspelt(text):
        text = list(text)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text) + 1)
            text[at : at + draw.choice([0, 1])] = draw.choice(["", "a", "z"])
        return "".join(text)

    typed = [(i, misspelt(draw.choice(names[:-1])) + draw.choice(["", ", P", ", q,x"])) for i in range(300)]
    typed += [(900, None), (901, ""), (902, " ,p"), (903, "x" * 4_999 + "y")]
    places = spark.createDataFrame(places, "place_id long, nama string, kota string, latitude double, longitude double")
    typed = spark.createDataFrame(typed, "listing_id long, alamat string")
    got = {r.listing_id: tuple(r)[1:] for r in gazetteer.locate_listings(typed, places).collect()}
    want = brute_places(typed.where("listing_id <> 903").collect(), places.where("length(nama) < 4000 or nama is null").collect())
    assert got == {**want, 903: (36, 1, 36.0, 0.0)}


def test_spellings_are_not_sent_to_every_task(spark, odd):
    listings, places = (read_table(spark, odd, t) for t in ("typed_listings", "places"))
    plan = gazetteer.locate_listings(listings, places)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [spelling#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
