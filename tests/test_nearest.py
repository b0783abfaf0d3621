"""Nearest-class imputation against a row-by-row k-nearest-neighbour search over donors."""

from __future__ import annotations

import random
import statistics

import pytest

from hunian.operators.nearest import impute_nearest


def brute_force(rows, k):
    """Every donor carries its class median; a row takes the mean class of its k nearest donors.

    Donors are ordered by (distance, class), so ties go to the smaller class.
    """
    groups = {}
    for g, cls, x in rows:
        if cls is not None:
            groups.setdefault(g, {}).setdefault(cls, []).append(x)
    medians = {}
    for g, by_cls in groups.items():
        for cls, xs in by_cls.items():
            xs = [x for x in xs if x is not None]
            if xs:
                medians[(g, cls)] = (statistics.median(xs), len(by_cls[cls]))
    out = []
    for g, cls, x in rows:
        if cls is not None:
            out.append(float(cls) if k > 1 else cls)
            continue
        donors = sorted((abs(x - m), c) for (gg, c), (m, n) in medians.items() if gg == g
                        for _ in range(n)) if x is not None else []
        if not donors:
            out.append(None)
        elif k == 1:
            out.append(donors[0][1])
        else:
            taken = donors[:k]
            out.append(sum(c for _, c in taken) / len(taken))
    return out


def random_rows(seed, n=400, groups=6, classes=4):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.randrange(groups)
        cls = rnd.choice([None, None] + list(range(1, classes + 1)))
        x = rnd.choice([None] + [float(rnd.randrange(0, 30))] * 6)
        rows.append((g, cls, x))
    # A group whose only donors have no feature, so no class has a median.
    rows += [(99, 1, None), (99, None, 5.0)]
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("k", [1, 3])
@pytest.mark.parametrize("grouped", [True, False])
def test_matches_brute_force(spark, seed, k, grouped):
    rows = random_rows(seed)
    if not grouped:
        rows = [(0, c, x) for _, c, x in rows]
    data = [(i, g, c, x) for i, (g, c, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g long, cls long, x double")
    out = impute_nearest(df, "cls", "x", out="filled", by=["g"] if grouped else [], k=k)
    got = dict(out.select("id", "filled").collect())
    want = brute_force(rows, k)
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w) if w is not None else got[i] is None, (i, rows[i])


@pytest.mark.parametrize("grouped", [True, False])
def test_many_classes_match_brute_force(spark, grouped):
    rnd = random.Random(7)
    rows = [(rnd.randrange(3), rnd.choice([None, *range(40)]), float(rnd.randrange(500))) for _ in range(600)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, g long, cls long, x double")
    by = ["g"] if grouped else []
    got = dict(impute_nearest(df, "cls", "x", out="f", by=by).select("id", "f").collect())
    want = brute_force([(g if grouped else 0, c, x) for g, c, x in rows], 1)
    assert [got[i] for i in range(len(rows))] == want


def test_tie_goes_to_smaller_class(spark):
    df = spark.createDataFrame([(1, 1300.0, 50), (2, 2200.0, 150), (3, None, 100)], "id long, daya double, lb long")
    got = dict(impute_nearest(df, "daya", "lb", out="d").select("id", "d").collect())
    assert got[3] == 1300.0


def test_three_donors_mean_code(spark):
    # Nearest class Furnished (2) has 2 donors, then Unfurnished (1): k = 3 gives 5/3.
    rows = [(1, "A", 2, 10.0), (2, "A", 2, 10.0), (3, "A", 1, 50.0), (4, "A", 1, 60.0), (5, "A", None, 12.0)]
    df = spark.createDataFrame(rows, "id long, g string, code long, ppm double")
    k1 = dict(impute_nearest(df, "code", "ppm", out="c", by=["g"]).select("id", "c").collect())
    k3 = dict(impute_nearest(df, "code", "ppm", out="c", by=["g"], k=3).select("id", "c").collect())
    assert k1[5] == 2 and k3[5] == pytest.approx(5 / 3)


def test_rank_within_matches_window_rank(spark):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from hunian.operators.ranking import rank_within
    rnd = random.Random(5)
    # One group holds most rows, with many ties.
    rows = [(i, "hot" if rnd.random() < 0.7 else f"g{rnd.randrange(5)}", float(rnd.randrange(50)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(9)
    got = {r["id"]: (r["rank"], r["n"]) for r in rank_within(df, "g", "v").collect()}
    w = Window.partitionBy("g").orderBy("v")
    want = {r["id"]: (r["r"], r["n"]) for r in df.select(
        "id", F.rank().over(w).alias("r"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n")).collect()}
    assert got == want


def test_sequence_context_matches_windows_on_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from hunian.operators.sequences import sequence_context
    rnd = random.Random(11)
    # Most rows belong to one key, so its rows span several range slices.
    rows = [("hot" if rnd.random() < 0.8 else f"k{rnd.randrange(4)}", i, rnd.choice([None, 1, 2, 3]))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, o long, v long").repartition(11)
    got = {(r["k"], r["o"]): (r["_prev"]["v"] if r["_prev"] else "none", r["_next"]["v"] if r["_next"] else "none",
                             r["_pos"]) for r in sequence_context(df, "k", ["o"], ["v"]).collect()}
    w = Window.partitionBy("k").orderBy("o")
    ref = df.select("k", "o", F.lag(F.struct("v")).over(w).alias("p"), F.lead(F.struct("v")).over(w).alias("n"),
                    F.row_number().over(w).alias("pos")).collect()
    want = {(r["k"], r["o"]): (r["p"]["v"] if r["p"] else "none", r["n"]["v"] if r["n"] else "none", r["pos"])
            for r in ref}
    assert got == want


def test_sequence_running_sums_over_slices(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from hunian.operators.sequences import sequence_context
    rnd = random.Random(13)
    rows = [("hot" if rnd.random() < 0.8 else "cold", rnd.randrange(3), i, rnd.randrange(2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "a string, b long, o long, f long").repartition(7)
    got = {r["o"]: r["_sum_f"] for r in sequence_context(df, ["a", "b"], ["o"], [], running=["f"]).collect()}
    w = Window.partitionBy("a", "b").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = {r["o"]: r["s"] for r in df.select("o", F.sum("f").over(w).alias("s")).collect()}
    assert got == want


def test_group_median_matches_median_in_large_odd_and_even_groups(spark):
    from pyspark.sql import functions as F
    from hunian.operators.medians import group_median
    rnd = random.Random(3)
    odd_values = [None, float("nan"), 0.0, -0.0, -1e300, 1e300, float("inf"), 5e-324]
    rows = [("hot", rnd.uniform(-3, 9)) for _ in range(3001)] + [("narrow", 7 + rnd.random() * 1e-9) for _ in range(500)]
    rows += [(rnd.choice([None, "a", "b"]), rnd.choice([*odd_values, 1.0, 2.0, 2.5])) for _ in range(300)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("empty", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: (r["m"], r["n"]) for r in group_median(df, ["k"], "v", "m", "n", drop_null_keys=False).collect()}
    want = {r["k"]: (r["m"], r["n"]) for r in df.groupBy("k").agg(F.median("v").alias("m"), F.count("*").alias("n")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], nan_ok=True), k
    assert None not in {r["k"] for r in group_median(df, ["k"], "v").collect()}
