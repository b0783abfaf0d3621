"""Ordered work over slices equals plain windows when the data span many partitions.

Small partition targets make a few thousand rows behave like a large table: each
use of a range-partitioned frame may then get its own bounds and merged partitions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hunian.functions.specs import spec_pairs, spec_problem
from hunian.operators.ranking import rank_within
from hunian.operators.sequences import sequence_context

SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def many_rows(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    for k, v in SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    key = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
    order = F.xxhash64("id")
    yield spark.range(60_000).select(key.alias("k"), order.alias("at"), (order % 1000).alias("v"), F.repeat(F.lit("x"), 30).alias("wide"))
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_sequences_keep_every_row(many_rows):
    w = Window.partitionBy("k").orderBy("at")
    plain = many_rows.select("k", "at", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"), F.row_number().over(w).cast("long").alias("i"))
    sliced = sequence_context(many_rows, "k", ["at"], ["v"]).select("k", "at", "_prev.v", F.col("_next.v").alias("n"), "_pos")
    assert sliced.count() == 60_000
    assert sliced.exceptAll(plain).count() == 0


def test_ranks_keep_every_row(many_rows):
    plain = many_rows.select("k", "at", F.rank().over(Window.partitionBy("k").orderBy("v")).cast("long").alias("rank"))
    sliced = rank_within(many_rows, "k", "v").select("k", "at", "rank")
    assert sliced.count() == 60_000
    assert sliced.exceptAll(plain).count() == 0


def test_pairs_need_matching_brackets(spark):
    specs = ["[('a', 'b']]", "[['a', 'b')]", "[('a', 'b')]", "[['a', \"b\"]]", "[]", "[ ]"]
    rows = spark.createDataFrame(list(enumerate(specs)), "i int, s string")
    got = [(r[0] and [tuple(p) for p in r[0]], r[1]) for r in rows.orderBy("i").select(spec_pairs("s"), spec_problem("s")).collect()]
    assert got == [(None, "unreadable")] * 2 + [([("a", "b")], None)] * 2 + [([], "empty"), ([], None)]
