"""Mixing sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled by a hash of their id and cut into blocks
of equally many words.  The points of a golden-ratio sequence, which fill the
unit interval evenly at every length, pass through the sources' cumulative
weights and so say from which source each slot of the mix takes its next block.
A source whose blocks run out starts again.  Ranks and running sums are taken
within slices of a source and carried over by a small table of slice totals, so
a source with most of the rows still spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hunian.llm.texts import WORD, stored, word_count

#: Words per block: small against any source worth mixing.
BLOCK = 64
#: Odd multiplier next to 2^32 / golden ratio: its multiples modulo 2^32 are the points.
GOLDEN = 2654435769
#: Slices of a source or of the schedule that are ordered each in one task.
SLICES = 1024
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size): the source's share of all words by weight.

    Sources by code point, null last, take the weights in turn.  No target
    exceeds ``most`` times its source's size; the excess goes to the others by
    weight.  The closed form: in order of size per weight, sources are full until
    the rest's share of what is left fits all that follow.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy((F.col("full") / F.col("weight")), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    ranked = sizes.select("source", "source_size", weight.alias("weight"), full.alias("full")).withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))
    ranked = ranked.withColumn("share", F.max(fits).over(everything) * F.col("weight"))
    return ranked.select("source", "source_size", F.least("full", F.coalesce("share", "full")).alias("target"))


def _running(df: DataFrame, group: Column, slice_: Column, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the group's earlier rows, by slice and then by ``order``."""
    df = df.withColumns({"_group": group, "_slice": slice_, "_amount": amount})
    sums = df.groupBy("_group", "_slice").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_group", "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_group", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum("_amount").over(within), F.lit(0))
    return df.withColumn("_own", own).join(offsets, ["_group", "_slice"]).withColumn(name, F.col("_own") + F.col("_offset")).drop(
        "_group", "_slice", "_amount", "_own", "_offset"
    )


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(source_key, block, times): how often the mix takes each block of each source.

    ``targets`` has source_key, source_size and target.  A source of n words has
    ceil(n / block) blocks of equal size and as many slots as its target needs.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / F.lit(block))
    sized = targets.where("source_size > 0").select("source_key", blocks.alias("blocks"), (F.col("target") * blocks / F.col("source_size")).alias("slots"))
    everything = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("upto", F.sum("slots").over(everything))
    count = int(round(placed.agg(F.max("upto")).first()[0] or 0))
    scale = F.lit(float(2**32) / max(count, 1))
    spans = placed.select("source_key", "blocks", ((F.col("upto") - F.col("slots")) * scale).alias("from"), (F.col("upto") * scale).alias("to"))
    cell = float(2**32 / SLICES)
    cells = F.sequence(F.floor(F.col("from") / cell), F.least(F.floor(F.col("to") / cell), F.lit(SLICES - 1)))
    spans = spans.select("*", F.explode(cells).alias("cell"))
    point = F.pmod(F.pmod(F.col("id"), F.lit(2**32)) * F.lit(GOLDEN), F.lit(2**32))
    slots = spark.range(count).select("id", point.alias("point"), F.floor(point / cell).alias("cell"))
    taken = slots.join(spans, "cell").where("point >= from and point < to").select("id", "source_key", "blocks")
    run = F.floor(F.col("id") / max(1, count // SLICES))
    ranked = _running(taken, F.col("source_key"), run, [F.col("id")], F.lit(1), "rank")
    kept = ranked.where(F.col("rank") < MOST_REPEATS * F.col("blocks"))
    return kept.groupBy("source_key", F.pmod("rank", "blocks").alias("block")).agg(F.count("*").alias("times"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = BLOCK) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every document.

    ``size`` is its number of words, ``taken`` how many the mix takes of them,
    repeats counted.  Null and empty texts have size 0; null is a source of its
    own, after the others.  Rows with equal ids are separate documents.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("_order")))
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sums, weights).withColumn("source_key", key))
    slice_ = F.shiftrightunsigned("_order", 54)
    at = _running(sized.withColumn("source_key", key), F.col("source_key"), slice_, [F.col("_order"), F.col("doc_id"), F.col("size")], F.col("size"), "_at")
    at = at.join(targets.select("source_key", "source_size", "target"), "source_key")
    # Block i of n blocks over s words begins at word ceil(i * s / n).
    blocks = F.ceil(F.col("source_size") / F.lit(block))
    begins = lambda i: F.ceil(i * F.col("source_size") / F.col("_blocks"))
    first, last = (F.floor(w * F.col("_blocks") / F.col("source_size")) for w in (F.col("_at"), F.col("_at") + F.col("size") - 1))
    touched = F.when(F.col("size") > 0, F.sequence(F.greatest(first - 1, F.lit(0)), F.least(last + 1, F.col("_blocks") - 1)))
    pieces = at.withColumn("_blocks", blocks).select("*", F.explode_outer(touched).alias("block"))
    overlap = F.least(F.col("_at") + F.col("size"), begins(F.col("block") + 1)) - F.greatest(F.col("_at"), begins(F.col("block")))
    pieces = pieces.withColumn("_words", F.greatest(overlap, F.lit(0))).where("block is null or _words > 0")
    joined = pieces.join(schedule(targets, block), ["source_key", "block"], "left")
    taken = F.coalesce(F.sum(F.col("_words") * F.coalesce("times", F.lit(0))), F.lit(0)).cast("long")
    return joined.groupBy("doc_id", "source", "size", "source_size", "target", "_at").agg(taken.alias("taken")).drop("_at")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block: int = BLOCK) -> DataFrame:
    """The mix itself: each document as often as its source's schedule takes it, all columns kept.

    Where the schedule ends inside a document, its last copy holds only the
    words taken, joined by single spaces.  Documents without words are not taken.
    Needs unique ids.
    """
    mix = mix_sources(docs.select("doc_id", "source", "text"), weights, block).where("taken > 0")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size"))))
    parts = mix.select("doc_id", "size", "taken", copies.alias("_copy"))
    length = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size"))
    parts = parts.select("doc_id", F.when(length < F.col("size"), length).alias("_first"))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("_first").cast("int")), " ")
    text = F.when(F.col("_first").isNull(), F.col("text")).otherwise(start)
    return docs.join(parts, "doc_id").withColumn("text", text).select(*docs.columns)
