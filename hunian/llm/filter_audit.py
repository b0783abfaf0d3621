"""How text filters overlap: what each removes in every order they may run in.

Word counts come from a sparse document-term matrix.  Documents are cut into shards;
each shard numbers its own words, and the shards' word lists are merged into one
dictionary that gives every word the same code everywhere.  A shard keeps its rows
in compressed form: where each row starts, and the codes and counts of its words.
"""

from __future__ import annotations

import itertools
import string
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from hunian.session import fresh_location

#: Bytes of text per shard; a longer text has a shard of its own.
SHARD_BYTES = 18_000_000
#: Bits of a code for the word's number in its shard, and of a shard's number for its place in the task.
TERM_BITS, SHARD_BITS = 27, 13
ORDERS = ["".join(p) for p in itertools.permutations("ABCDE")]


def _shards(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(first, last + 1) of consecutive texts of at most SHARD_BYTES together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text.as_buffer()) if text.is_valid else 0
        if i > start and size + length > SHARD_BYTES:
            yield start, i
            start, size = i, 0
        size += length
    if len(texts):
        yield start, len(texts)


def _compressed(texts: list[bytes]) -> tuple[array, array, array, list[bytes]]:
    """Row starts, word numbers, counts, and the words in the order of their numbers."""
    number = defaultdict(itertools.count().__next__)
    starts, terms, counts = array("i", [0]), array("i"), array("i")
    for text in texts:
        found = Counter(text.split())
        terms.extend(map(number.__getitem__, found))
        counts.extend(found.values())
        starts.append(len(terms))
    return starts, terms, counts, list(number)


def term_matrix(docs: DataFrame, text: str = "text", characters: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(shards, vocabulary): the document-term matrix of a column of texts.

    ``vocabulary`` has each distinct word, as bytes, with its ``code``.  A row of ``shards`` holds some documents:
    ``starts``, ``codes`` and ``counts`` are their part of the matrix.  Arrays with one value per document hold the sum
    and the number of filled cells of its row (``n_words``, ``n_distinct``), each other column of ``docs``, and, per entry
    of ``characters``, how many of these ASCII characters the text has.
    A null or empty text is an empty row of the matrix.
    """
    spark, sets = docs.sparkSession, {name: found.encode() for name, found in (characters or {}).items()}
    others = [c for c in docs.columns if c != text]
    carried = [StructField(c, ArrayType(docs.schema[c].dataType)) for c in others] + [StructField(c, ArrayType(LongType())) for c in sets]
    schema = StructType([*carried, *StructType.fromDDL("shard_ long, starts_ array<int>, terms_ array<int>, counts_ array<int>, words_ array<binary>")])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = itertools.count(TaskContext.get().partitionId() << SHARD_BITS)
        for batch in batches:
            for start, end in _shards(batch.column("text_")):
                part = batch.slice(start, end - start)
                texts = [t.as_py() or b"" for t in part.column("text_")]
                starts, terms, counts, words = _compressed(texts)
                columns = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(c)) for c in others]
                columns += [pa.array([[len(t) - len(t.translate(None, found)) for t in texts]], pa.list_(pa.int64())) for found in sets.values()]
                columns += [pa.array([next(shard)], pa.int64())] + [pa.array([np.asarray(v)], pa.list_(pa.int32())) for v in (starts, terms, counts)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([words], pa.list_(pa.binary()))], names=schema.names)

    path = fresh_location(spark, "term-matrix")
    shards = docs.select(*others, F.col(text).cast("binary").alias("text_")).mapInArrow(compress, schema)
    shards.write.option("compression", "zstd").parquet(path)
    shards = spark.read.parquet(path)
    # As many tasks as shards, however large the corpus: a task then holds a few shards and a small part of the dictionary.
    tasks = max(1, shards.count())
    words = shards.select("shard_", F.posexplode("words_").alias("term", "word")).withColumn("part", F.pmod(F.xxhash64("word"), F.lit(tasks)))
    # A word's code is its place in the first shard that lists it.
    place = F.shiftleft("shard_", TERM_BITS) + F.col("term")
    coded = words.repartition(tasks, "part").withColumn("code", F.min(place).over(Window.partitionBy("part", "word")))
    parts = coded.groupBy("part", "shard_").agg(F.collect_list("term").alias("own_"), F.collect_list("code").alias("codes_"))
    own = parts.repartition(tasks, "shard_").groupBy("shard_").agg(
        F.flatten(F.collect_list("own_")).alias("own_"), F.flatten(F.collect_list("codes_")).alias("codes_"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                terms, own, given = (row.column(c)[0].values for c in ("terms_", "own_", "codes_"))
                codes = np.zeros(len(terms), np.int64)
                if len(terms):
                    code = np.empty(len(own), np.int64)
                    code[own.to_numpy()] = given.to_numpy()
                    codes = code[terms.to_numpy()]
                starts, counts = (row.column(c)[0].values.to_numpy() for c in ("starts_", "counts_"))
                upto, filled = (np.r_[0, np.cumsum(v, dtype=np.int64)] for v in (counts, codes >= 0))
                totals = [v[starts[1:]] - v[starts[:-1]] for v in (upto, filled)]
                yield pa.RecordBatch.from_arrays([
                    *(row.column(f.name) for f in carried), row.column("starts_"), row.column("counts_"),
                    *(pa.array([v], pa.list_(pa.int64())) for v in (codes, *totals))], names=matrix.names)

    matrix = StructType([*carried, *StructType.fromDDL("starts array<int>, counts array<int>, codes array<long>, n_words array<long>, n_distinct array<long>")])
    shards = shards.drop("words_").repartition(tasks, "shard_").join(own, "shard_", "left").mapInArrow(encode, matrix)
    return shards, coded.select("word", "code").distinct()


def row_totals(shards: DataFrame) -> DataFrame:
    """The documents of a term matrix, with the sum of their row as ``n_words`` and its filled cells as ``n_distinct``."""
    columns = [c for c in shards.columns if c not in ("starts", "counts", "codes")]
    return shards.select(F.inline(F.arrays_zip(*columns)))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): documents by source, by the letters of the filters they fail, and by label.

    See ``audit_filters`` for the filters.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.sha2(text, 256).alias("digest"),
        F.length(text).cast("long").alias("length"), text.alias("text"))
    rows = row_totals(term_matrix(marked, characters={"capitals": string.ascii_uppercase, "symbols": "#$%&*|"})[0])
    short = F.when(F.col("n_words") < 200, "A").otherwise("")
    repetitive = F.when(100 * F.col("n_distinct") < 50 * F.col("n_words"), "B").otherwise("")
    shouting = F.when(100 * F.col("capitals") > 2 * F.col("length"), "C").otherwise("")
    symbols = F.when(F.col("symbols") > 0, "D").otherwise("")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    kinds = ["part", "fails", "good", "toxic"]
    # Copies are counted together before they meet, so a text that many documents share stays small.
    alike = rows.withColumn("fails", F.concat(short, repetitive, shouting, symbols)).join(known, "doc_id", "left").groupBy(
        "digest", "part", "fails", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    ).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    nth = F.row_number().over(Window.partitionBy("digest").orderBy("first", *kinds))
    counted = alike.withColumn("originals", F.when(nth == 1, F.lit(1).cast("long")).otherwise(0))
    split = counted.select(*kinds, F.explode(F.array(
        F.struct(F.col("fails").alias("all_fails"), F.col("originals").alias("n")),
        F.struct(F.concat("fails", F.lit("E")).alias("all_fails"), (F.col("n") - F.col("originals")).alias("n")))).alias("each"))
    return split.groupBy("part", F.col("each.all_fails").alias("fails"), "good", "toxic").agg(F.sum("each.n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters, and step: what that step keeps, removes and would have removed.

    A document fails A with under 200 words, B if under half of its words are distinct, C if over 2 % of its
    characters are capitals A-Z, D if it holds one of ``#$%&*|``, and E if its text is that of a document with a
    smaller doc_id.  ``labels`` has doc_id, quality and toxic; of repeated ids the greater mark counts.

    A null text is empty, a null source is the part named by the empty string, a null doc_id comes after all
    others, and of rows that repeat id and text all but one count as copies.  An empty table gives no rows.
    """
    patterns = failed_filters(docs, labels)
    orders = patterns.withColumn("filter_order", F.explode(F.split(F.lit(" ".join(ORDERS)), " ")))
    first = F.coalesce(F.least(*(F.when(F.contains("fails", F.lit(x)), F.instr("filter_order", x)) for x in "ABCDE")), F.lit(6))
    steps = orders.withColumn("first", first).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
    steps = steps.withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
    removed = F.col("first") == F.col("step")
    fails = F.contains("fails", "letter")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    audit = steps.groupBy("part", "filter_order", "step", "letter").agg(
        count(F.col("first") > F.col("step"))("kept"), count(removed)("removed"),
        count(fails & (F.col("first") < F.col("step")))("redundant"), count(F.col("fails") == F.col("letter"))("unique_fails"),
        count(removed & F.col("good"))("good_lost"), count(removed & F.col("toxic"))("toxic_lost"))
    return audit.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")
