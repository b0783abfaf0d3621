"""Streaming jobs over crawl files as they arrive in a folder.

Crawl files are read with an explicit schema, oldest first, in micro-batches of
bounded size, so that many small files cost no more than a few large ones.  Progress lives in a checkpoint folder under the shared
checkpoint directory, so a stopped job resumes where it left off.

* Landing (:func:`incremental_ingest`, :func:`stream_quarantine`) merges each
  micro-batch with what its crawl files have landed before, one row per
  ``(batch_id, line_no)``, and commits those files anew; readers take each file's
  newest version.  A re-delivered file, or a micro-batch replayed after a stop,
  therefore adds nothing, and no line is lost.
* Counts and first sightings (:func:`stream_district_counts`,
  :func:`stream_new_adverts`) drop repeated lines by one small map of line
  marks per crawl file, and add up what each micro-batch brought.
* Price-drop alerts (:func:`stream_price_drops`) are committed together with
  each advert's last known price, which later micro-batches compare with;
  before its first line that is the landed price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from hunian.config import LISTING_COLUMNS
from hunian.functions.parsing import parse_price
from hunian.functions.specs import spec_problem
from hunian.operators.reshape import drop_repeated_headers
from hunian.plans.crawl import LINE_KEY, widen_listings
from hunian.streaming.progress import first_sightings, read_batches, state_partition_per_core, write_batch

LANDED_SCHEMA = "batch_id string, line_no bigint, fetched_at timestamp_ntz, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)

RAW_SCHEMA = StructType([
    StructField("batch_id", StringType()),
    StructField("line_no", LongType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("harga", StringType()),
    StructField("alamat", StringType()),
    StructField("fasilitas", StringType()),
    StructField("spesifikasi", StringType()),
])


#: Size of the crawl files that one micro-batch takes up.
BYTES_PER_BATCH = 64 << 20


def read_crawl_files(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Crawl files under ``source`` (Parquet, any depth) as a stream, oldest first.

    A micro-batch takes ``files_per_batch`` files, or without that as many as BYTES_PER_BATCH holds.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return (spark.readStream.schema(RAW_SCHEMA)
            .option(*limit)
            .option("recursiveFileLookup", "true")
            .parquet(source))


def landed_files(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of a table that :func:`merge_by_file` writes: each crawl file as last committed."""
    rows = read_batches(spark, table, schema, before)
    newest = rows.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    return rows.join(newest, ["batch_id", "epoch"]).drop("epoch")


def merge_by_file(rows: DataFrame, table: str, epoch: int) -> None:
    """Commit the crawl files of ``rows`` anew, with the lines they landed before; one row per line."""
    rows = rows.persist()
    files = rows.select("batch_id").distinct()
    first, last, n = files.agg(F.min("batch_id"), F.max("batch_id"), F.count(F.lit(1))).first()
    if n:
        # Landed rows are sorted by file, so the range spares reading most of them.
        landed = landed_files(rows.sparkSession, table, _ddl(rows), before=epoch).filter(F.col("batch_id").between(first, last))
        merged = rows.unionByName(landed.join(files, "batch_id", "left_semi")).dropDuplicates(list(LINE_KEY))
        write_batch(merged.repartitionByRange(*LINE_KEY).sortWithinPartitions(*LINE_KEY), table, epoch)
    rows.unpersist()


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def _widened_with_fetch(lines: DataFrame) -> DataFrame:
    return widen_listings(lines, extra=("fetched_at",)).select(*LINE_KEY, "fetched_at", *LISTING_COLUMNS)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def incremental_ingest(spark: SparkSession, source: str, landed: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Widen and land every newly arrived crawl file once; returns the landed table.

    Header lines are dropped; every other distinct line lands with its fetch
    time, late lines included.
    """
    def land(batch: DataFrame, epoch: int) -> None:
        merge_by_file(_widened_with_fetch(drop_repeated_headers(batch)), landed, epoch)

    _run(read_crawl_files(spark, source, files_per_batch).writeStream.foreachBatch(land), checkpoint)
    return landed_files(spark, landed, LANDED_SCHEMA)


def stream_quarantine(spark: SparkSession, source: str, landed: str, quarantine: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Route lines with unusable lists to a side table and land the rest; returns the side table."""
    def route(batch: DataFrame, epoch: int) -> None:
        lines = drop_repeated_headers(batch).withColumn("reason", spec_problem("spesifikasi")).persist()
        bad = lines.filter(F.col("reason").isNotNull()).select(
            *LINE_KEY, "reason", F.col("spesifikasi").alias("raw_value"))
        merge_by_file(bad, quarantine, epoch)
        merge_by_file(_widened_with_fetch(lines.filter(F.col("reason").isNull()).drop("reason")), landed, epoch)
        lines.unpersist()

    _run(read_crawl_files(spark, source, files_per_batch).writeStream.foreachBatch(route), checkpoint)
    return landed_files(spark, quarantine, "batch_id string, line_no bigint, reason string, raw_value string")


def stream_district_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Running count of distinct crawl lines per district and UTC fetch day."""
    lines = drop_repeated_headers(read_crawl_files(spark, source, files_per_batch)).filter(F.col("alamat").isNotNull())
    placed = first_sightings(lines.select(
        *LINE_KEY, F.get(F.split("alamat", ","), 0).alias("kecamatan"), F.to_date("fetched_at").alias("fetch_day")))

    def add(batch: DataFrame, epoch: int) -> None:
        write_batch(batch.groupBy("kecamatan", "fetch_day").agg(F.count(F.lit(1)).alias("n_lines")), table, epoch)

    with state_partition_per_core(spark):
        _run(placed.writeStream.foreachBatch(add), checkpoint)
    added = read_batches(spark, table, "kecamatan string, fetch_day date, n_lines bigint")
    return added.groupBy("kecamatan", "fetch_day").agg(F.sum("n_lines").alias("n_lines"))


def stream_new_adverts(spark: SparkSession, source: str, landing: DataFrame, table: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Adverts never landed before: their first crawl line and how many lines they appear on."""
    lines = widen_listings(read_crawl_files(spark, source, files_per_batch), extra=("fetched_at",))
    ids = first_sightings(lines.select(*LINE_KEY, "fetched_at", "id_iklan").filter(F.col("id_iklan").isNotNull()))
    # The landed ids are the same in every micro-batch; keep them for the run.
    known = landing.select("id_iklan").filter(F.col("id_iklan").isNotNull()).distinct().persist()

    def add(batch: DataFrame, epoch: int) -> None:
        new = batch.join(known, "id_iklan", "left_anti").groupBy("id_iklan").agg(
            F.min(F.struct(*LINE_KEY, "fetched_at")).alias("first"), F.count(F.lit(1)).alias("n_lines"))
        write_batch(new.select("id_iklan", "first.*", "n_lines"), table, epoch)

    try:
        with state_partition_per_core(spark):
            _run(ids.writeStream.foreachBatch(add), checkpoint)
    finally:
        known.unpersist()
    added = read_batches(spark, table, "id_iklan string, batch_id string, line_no bigint, fetched_at timestamp_ntz, n_lines bigint")
    merged = added.groupBy("id_iklan").agg(F.min(F.struct(*LINE_KEY, "fetched_at")).alias("_first"), F.sum("n_lines").alias("n_lines"))
    return merged.select(
        "id_iklan", F.col("_first.batch_id").alias("first_batch_id"), F.col("_first.line_no").alias("first_line_no"),
        F.col("_first.fetched_at").alias("first_fetched_at"), "n_lines")


PRICE_SCHEMA = "batch_id string, line_no bigint, id_iklan string, old_price bigint, new_price bigint, is_last boolean"


def _walk_prices(lines: DataFrame, known: DataFrame, landed: DataFrame) -> DataFrame:
    """Each new line with the price before it, and whether it is the last of its advert.

    ``known`` has each advert's ``last`` line so far; lines up to there were walked before.
    """
    walk = Window.partitionBy("id_iklan").orderBy(*LINE_KEY)
    new = lines.dropDuplicates(list(LINE_KEY)).join(known, "id_iklan", "left").join(landed, "id_iklan", "left").where(
        F.col("last").isNull() | (F.struct(*LINE_KEY) > F.struct(*(F.col(f"last.{c}") for c in LINE_KEY))))
    return new.select(
        *LINE_KEY, "id_iklan", F.coalesce(F.lag("price").over(walk), "last.new_price", "landed_price").cast("long").alias("old_price"),
        F.col("price").cast("long").alias("new_price"), F.lead("line_no").over(walk).isNull().alias("is_last"))


def stream_price_drops(spark: SparkSession, source: str, landing: DataFrame, table: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Alert on crawl lines priced below the advert's previous known price; each alert once."""
    last_landed = (landing.filter(F.col("id_iklan").isNotNull())
                   .select("id_iklan", "ingest_seq", parse_price("harga").alias("p"))
                   .filter(F.col("p").isNotNull())
                   .groupBy("id_iklan").agg(F.max_by("p", "ingest_seq").alias("landed_price"))
                   .persist())
    lines = drop_repeated_headers(read_crawl_files(spark, source, files_per_batch))
    priced = widen_listings(lines).select(*LINE_KEY, "id_iklan", parse_price("harga").alias("price")).dropna(subset=["id_iklan", "price"])

    def alert(batch: DataFrame, epoch: int) -> None:
        known = read_batches(spark, table, PRICE_SCHEMA, before=epoch).where("is_last").groupBy("id_iklan").agg(
            F.max(F.struct(*LINE_KEY, "new_price")).alias("last"))
        write_batch(_walk_prices(batch, known, last_landed).where("is_last or new_price < old_price"), table, epoch)

    try:
        _run(priced.writeStream.foreachBatch(alert), checkpoint)
    finally:
        last_landed.unpersist()
    return read_batches(spark, table, PRICE_SCHEMA).where("new_price < old_price").drop("is_last", "epoch")
