"""What streaming jobs keep between micro-batches: line marks as state, and results by micro-batch.

State grows with the crawl files, not with their lines: the lines seen of a file are bits
of one small map.  Results are only ever added.  Each micro-batch writes a version of its
own, and one that runs again after a stop writes another, of which the newest complete one
counts; so nothing is overwritten, and a stop at any point neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hunian.sources.snapshot import committed_versions, publish

STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
#: Lines of a file whose marks share one entry of at most 8 KB; a longer file has several.
LINES_PER_ENTRY = 65_536


class _FirstSightings(StatefulProcessor):
    """Passes on the lines of a crawl file that no earlier micro-batch had."""

    def __init__(self, columns: list[str]) -> None:
        self._columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState("seen", "marks binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self._seen.get()
        seen = np.zeros(LINES_PER_ENTRY, bool)
        if known is not None:
            marks = np.unpackbits(np.frombuffer(known[0], np.uint8))
            seen[: len(marks)] = marks
        for part in rows:
            part = part.drop_duplicates("line_no")
            at = (part["line_no"] % LINES_PER_ENTRY).to_numpy(np.int64)
            fresh = ~seen[at]
            seen[at] = True
            yield part[fresh].assign(batch_id=key[0])[self._columns]
        self._seen.update((np.packbits(seen[: int(np.flatnonzero(seen)[-1]) + 1]).tobytes(),))

    def close(self) -> None:
        pass


def first_sightings(lines: DataFrame) -> DataFrame:
    """Each streamed line the first time that its ``(batch_id, line_no)`` arrives; copies are identical, so any one serves."""
    lines.sparkSession.conf.set(*STATE_STORE)
    keyed = lines.withColumn("_entry", F.floor(F.col("line_no") / LINES_PER_ENTRY))
    return keyed.groupBy("batch_id", "_entry").transformWithStateInPandas(
        _FirstSightings(lines.columns), outputStructType=lines.schema, outputMode="Append", timeMode="None")


@contextmanager
def state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in at most one partition per core.

    Every partition starts a Python worker in every micro-batch, which takes far longer than
    looking up a few marks.  A stream that resumes keeps the number it first started with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _batch_root(root: str, epoch: int) -> str:
    return f"{root}/{epoch:012d}"


def write_batch(rows: DataFrame, root: str, epoch: int) -> None:
    """Commit the result of one micro-batch."""
    publish(rows, _batch_root(root, epoch), rows.columns)


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The results of all micro-batches, or of those ``before`` one, with their number as ``epoch``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("long"))
    epochs = [int(s.getPath().getName()) for s in fs.listStatus(path)] if fs.exists(path) else []
    newest = {e: committed_versions(spark, _batch_root(root, e))[-1:] for e in epochs if before is None or e < before}
    paths = [f"{_batch_root(root, e)}/{v}" for e, versions in newest.items() for v in versions]
    if paths:
        rows = spark.read.schema(schema).parquet(*paths)
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{12})/v-[^/]*/[^/]*$", 1)
        found = rows.withColumn("epoch", number.cast("long"))
    return found
