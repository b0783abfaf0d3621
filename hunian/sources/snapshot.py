"""Served snapshots: a table that readers see replaced whole, never half-written.

Each publish commits the result as a new version folder whose name sorts
after every earlier one; readers serve the newest version that Spark's commit
marked complete.  A failed column check writes nothing and a failed write
never commits, so either way the previous snapshot stays served, and no row
of an earlier, larger snapshot is part of a newer one.  Earlier versions are
kept as history; nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class SnapshotSchemaError(ValueError):
    """The result does not have the published column names in order."""


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def new_version() -> str:
    """A folder name that sorts after all earlier ones."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str, marker_file: str = "_SUCCESS") -> list[str]:
    """Version folders under ``root`` with a commit marker, oldest first."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), marker_file)
        if status.isDirectory() and name.startswith("v-") and fs.exists(marker):
            names.append(name)
    return sorted(names)


def publish(df: DataFrame, root: str, columns: Sequence[str]) -> str:
    """Check the column names and order, then commit the result as the newest version."""
    if list(df.columns) != list(columns):
        raise SnapshotSchemaError(f"expected columns {list(columns)}, got {df.columns}")
    version = new_version()
    df.write.mode("errorifexists").parquet(f"{root}/{version}")
    return version


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no snapshot published under {root}")
    return spark.read.parquet(f"{root}/{versions[-1]}")
