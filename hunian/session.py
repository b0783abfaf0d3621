"""Session settings and the shared folders jobs write to.

Jobs never invent machine-local folders: outputs, streaming progress and
lineage cuts all live under the shared directory the cluster names in
``spark.checkpoint.dir``.  ``hunian.warehouse.dir`` may point outputs
elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "hunian.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the tables jobs write: ``hunian.warehouse.dir`` or one under the checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return (root or checkpoint_root(spark) + "/hunian-warehouse").rstrip("/")


def table_location(spark: SparkSession, *parts: str) -> str:
    """Path of a named output table under the warehouse."""
    return "/".join([warehouse_root(spark), *parts])


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the warehouse, for one run's private output."""
    return table_location(spark, *parts, f"run-{uuid.uuid4().hex}")
