"""Shared working folders for checkpoints and written tables.

Jobs that cut lineage or write intermediate tables must put them on storage
every executor can reach. The cluster names that place in
``spark.checkpoint.dir``; this module reads it from the session and never
falls back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Removes the shuffle files of a query when it ends, not when the driver happens to collect its garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Uses the folder already set on the context or ``spark.checkpoint.dir``; in
    local mode, where one machine runs every task, a fresh temporary folder;
    on a cluster with neither, raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        # One machine runs every task, so its own disk is shared storage.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabcompare-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written once to a fresh folder and read from there; what was shuffled for it is freed at once."""
    spark = table.sparkSession
    path = work_path(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path)
