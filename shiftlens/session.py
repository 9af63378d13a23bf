"""Session settings and the shared storage folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the engine relies on: UTC wall clock, adaptive execution with skew
# splitting and runtime broadcast of small join sides, and Arrow batches small
# enough that a batch of raw XML replies (tens of kilobytes each) stays well
# within a Python worker's memory.
RECOMMENDED_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "shiftlens", **conf) -> SparkSession:
    """Create or reuse a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the engine relies on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` as it is. From here on in the session, rows go to Python in batches of at most 4 MB.

    Long texts and replies so do not add up in a worker's memory, however many rows there are.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage and is used as given. Only
    where it is unset on a local master (local runs and tests) a fresh folder
    is created and registered, so lineage cuts and written tables still have a
    home. On any other master an unset folder is an error: a folder on the
    driver's disk is not visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name storage shared by all executors "
                "(for example an object store or HDFS folder)"
            )
        configured = tempfile.mkdtemp(prefix="shiftlens-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run's tables."""
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and computes the input exactly once, unlike
    ``checkpoint()``, which evaluates an unpersisted input twice. With
    ``partition`` the table is laid out by that column, so later readers
    restricted to some of its values read only those folders.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    if partition:
        df.repartition(partition).write.partitionBy(partition).parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
