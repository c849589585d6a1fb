"""Spark session settings the library relies on.

Every job assumes UTC session time (booking and landing times are UTC), ANSI
arithmetic and adaptive execution.  On a cluster the session is usually built by
the platform; `configure` applies the settings that matter to an existing one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job depends on; sizes are per-cluster knobs and are left to the caller.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A union does not claim its children's partitioning: with adaptive
    # coalescing the children can end with different partition counts, and a
    # join relying on the claim would then fail to line its inputs up.
    "spark.sql.unionOutputPartitioning": "false",
    # Columnar files are many times smaller than their rows in memory. Without this
    # factor Spark takes large tables for small ones and broadcasts them through the driver.
    "spark.sql.sources.fileCompressionFactor": "10",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required session settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "stayledger") -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used to cut lineage (checkpoints, staged tables).

    On a cluster `spark.checkpoint.dir` names a shared folder and is used as is.
    Only where it is unset on a local master (single-machine runs, tests) a fresh
    folder is made under the system temporary directory; on a cluster executors
    could not share it, so an unset folder is an error.
    """
    sc = spark.sparkContext
    if current := sc.getConf().get("spark.checkpoint.dir", None):
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if current := sc.getCheckpointDir():
        return current
    if sc.master.partition("[")[0] != "local":
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    current = tempfile.mkdtemp(prefix="stayledger-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(current)
    return current


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write `df` and read it back: a durable cut in the lineage, so later steps
    (and a retry after a lost executor) start from the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
