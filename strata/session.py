"""Spark session settings and shared-folder helpers.

Every job in this package runs on a plain ``SparkSession``.  The settings
below are the ones the jobs rely on for correct results (UTC session time,
ANSI arithmetic) plus the adaptive-execution switches that let Spark re-plan
joins and split skewed partitions at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Time zone: all feeds carry epoch milliseconds
# and all reports are in UTC.  AQE: coalesces small shuffle partitions, splits
# skewed join partitions and turns sort-merge joins into broadcast joins once a
# side is measured to be small.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, published tables and lineage cuts go here, so that
    they survive the loss of any executor.  The deployment must set it; only a
    session that runs in one local process gets a temporary folder.
    """
    context = spark.sparkContext
    path = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and context.master.split("[")[0] == "local":
        path = tempfile.mkdtemp(prefix="strata-shared-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` for several readers: written once to the shared folder instead of
    being computed for each.  A lost executor then costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
