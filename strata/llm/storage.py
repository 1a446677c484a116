"""Lineage cuts and joins by measured size, shared by the operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_dir

# Rows of a few numbers each that may be sent to every task (about 16 MB).
BROADCAST_ROWS = 1_000_000


def use_checkpoints(spark: SparkSession) -> str:
    """The session's checkpoint folder.  It must be set on a cluster; a session
    that runs in one local process gets a temporary one."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not spark.conf.get("spark.checkpoint.dir", None) and context.master.split("[")[0] == "local":
            context.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
        else:
            context.setCheckpointDir(shared_dir(spark))
    return context.getCheckpointDir()


def use_small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand Python tasks at most ``rows`` texts at a time; texts are long, and
    Spark's default of 10,000 rows would hold tens of megabytes several times."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, which outlives executors."""
    use_checkpoints(df.sparkSession)
    return df.checkpoint()


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df``, which is cheap to count, marked for broadcast if it has few rows.
    Joins with a longer one are shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
