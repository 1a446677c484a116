"""Starting streaming queries, waiting for them, and what they report."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from strata.sources.feeds import read_feed_stream
from strata.streaming.state import ROCKSDB_PROVIDER


def messages(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """Raw messages from a folder of feed files, oldest first, or a stream of
    them such as ``read_topic_stream`` returns."""
    return read_feed_stream(spark, source, files_per_batch) if isinstance(source, str) else source


def start(writer, spark: SparkSession, checkpoint: str, available_now: bool = True, state_partitions: int | None = None,
          ignore_idle: bool = False) -> StreamingQuery:
    """Start a query over all input there is, or for good with ``available_now=False``.

    A stateful query keeps its number of shuffle partitions in its checkpoint for
    life, so it is set from the job's parameter (default: the cluster's
    parallelism) rather than taken from whatever the session uses.

    A query over several inputs waits for the slowest one before it closes a
    window, so nothing of it is lost.  With ``ignore_idle`` the fastest one
    decides: a silent input then holds nothing back, but what it sends later than
    the allowed lateness is dropped.
    """
    wanted = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
              "spark.sql.streaming.multipleWatermarkPolicy": "max" if ignore_idle else "min",
              "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}
    # The query runs in its own copy of the session; the settings are put back.
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> StreamingQuery:
    """Wait until an available-now query has read all its input.  A query that
    is not done within the timeout (none by default) is stopped and raises, so
    a part of the input never passes for the whole."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination() or True
    if not finished:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_seconds} seconds")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_console(df: DataFrame, output_mode: str = "append", available_now: bool = False) -> StreamingQuery:
    """Print a stream's rows to the driver log, for inspection."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("truncate", "false")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


class LateRows(StreamingQueryListener):
    """Stores how many rows a query dropped because they came too late, one file
    per micro-batch below ``path``.  A batch that runs again after a restart
    replaces its file."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark, self.name, self.path = spark, name, path

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self.name:
            return
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{progress.batchId:09d}.json")
        file = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target, True)
        file.write(json.dumps({"batch": progress.batchId, "late_rows": dropped}).encode())
        file.close()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def count_late_rows(spark: SparkSession, path: str) -> int:
    """All rows that the query reporting to ``path`` has dropped so far."""
    return spark.read.schema("batch long, late_rows long").json(path).agg(F.coalesce(F.sum("late_rows"), F.lit(0))).first()[0]
