"""Cleaning of the raw feeds as streams.

One query per feed decodes each message once and writes two tables: the rows that
pass, and the rejected messages with their reason and text.  Both are written by
micro-batch, so neither a restart nor a replayed batch loses or repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import normalize_code
from strata.operators.cleaning import (CLICK_KEYS, ORDER_PAID_COLUMNS, ORDER_STATUS_COLUMNS, USER_CLICK_COLUMNS,
                                       USER_REGISTER_COLUMNS)
from strata.operators.dedup import keep_first, keep_newer
from strata.operators.quality import tag_rejects
from strata.sources.feeds import decode_feed, ends_input
from strata.sources.tables import batch_name, write_batch
from strata.streaming.run import messages, start
from strata.streaming.state import pass_by_rule

REJECT_COLUMNS = ["msg_seq", "msg_partition", "msg_time", "msg_value", "reject_reason"]
ONE_DAY = 24 * 3600
# The batch in which a table holds what was cleaned before its stream began.
HISTORY = "history"

# Columns of the cleaned table, key of a repeat, and the rule for later rows.
FEEDS = {
    "order_status_log": (ORDER_STATUS_COLUMNS, ["order_id", "status"], "newer"),
    "order_paid_log": (ORDER_PAID_COLUMNS, ["order_id"], "newer"),
    "user_click_log": (USER_CLICK_COLUMNS, CLICK_KEYS, "first"),
    "user_register_log": (USER_REGISTER_COLUMNS, ["user_id"], "again"),
}


def checked_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Decoded rows with ``reject_reason``; only rejected ones keep their text.
    Status and channel of valid order statuses are normalised."""
    rows = tag_rejects(decode_feed(raw, feed, keep_text=True), feed)
    valid = F.col("reject_reason").isNull()
    if feed == "order_status_log":
        for name in ("status", "channel"):
            rows = rows.withColumn(name, F.when(valid, normalize_code(name)).otherwise(F.col(name)))
    return rows.withColumn("msg_value", F.when(~valid, F.col("msg_value")))


def start_cleaning(spark: SparkSession, source: str | DataFrame, feed: str, checkpoint: str, table: str, rejects: str,
                   forget_after_seconds: int | None = None, history: DataFrame | None = None, files_per_batch: int | None = None,
                   available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Clean a feed into ``table`` and ``rejects``.

    Keys are remembered for good, however late a repeat arrives; registrations
    count again after 30 days of arrival time.  With ``forget_after_seconds`` a
    key is forgotten that long, in arrival time, after its last row that passed.

    ``history`` holds rows that an earlier run has cleaned.  A new query (with a
    new checkpoint) then goes on from them: what they contain does not pass again.
    """
    columns, keys, rule = FEEDS[feed]
    rows = checked_rows(messages(spark, source, files_per_batch), feed).where(~ends_input(F.col("msg_value"))).drop("parse_ok")
    known = None
    if history is not None:
        known = history.groupBy(*keys).agg(F.unix_micros(F.max("event_time")).alias("at_micros"))
    if forget_after_seconds:
        rows = rows.withWatermark("msg_time", f"{forget_after_seconds} seconds")
    passed = pass_by_rule(rows, keys, rule, F.col("msg_time" if rule == "again" else "event_time"), 30 * ONE_DAY,
                          "msg_time" if forget_after_seconds else None, known)

    def write(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch.sparkSession, checkpoint, batch_id)
        batch.persist()
        try:
            write_batch(batch.where("reject_reason IS NOT NULL").select(*REJECT_COLUMNS), rejects, name)
            write_batch(batch.where("reject_reason IS NULL").select(*columns, "msg_partition"), table, name)
        finally:
            batch.unpersist()

    return start(passed.writeStream.foreachBatch(write), spark, checkpoint, available_now, state_partitions)


def clean_history(rows: DataFrame, feed: str, table: str, rejects: str) -> None:
    """Clean stored messages in one batch run, into the tables that a stream
    then goes on with (as its ``history``)."""
    columns, keys, rule = FEEDS[feed]
    checked = checked_rows(rows.withColumn("msg_partition", F.lit(0)), feed)
    valid = checked.where("reject_reason IS NULL")
    kept = keep_newer(valid, keys) if rule == "newer" else keep_first(valid, keys)
    write_batch(checked.where("reject_reason IS NOT NULL").select(*REJECT_COLUMNS), rejects, HISTORY)
    write_batch(kept.select(*columns, "msg_partition"), table, HISTORY)
