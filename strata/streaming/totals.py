"""Running totals and reports that streams carry from one micro-batch to the next.

What a micro-batch hands on (a total, a largest time) is stored beside its rows.
The next one starts from there, also after a restart; inside a micro-batch, prefix
scans spread the rows over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.cleaning import ORDER_STATUS_COLUMNS
from strata.operators.running import is_late, purchase_running_gmv, with_bound
from strata.operators.trade import signed_ledger
from strata.session import written_once
from strata.sources.feeds import decode_feed
from strata.sources.tables import batch_name, read_stored, upsert, write_batch
from strata.streaming.cleaning import checked_rows
from strata.streaming.run import messages, start
from strata.streaming.state import pass_by_rule

TOTAL_COLUMNS = "msg_seq long, order_id long, user_id long, amount long, running_gmv long"
DAY_COMPARISON = "window_start timestamp, window_end timestamp, gmv long, gmv_day_before long, gmv_change long"
_PARTS = "day date, ledger_rows long, ledger_gmv long, late_rows long, late_gmv long, max_delay_seconds long"


def _each_batch(rows: DataFrame, carried: Column, kind: str, checkpoint: str, carry_path: str, store, mode: str = "append"):
    """Call ``store(batch, name, before)`` for every micro-batch, where ``before``
    is what ``carried`` (a maximum or sum over rows) came to so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        name, last = (batch_name(session, checkpoint, n) for n in (batch_id, batch_id - 1))
        batch.persist()
        try:
            row = read_stored(session, f"{carry_path}/batch={last}", f"carried {kind}").first()
            before = row[0] if row else None
            store(batch, name, before)
            now = batch.agg(carried.cast(kind).alias("carried"))
            both = F.coalesce("carried", F.lit(0)) + F.lit(before or 0) if kind == "long" else F.greatest("carried", F.lit(before).cast(kind))
            write_batch(now.select(both.alias("carried")), carry_path, name)
        finally:
            batch.unpersist()

    return rows.writeStream.outputMode(mode).foreachBatch(write)


def start_purchase_totals(spark: SparkSession, source: str | DataFrame, checkpoint: str, table: str,
                          files_per_batch: int | None = None, **options) -> StreamingQuery:
    """Give every purchase, as it arrives, the total of all purchases so far."""
    rows = decode_feed(messages(spark, source, files_per_batch), "user_behavior")

    def store(batch: DataFrame, name: str, before: int | None) -> None:
        totals = purchase_running_gmv(batch)
        write_batch(totals.withColumn("running_gmv", F.col("running_gmv") + F.lit(before or 0)), table, name)

    bought = F.sum(F.when(F.col("parse_ok") & (F.col("action") == "purchase"), F.col("amount")))
    return start(_each_batch(rows, bought, "long", checkpoint, f"{table}_carried", store), spark, checkpoint, **options)


def start_late_revenue(spark: SparkSession, source: str | DataFrame, checkpoint: str, report: str, late: str,
                       files_per_batch: int | None = None, **options) -> StreamingQuery:
    """Revenue per day, and how much of it came too late for the live summary.

    Whether a row is late depends on the rows before it alone, so the largest time
    seen is carried on.  Late rows go to ``late``; each micro-batch stores its own
    counts, and the days that it touches are added up anew in ``report``."""
    rows = checked_rows(messages(spark, source, files_per_batch), "order_status_log").where("reject_reason IS NULL")
    ledger = signed_ledger(pass_by_rule(rows.select(*ORDER_STATUS_COLUMNS, "msg_partition"), ["order_id", "status"], "newer", F.col("event_time")))

    def store(batch: DataFrame, name: str, before) -> None:
        bounded = with_bound(batch, seen=before)
        write_batch(bounded.where(is_late()), late, name)
        amount, behind = F.col("amount_delta"), F.unix_seconds("bound") - F.unix_seconds("window_end")
        parts = bounded.groupBy(F.to_date("event_time").alias("day")).agg(
            F.count("*").alias("ledger_rows"), F.sum(amount).alias("ledger_gmv"), F.count_if(is_late()).alias("late_rows"),
            F.sum(F.when(is_late(), amount).otherwise(0)).alias("late_gmv"), F.max(F.when(is_late(), behind)).alias("max_delay_seconds"))
        write_batch(parts, f"{report}_parts", name)
        days = batch.select(F.to_date("event_time").alias("day")).distinct()
        stored = read_stored(batch.sparkSession, f"{report}_parts", _PARTS).join(days, "day", "left_semi")
        sums = [F.sum(c).alias(c) for c in ("ledger_rows", "ledger_gmv", "late_rows", "late_gmv")]
        upsert(stored.groupBy("day").agg(*sums, F.max("max_delay_seconds").alias("max_delay_seconds")), report, ["day"])

    return start(_each_batch(ledger, F.max("event_time"), "timestamp", checkpoint, f"{report}_carried", store), spark, checkpoint, **options)


def start_shop_revenue(spark: SparkSession, source: str | DataFrame, checkpoint: str, table: str,
                       files_per_batch: int | None = None, **options) -> StreamingQuery:
    """Revenue per day of shop systems that share a topic, one partition each.
    An order's first payment and first refund count, however often they are sent;
    equal order numbers of two shops are different orders."""
    rows = checked_rows(messages(spark, source, files_per_batch), "order_status_log") \
        .where(F.col("reject_reason").isNull() & F.col("status").isin("PAID", "REFUNDED"))
    first = pass_by_rule(rows.select(*ORDER_STATUS_COLUMNS, "msg_partition"), ["msg_partition", "order_id", "status"], "first", F.col("event_time"))
    paid, amount = F.col("status") == "PAID", F.col("amount")
    days = first.groupBy(F.col("msg_partition").alias("partition_id"), F.to_date("event_time").alias("day")).agg(
        F.count_if(paid).alias("paid_orders"), F.count_if(~paid).alias("refunded_orders"),
        F.sum(F.when(~paid, amount).otherwise(0)).alias("refund_amount"), F.sum(F.when(paid, amount).otherwise(-amount)).alias("gmv"))

    def write(batch: DataFrame, _: int) -> None:
        upsert(batch, table, ["partition_id", "day"])

    return start(days.writeStream.outputMode("update").foreachBatch(write), spark, checkpoint, **options)


def start_day_comparison(minutes: DataFrame, checkpoint: str, table: str, **options) -> StreamingQuery:
    """Report each closed minute once, beside the same minute a day earlier.
    That one closed earlier, so it is in the table or in the same micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        session, day = batch.sparkSession, F.make_dt_interval(days=F.lit(1))
        new = written_once(batch.select("window_start", "window_end", "gmv"))
        span = new.agg(F.min("window_start") - day, F.max("window_start") - day).first()
        stored = read_stored(session, table, DAY_COMPARISON).where(F.col("window_start").between(*span))
        before = stored.select("window_start", "gmv").unionByName(new.select("window_start", "gmv")).distinct() \
            .select((F.col("window_start") + day).alias("window_start"), F.col("gmv").alias("gmv_day_before"))
        rows = new.join(before, "window_start", "left").withColumn("gmv_change", F.col("gmv") - F.col("gmv_day_before"))
        write_batch(rows, table, batch_name(session, checkpoint, batch_id))

    return start(minutes.writeStream.outputMode("append").foreachBatch(write), minutes.sparkSession, checkpoint, **options)
