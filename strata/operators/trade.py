"""Revenue ledger and windowed trade summaries.

Net GMV here is net of refunds: a payment adds its amount, a refund
subtracts it.  Summaries group the signed ledger into epoch-aligned tumbling
windows.  Each summary is one ``groupBy`` with conditional aggregates; Spark
combines rows map-side before the shuffle, and exact distinct counts are
planned by Spark as an expanded aggregate whose shuffle is keyed by the
distinct value as well, so a hot window or a hot product is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.ratios import ratio, trade_kpis
from strata.functions.times import with_tumbling_window
from strata.operators.dedup import keep_first

LEDGER_COLUMNS = ["msg_seq", "order_id", "user_id", "product_id", "category_id",
                  "province", "channel", "is_new_user", "amount_delta", "event_time"]
TRADE_COLUMNS = ["window_start", "window_end", "gmv", "refund_amount", "order_count",
                 "pay_user_count", "new_user_count", "old_user_count"]
MEASURES = ["gmv", "refund_amount", "order_count", "pay_user_count",
            "new_user_count", "old_user_count"]

SHORT_WINDOW = "10 seconds"
REPORT_WINDOW = "1 minute"



def _delta():
    return F.col("amount_delta")


def _payment():
    return F.col("amount_delta") > 0


def signed_ledger(status: DataFrame, keep: list[str] = []) -> DataFrame:
    """Cleaned statuses to ledger rows: PAID adds the amount, REFUNDED
    subtracts it, other statuses give no row.  A null new-user flag reads as 0
    (an old user).  Columns in ``keep`` stay with their row."""
    s = F.col("status")
    return (status.filter(s.isin("PAID", "REFUNDED"))
                  .withColumn("amount_delta",
                              F.when(s == "PAID", F.col("amount")).otherwise(-F.col("amount")))
                  .withColumn("is_new_user", F.coalesce(F.col("is_new_user"), F.lit(0)))
                  .select(*LEDGER_COLUMNS, *keep))


def ledger_once(status: DataFrame) -> DataFrame:
    """Ledger in which each order's payment and refund count at most once: the
    first message (by arrival) of each (order, status) is kept.  Lifecycle
    order is not checked."""
    return signed_ledger(keep_first(status, ["order_id", "status"], "msg_seq"))


def _refund():
    return F.sum(F.when(_delta() < 0, -_delta()).otherwise(F.lit(0)))


def _trade_aggs(distinct_payers: bool):
    """Aggregates of a trade summary.  ``pay_user_count`` counts payment rows
    for the overall summary and distinct users for the per-product one."""
    payers = (F.count_distinct(F.when(_payment(), F.col("user_id"))) if distinct_payers
              else F.count_if(_payment()))
    return [
        F.sum(_delta()).alias("gmv"),
        _refund().alias("refund_amount"),
        F.count_distinct(F.when(_payment(), F.col("order_id"))).alias("order_count"),
        payers.alias("pay_user_count"),
        F.count_distinct(F.when(_payment() & (F.col("is_new_user") == 1),
                                F.col("user_id"))).alias("new_user_count"),
        F.count_distinct(F.when(_payment() & (F.col("is_new_user") != 1),
                                F.col("user_id"))).alias("old_user_count"),
        F.count_if(_payment()).alias("_payments"),
    ]


def trade_summary(ledger: DataFrame, width: str = SHORT_WINDOW,
                  keep_refund_only: bool = False) -> DataFrame:
    """Net GMV, refunds, orders and payers per window.

    Only windows with at least one payment row are returned unless
    ``keep_refund_only``; then every window with a ledger row is, with zero
    counts where there was no payment.
    """
    grouped = (with_tumbling_window(ledger, "event_time", width)
               .groupBy("window_start", "window_end").agg(*_trade_aggs(False)))
    if not keep_refund_only:
        grouped = grouped.filter(F.col("_payments") > 0)
    return grouped.select(*TRADE_COLUMNS)


def distinct_payers(ledger: DataFrame, width: str = SHORT_WINDOW,
                    by_product: bool = False, out: str = "payer_count") -> DataFrame:
    """Distinct non-null paying users per window (and product).  Refunds play
    no part, so a refund never hides a payment of the same window."""
    keys = (["product_id"] if by_product else []) + ["window_start", "window_end"]
    payments = with_tumbling_window(ledger.filter(_payment()), "event_time", width)
    return payments.groupBy(*keys).agg(F.count_distinct("user_id").alias(out))


def product_window_gmv(ledger: DataFrame, width: str = SHORT_WINDOW,
                       salt_buckets: int = 0) -> DataFrame:
    """Net GMV and refunds per product and window.

    Sums combine map-side, so a flash-sale product is pre-aggregated in every
    task before the shuffle.  ``salt_buckets > 0`` adds an explicit first
    stage keyed by (product, window, hash(order) mod n), then regroups; both
    forms give the same result.
    """
    staged = with_tumbling_window(ledger, "event_time", width)
    keys = ["product_id", "window_start", "window_end"]
    if salt_buckets > 0:
        salt = F.pmod(F.xxhash64("order_id"), F.lit(salt_buckets))
        partial = (staged.withColumn("_salt", salt)
                   .groupBy(*keys, "_salt")
                   .agg(F.sum(_delta()).alias("_gmv"), _refund().alias("_refund")))
        return partial.groupBy(*keys).agg(F.sum("_gmv").alias("gmv"),
                                          F.sum("_refund").alias("refund_amount"))
    return staged.groupBy(*keys).agg(F.sum(_delta()).alias("gmv"),
                                     _refund().alias("refund_amount"))


def product_gross_trade(ledger: DataFrame, width: str = SHORT_WINDOW) -> DataFrame:
    """Gross GMV (payments only), refunds and payment count per product and
    window; refund-only groups have zero gross and count."""
    staged = with_tumbling_window(ledger, "event_time", width)
    return staged.groupBy("product_id", "window_start", "window_end").agg(
        F.sum(F.when(_payment(), _delta()).otherwise(F.lit(0))).alias("gross_gmv"),
        _refund().alias("refund_amount"),
        F.count_if(_payment()).alias("payment_count"))


PRODUCT_TRADE_COLUMNS = ["product_id", "window_start", "window_end", "product_gmv",
                         "refund_amount", "order_count", "pay_user_count",
                         "new_user_count", "old_user_count"]


def product_trade(ledger: DataFrame, width: str = SHORT_WINDOW) -> DataFrame:
    """Per product and window: net GMV, refunds, distinct orders, distinct
    payers and new/old payers, for groups with at least one payment row.  A
    null product is a group of its own."""
    staged = with_tumbling_window(ledger, "event_time", width)
    grouped = (staged.groupBy("product_id", "window_start", "window_end")
               .agg(*_trade_aggs(True))
               .filter(F.col("_payments") > 0)
               .withColumnRenamed("gmv", "product_gmv"))
    return grouped.select(*PRODUCT_TRADE_COLUMNS)


def rollup_trade(summary: DataFrame, width: str = REPORT_WINDOW) -> DataFrame:
    """Roll a short-window summary up to ``width`` and add the trade KPIs.

    Each short row goes to the wider window holding its start; the six
    measures are sums, so a user seen in two short windows counts twice.
    """
    staged = with_tumbling_window(summary.withColumnRenamed("window_start", "_ws")
                                  .drop("window_end"), "_ws", width)
    rolled = staged.groupBy("window_start", "window_end").agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    return rolled.select("window_start", "window_end", *MEASURES,
                         *[c.alias(n) for n, c in trade_kpis().items()])


def regional_daily_trade(ledger: DataFrame) -> DataFrame:
    """Net GMV, refunds, distinct orders and distinct payers per UTC day,
    channel and province of the ledger (provinces as decoded text, so raw
    UTF-8 and escaped forms of a name are one province)."""
    pos = _payment()
    return ledger.groupBy(F.to_date("event_time").alias("day"), "channel", "province").agg(
        F.sum(_delta()).alias("gmv"),
        _refund().alias("refund_amount"),
        F.count_distinct(F.when(pos, F.col("order_id"))).alias("order_count"),
        F.count_distinct(F.when(pos, F.col("user_id"))).alias("payer_count"))


def refund_latency_daily(status: DataFrame) -> DataFrame:
    """Per UTC day of payment: refunded orders and the time from an order's
    first payment to its first refund (mean rounded half up, min and max, in
    milliseconds).  Refunds stamped before the payment are left out."""
    s = F.col("status")
    firsts = status.groupBy("order_id").agg(
        F.min(F.when(s == "PAID", F.col("event_time"))).alias("paid_time"),
        F.min(F.when(s == "REFUNDED", F.col("event_time"))).alias("refund_time"))
    pairs = firsts.filter(F.col("paid_time").isNotNull() & F.col("refund_time").isNotNull()
                          & (F.col("refund_time") >= F.col("paid_time")))
    latency = F.unix_millis("refund_time") - F.unix_millis("paid_time")
    staged = pairs.select(F.to_date("paid_time").alias("day"), latency.alias("latency_ms"))
    n = F.count(F.lit(1))
    mean = ratio(F.sum("latency_ms"), n, 0, precision=20)
    return staged.groupBy("day").agg(
        n.alias("refunded_orders"),
        mean.cast("long").alias("avg_latency_ms"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))
