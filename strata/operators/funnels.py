"""Registration-to-payment conversion and the overall dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.ratios import ratio, trade_kpis
from strata.functions.times import with_tumbling_window
from strata.operators.trade import MEASURES, SHORT_WINDOW, REPORT_WINDOW

DEFAULT_HORIZON_SECONDS = 30 * 60


def conversions(payments: DataFrame, registrations: DataFrame,
                horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Pair each payment with its user's registration at or before it.

    ``registrations`` holds one row per user.  A payment without such a
    registration gives no row.  ``is_converted`` is true when the payment came
    at most ``horizon_seconds`` after registering.  This is an equi-join on
    the user, so Spark can split a hot user's payments over tasks (adaptive
    skew join) and broadcast the registrations when they are small.
    """
    regs = registrations.select("user_id", F.col("event_time").alias("register_time"))
    pays = payments.select("msg_seq", "order_id", "user_id",
                           F.col("event_time").alias("order_time"))
    joined = pays.join(regs, "user_id", "inner") \
        .filter(F.col("register_time") <= F.col("order_time"))
    gap_us = F.unix_micros("order_time") - F.unix_micros("register_time")
    return joined.select("msg_seq", "order_id", "user_id", "register_time", "order_time",
                         (gap_us <= F.lit(horizon_seconds * 1_000_000)).alias("is_converted"))


def user_funnel(conv: DataFrame, width: str = SHORT_WINDOW) -> DataFrame:
    """Payments by registered users, and converted ones, per window of the
    payment time."""
    staged = with_tumbling_window(conv, "order_time", width)
    return staged.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("register_count"),
        F.count_if(F.col("is_converted")).alias("converted_count"))


DASHBOARD_COLUMNS = ["window_start", "window_end", *MEASURES, "register_count",
                     "converted_count", "refund_rate", "aov", "new_user_ratio",
                     "register_to_pay_rate"]


def overall_dashboard(trade: DataFrame, funnel: DataFrame) -> DataFrame:
    """Every trade window with its funnel counts (null when the funnel has no
    row for it), the trade KPIs and the register-to-pay rate (null when the
    register count is null or 0)."""
    f = funnel.select("window_start", "register_count", "converted_count")
    joined = trade.join(f, "window_start", "left")
    kpis = trade_kpis()
    return joined.select(
        "window_start", "window_end", *MEASURES, "register_count", "converted_count",
        *[c.alias(n) for n, c in kpis.items()],
        ratio("converted_count", "register_count", 4, on_zero=None).alias("register_to_pay_rate"))


def gmv_with_conversion(report: DataFrame, funnel: DataFrame,
                        width: str = REPORT_WINDOW) -> DataFrame:
    """A rolled-up revenue report joined with the funnel rolled up to the same
    width; only windows present on both sides give a row."""
    staged = with_tumbling_window(funnel.withColumnRenamed("window_start", "_ws")
                                  .drop("window_end"), "_ws", width)
    rolled = staged.groupBy("window_start").agg(
        F.sum("register_count").alias("register_count"),
        F.sum("converted_count").alias("converted_count"))
    joined = report.join(rolled, "window_start", "inner")
    return joined.select(*report.columns, "register_count", "converted_count",
                         ratio("converted_count", "register_count", 4).alias("conversion_rate"))
