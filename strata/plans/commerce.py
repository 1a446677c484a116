"""Commerce jobs as queries over an input folder.

Each function takes ``(spark, folder)`` and returns the job's result as a
DataFrame; writing it out is left to the sinks in ``strata.sources.tables``.
Window widths default to the production ones: 10-second summaries rolled up
to minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import approx, cleaning, funnels, journeys, products, running, trade
from strata.operators.quality import reject_counts, tag_rejects
from strata.plans.catalog import job, read_table, table_path
from strata.sources.feeds import decode_feed, read_feed
from strata.sources.messages import to_messages

FEEDS = ["order_status_log", "order_paid_log", "user_click_log", "user_register_log"]


# ------------------------------------------------------------------ decoding

def decoded(spark: SparkSession, folder: str, feed: str, keep_text: bool = False) -> DataFrame:
    return decode_feed(read_feed(spark, table_path(folder, feed)), feed, keep_text=keep_text)


@job
def ingest_order_status_log(spark, folder):
    """Typed order status messages; malformed ones flagged."""
    return decoded(spark, folder, "order_status_log")


@job
def ingest_order_paid_log(spark, folder):
    """Typed payment messages (both time spellings); malformed ones flagged."""
    return decoded(spark, folder, "order_paid_log")


@job
def ingest_user_click_log(spark, folder):
    return decoded(spark, folder, "user_click_log")


@job
def ingest_user_register_log(spark, folder):
    return decoded(spark, folder, "user_register_log")


@job
def ingest_user_behavior(spark, folder):
    return decoded(spark, folder, "user_behavior")


# ------------------------------------------------------------------ cleaning

@job
def dwd_order_status(spark, folder):
    return cleaning.clean_order_status(decoded(spark, folder, "order_status_log"))


@job
def order_status_reject_counts(spark, folder):
    return reject_counts(tag_rejects(decoded(spark, folder, "order_status_log"), "order_status_log"))


@job
def dwd_order_paid(spark, folder):
    return cleaning.clean_order_paid(decoded(spark, folder, "order_paid_log"))


@job
def order_paid_rejects(spark, folder):
    return cleaning.feed_rejects(
        decoded(spark, folder, "order_paid_log", keep_text=True), "order_paid_log",
        ["msg_seq", "msg_value", "order_id", "user_id", "amount", "category_id", "event_time"])


@job
def dwd_user_click(spark, folder):
    return cleaning.clean_user_click(decoded(spark, folder, "user_click_log"))


@job
def user_click_with_rejects(spark, folder):
    return cleaning.clicks_with_rejects(decoded(spark, folder, "user_click_log"))


@job
def dwd_user_register(spark, folder):
    return cleaning.clean_user_register(decoded(spark, folder, "user_register_log"))


@job
def user_register_rejects(spark, folder):
    return cleaning.feed_rejects(
        decoded(spark, folder, "user_register_log", keep_text=True), "user_register_log",
        ["msg_seq", "msg_value", "user_id", "user_name", "age", "event_time"])


@job
def dim_user_register_changelog(spark, folder):
    return cleaning.user_dimension_changelog(decoded(spark, folder, "user_register_log"))


@job
def dim_user_register_snapshot(spark, folder):
    return cleaning.user_dimension_snapshot(decoded(spark, folder, "user_register_log"))


@job
def feed_quality_report(spark, folder):
    """Messages of each feed that were malformed, invalid, duplicate or accepted."""
    parts = []
    for feed in FEEDS:
        parts.append(cleaning.feed_outcome_counts(feed, decoded(spark, folder, feed)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return cleaning.quality_report(counts)


# ------------------------------------------------------------------ ledger and trade

@job
def gmv_signed_ledger(spark, folder):
    return trade.signed_ledger(dwd_order_status(spark, folder))


@job
def order_ledger_once(spark, folder):
    return trade.ledger_once(dwd_order_status(spark, folder))


@job
def dws_order_trade(spark, folder):
    return trade.trade_summary(gmv_signed_ledger(spark, folder))


@job
def dws_order_trade_all_windows(spark, folder):
    return trade.trade_summary(gmv_signed_ledger(spark, folder), keep_refund_only=True)


@job
def window_distinct_payers(spark, folder):
    return trade.distinct_payers(gmv_signed_ledger(spark, folder))


@job
def ads_realtime_gmv_1min(spark, folder):
    return trade.rollup_trade(dws_order_trade(spark, folder))


@job
def cumulative_gmv(spark, folder):
    return running.cumulative_gmv(dws_order_trade(spark, folder))


@job
def order_status_late_rows(spark, folder):
    return running.late_rows(gmv_signed_ledger(spark, folder))


@job
def purchase_running_gmv(spark, folder):
    return running.purchase_running_gmv(decoded(spark, folder, "user_behavior"))


@job
def publish_order_trade_messages(spark, folder):
    return to_messages(dws_order_trade(spark, folder), carry=["window_start"])


# ------------------------------------------------------------------ products

@job
def product_dim_load(spark, folder):
    return products.load_product_dim(read_table(spark, folder, "dim_product"))


@job
def product_window_gmv(spark, folder):
    return trade.product_window_gmv(gmv_signed_ledger(spark, folder), salt_buckets=8)


@job
def product_window_payers(spark, folder):
    return trade.distinct_payers(gmv_signed_ledger(spark, folder), by_product=True,
                                 out="pay_user_count")


@job
def product_gross_trade(spark, folder):
    return trade.product_gross_trade(gmv_signed_ledger(spark, folder))


@job
def dws_product_trade_wide(spark, folder):
    return products.product_trade_wide(trade.product_trade(gmv_signed_ledger(spark, folder)),
                                       product_dim_load(spark, folder))


@job
def dws_product_user_behavior(spark, folder):
    return products.product_behavior_wide(dwd_user_click(spark, folder),
                                          product_dim_load(spark, folder))


@job
def ads_product_funnel(spark, folder):
    return products.product_funnel(dws_product_user_behavior(spark, folder),
                                   dws_product_trade_wide(spark, folder))


@job
def ads_product_ranking(spark, folder):
    return products.product_ranking(dws_product_trade_wide(spark, folder))


@job
def top_products_by_gmv(spark, folder):
    return products.top_products(ads_product_ranking(spark, folder), n=10)


@job
def publish_product_trade_messages(spark, folder):
    wide = dws_product_trade_wide(spark, folder)
    return to_messages(wide, key=F.col("product_id"), carry=["product_id", "window_start"])


@job
def approx_daily_active_clickers(spark, folder):
    return approx.daily_active_clickers(dwd_user_click(spark, folder))


@job
def approx_product_unique_viewers_daily(spark, folder):
    return approx.product_unique_viewers_daily(dwd_user_click(spark, folder))


# ------------------------------------------------------------------ users and funnel

@job
def user_conversions(spark, folder):
    return funnels.conversions(dwd_order_paid(spark, folder), dwd_user_register(spark, folder))


@job
def dws_user_funnel(spark, folder):
    return funnels.user_funnel(user_conversions(spark, folder))


@job
def ads_overall_dashboard(spark, folder):
    return funnels.overall_dashboard(dws_order_trade(spark, folder), dws_user_funnel(spark, folder))


@job
def ads_gmv_with_conversion(spark, folder):
    return funnels.gmv_with_conversion(ads_realtime_gmv_1min(spark, folder),
                                       dws_user_funnel(spark, folder))


# ------------------------------------------------------------------ regional and refund reports

@job
def channel_province_gmv_daily(spark, folder):
    """Daily net revenue, refunds, orders and payers per channel and province."""
    return trade.regional_daily_trade(gmv_signed_ledger(spark, folder))


@job
def order_refund_latency_daily(spark, folder):
    """Daily count of refunded orders and payment-to-refund latency."""
    return trade.refund_latency_daily(dwd_order_status(spark, folder))


# ------------------------------------------------------------------ journeys

@job
def order_lifecycle(spark, folder):
    """How far each order came, and whether it went through its stages in order."""
    return journeys.order_lifecycle(dwd_order_status(spark, folder))


@job
def payment_reconciliation(spark, folder):
    """Payments that the status feed and the payment feed tell differently."""
    return journeys.payment_reconciliation(dwd_order_status(spark, folder), dwd_order_paid(spark, folder))


@job
def payment_last_click(spark, folder):
    """The click, and so the channel, that each payment is credited to."""
    return journeys.last_click_before_payment(dwd_order_paid(spark, folder), dwd_user_click(spark, folder))


@job
def user_retention_daily(spark, folder):
    """Share of each day's new users who were active on that and later days."""
    return journeys.daily_retention(dim_user_register_snapshot(spark, folder), dwd_user_click(spark, folder),
                                    dwd_order_paid(spark, folder))


@job
def user_click_sessions(spark, folder):
    """Visits to the shop, and which of them led to an order."""
    return journeys.click_sessions(dwd_user_click(spark, folder), dwd_order_paid(spark, folder))


@job
def dws_user_summary(spark, folder):
    """What is known of each user, for picking customer groups."""
    return journeys.user_summary(dim_user_register_snapshot(spark, folder), dwd_user_click(spark, folder), order_ledger_once(spark, folder))
