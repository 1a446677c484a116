"""Batch runs that write each layer to its tables.

Every raw message is decoded once.  Each table of the commerce side is built from
the stored tables of the layer below it, so a report never goes back to the feeds.
Rejected messages are stored apart, with their reason and text.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning, funnels, products, trade
from strata.operators.quality import rejected_rows, tag_rejects
from strata.plans import clinic, commerce
from strata.plans.catalog import job
from strata.session import scratch_path, written_once
from strata.sources.messages import to_messages, write_messages
from strata.sources.tables import overwrite_external_table, overwrite_table, upsert, write_partitions

# Cleaned tables of each feed.
DETAIL = {
    "order_status_log": {"dwd_order_status": cleaning.clean_order_status},
    "order_paid_log": {"dwd_order_paid": cleaning.clean_order_paid},
    "user_click_log": {"dwd_user_click": cleaning.clean_user_click},
    "user_register_log": {"dwd_user_register": cleaning.clean_user_register,
                          "dim_user_register_snapshot": cleaning.user_dimension_snapshot},
}

# Summaries and reports, lower layers first, by the stored tables that they need.
REPORTS = {
    "dws_order_trade": (["dwd_order_status"], lambda s: trade.trade_summary(trade.signed_ledger(s))),
    "dws_product_trade_wide": (["dwd_order_status", "product_dim_load"],
                               lambda s, dim: products.product_trade_wide(trade.product_trade(trade.signed_ledger(s)), dim)),
    "dws_product_user_behavior": (["dwd_user_click", "product_dim_load"], products.product_behavior_wide),
    "dws_user_funnel": (["dwd_order_paid", "dwd_user_register"], lambda p, r: funnels.user_funnel(funnels.conversions(p, r))),
    "ads_realtime_gmv_1min": (["dws_order_trade"], trade.rollup_trade),
    "ads_product_ranking": (["dws_product_trade_wide"], products.product_ranking),
    "ads_product_funnel": (["dws_product_user_behavior", "dws_product_trade_wide"], products.product_funnel),
    "ads_overall_dashboard": (["dws_order_trade", "dws_user_funnel"], funnels.overall_dashboard),
    "ads_gmv_with_conversion": (["ads_realtime_gmv_1min", "dws_user_funnel"], funnels.gmv_with_conversion),
}


def publish_feed(spark: SparkSession, folder: str, out: str, feed: str) -> None:
    """The cleaned tables of a feed and its rejected messages, from one decoding."""
    decoded = written_once(commerce.decoded(spark, folder, feed, keep_text=True))
    rejects = rejected_rows(tag_rejects(decoded, feed)).select("msg_seq", "msg_time", "msg_value", "reject_reason")
    overwrite_table(rejects, os.path.join(out, f"{feed}_rejects"))
    for name, clean in DETAIL[feed].items():
        overwrite_table(clean(decoded), os.path.join(out, name))


def publish_product_dim(spark: SparkSession, folder: str, out: str) -> None:
    """Upsert the product lookup table by product id; a reload of the same
    input leaves its content unchanged."""
    upsert(commerce.product_dim_load(spark, folder), os.path.join(out, "product_dim_load"), ["product_id"])


def publish_reports(spark: SparkSession, out: str) -> None:
    """Summaries and reports from the stored tables below them."""
    for name, (inputs, build) in REPORTS.items():
        overwrite_table(build(*[spark.read.parquet(os.path.join(out, i)) for i in inputs]), os.path.join(out, name))


def publish_commerce(spark: SparkSession, folder: str, out: str) -> None:
    """All commerce tables, layer by layer, and the trade summaries as messages.
    Tables of an earlier run are replaced."""
    for feed in DETAIL:
        publish_feed(spark, folder, out, feed)
    publish_product_dim(spark, folder, out)
    publish_reports(spark, out)
    trades, by_product = (spark.read.parquet(os.path.join(out, t)) for t in ("dws_order_trade", "dws_product_trade_wide"))
    write_messages(to_messages(trades, carry=["window_start"]), os.path.join(out, "topic_dws_order_trade"))
    write_messages(to_messages(by_product, key=F.col("product_id"), carry=["product_id", "window_start"]),
                   os.path.join(out, "topic_dws_product_trade"))


def revenue_by_table(spark: SparkSession, out: str) -> DataFrame:
    """Rows and revenue of every commerce table: equal revenue shows that the
    layers agree."""
    def count(name: str) -> DataFrame:
        table = spark.read.parquet(os.path.join(out, name))
        revenue = next((F.sum(c) for c in ("gmv", "product_gmv") if c in table.columns), F.lit(None))
        return table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), revenue.cast("long").alias("total_gmv"))

    names = [*(n for tables in DETAIL.values() for n in tables), "product_dim_load", *(n for n in REPORTS if n != "ads_gmv_with_conversion")]
    return reduce(DataFrame.unionByName, map(count, names))


@job
def commerce_tables_refresh(spark, folder, out: str | None = None):
    """Rebuild all commerce tables and compare their revenue."""
    out = out or scratch_path(spark, "commerce")
    publish_commerce(spark, folder, out)
    return revenue_by_table(spark, out)


def publish_clinic(spark: SparkSession, folder: str, out: str,
                   data_date: str = clinic.DEFAULT_DATA_DATE) -> None:
    """Clinic detail tables, the partitioned facts and both summaries."""
    for name in ["dwd_patient", "dwd_department", "dwd_doctor", "dwd_medicine"]:
        overwrite_table(getattr(clinic, name)(spark, folder), os.path.join(out, name))
    write_partitions(clinic.dwd_clinic(spark, folder), os.path.join(out, "dwd_clinic"), ["dt"])
    rx = clinic.dwd_prescription(spark, folder).withColumn(
        "visit_date", F.col("visit_date").cast("string"))
    write_partitions(rx, os.path.join(out, "dwd_prescription"), ["visit_date"])
    overwrite_external_table(clinic.dws_patient_clinic_summary(spark, folder),
                             "dws_patient_clinic_summary",
                             os.path.join(out, "dws_patient_clinic_summary"))
    write_partitions(clinic.patient_summary_for_date(spark, folder, data_date),
                     os.path.join(out, "dws_patient_clinic_summary_daily"), ["data_date"])
