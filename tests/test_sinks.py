"""Sinks: keyed upsert, partition overwrite, external table, message round trip."""

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

import support
from strata.plans import commerce, publish
from strata.sources.tables import overwrite_external_table, read_stored, upsert, write_batch, write_partitions


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_replaces_by_key_in_touched_days_only(spark):
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    schema = "k long, v string, day date"
    first, second = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    upsert(spark.createDataFrame([(1, "a", first), (2, "b", second), (None, "n", second)], schema), path, ["k"], "day")
    untouched = glob.glob(os.path.join(path, "day=2026-10-01", "*.parquet"))
    update = spark.createDataFrame([(2, "B", second), (3, "c", second), (None, "N", second)], schema)
    for _ in range(2):  # a repeated update changes nothing
        upsert(update, path, ["k"], "day")
        assert _rows(spark.read.parquet(path).select("k", "v")) == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "N")], key=str)
    assert glob.glob(os.path.join(path, "day=2026-10-01", "*.parquet")) == untouched


def test_a_micro_batch_is_written_once(spark):
    path = tempfile.mkdtemp(prefix="batches-") + "/t"
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    assert read_stored(spark, path, rows.schema).collect() == []
    write_batch(rows, path, "q-0")
    write_batch(rows.where("false"), path, "q-1")
    write_batch(rows.withColumn("v", F.lit("replayed")), path, "q-0")
    # What a write that died leaves is written anew.
    os.makedirs(f"{path}/batch=q-2/_temporary")
    write_batch(rows.withColumn("k", F.lit(2).cast("long")), path, "q-2")
    assert _rows(read_stored(spark, path, rows.schema)) == [(1, "a"), (2, "a")]


def test_product_dim_reload_leaves_content_unchanged(spark):
    out = tempfile.mkdtemp(prefix="dim-")
    for _ in range(2):
        publish.publish_product_dim(spark, support.data_dir("sf0.001"), out)
        table = spark.read.parquet(os.path.join(out, "product_dim_load"))
        assert _rows(table) == _rows(commerce.product_dim_load(spark, support.data_dir("sf0.001")))


def test_layers_of_a_refresh_agree(spark):
    folder, out = support.data_dir("sf0.001"), tempfile.mkdtemp(prefix="refresh-")
    for _ in range(2):  # the second run replaces the tables of the first
        got = {r.table_name: (r.row_count, r.total_gmv) for r in publish.commerce_tables_refresh(spark, folder, out).collect()}
        assert len(got) == 14 and got["dwd_user_click"][1] is None
        for name in ("dwd_order_status", "dws_order_trade", "ads_product_funnel", "ads_overall_dashboard"):
            assert got[name][0] == getattr(commerce, name)(spark, folder).count()
        assert got["dws_order_trade"][1] == got["ads_realtime_gmv_1min"][1] == got["ads_overall_dashboard"][1]
        assert got["dws_product_trade_wide"][1] == got["ads_product_ranking"][1]
    rejects = spark.read.parquet(os.path.join(out, "order_status_log_rejects"))
    assert rejects.count() == sum(r.rejected_rows for r in commerce.order_status_reject_counts(spark, folder).collect()) > 0


def test_dynamic_partition_overwrite_keeps_other_partitions(spark):
    path = tempfile.mkdtemp(prefix="parts-")
    a = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02")], "x long, dt string")
    write_partitions(a, path, ["dt"])
    b = spark.createDataFrame([(3, "2026-01-02")], "x long, dt string")
    write_partitions(b, path, ["dt"])
    got = sorted((r.x, str(r.dt)) for r in spark.read.parquet(path).collect())
    assert got == [(1, "2026-01-01"), (3, "2026-01-02")]


def test_external_orc_table_is_recreated(spark):
    path = tempfile.mkdtemp(prefix="orc-")
    df = spark.createDataFrame([(1, "a")], "id long, s string")
    overwrite_external_table(df, "strata_test_summary", path)
    overwrite_external_table(df.union(df), "strata_test_summary", path)
    assert spark.table("strata_test_summary").count() == 2
    assert glob.glob(os.path.join(path, "*.snappy.orc"))


def test_trade_messages_round_trip(spark):
    folder = support.data_dir("sf0.001")
    trade = commerce.dws_order_trade(spark, folder)
    msgs = commerce.publish_order_trade_messages(spark, folder).collect()
    by_start = {r.window_start: r for r in trade.collect()}
    assert len(msgs) == len(by_start)
    for m in msgs:
        assert m.msg_key is None
        value = json.loads(m.msg_value)
        row = by_start[m.window_start]
        assert set(value) == set(trade.columns)
        assert value["window_start"] == int(row.window_start.timestamp() * 1000)
        assert value["gmv"] == row.gmv and value["old_user_count"] == row.old_user_count


def test_product_messages_write_nulls(spark):
    folder = support.data_dir("sf0.001")
    msgs = commerce.publish_product_trade_messages(spark, folder)
    row = msgs.filter(F.col("msg_value").contains('"product_name":null')).first()
    if row is not None:
        assert json.loads(row.msg_value)["product_name"] is None
    any_row = msgs.first()
    assert any_row.msg_key == str(any_row.product_id)


def test_publish_clinic_writes_partitions(spark):
    out = tempfile.mkdtemp(prefix="clinic-")
    publish.publish_clinic(spark, support.data_dir("sf0.001"), out)
    assert glob.glob(os.path.join(out, "dwd_clinic", "dt=*"))
    assert glob.glob(os.path.join(out, "dwd_prescription", "visit_date=*"))
    assert spark.table("dws_patient_clinic_summary").count() > 0
