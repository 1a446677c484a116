"""Streaming jobs on small feeds built by the test (all messages made up).

Each feed slice is one file; the file source takes one file per micro-batch,
oldest first, so the watermark advances between slices.
"""

import datetime as dt
import json
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from strata.schemas import RAW_FEED_SCHEMA
from strata.sources.feeds import end_of_input, read_feed_stream
from strata.streaming import cleaning, totals
from strata.streaming.run import run_to_end, start_console
from strata.streaming.state import GROUPS, pass_by_rule

T0 = dt.datetime(2026, 10, 1)
END = T0 + dt.timedelta(days=9)
ONE = {"files_per_batch": 1, "state_partitions": 2}
STATUS_FEED = "order_status_log"


def _message(seq, second, fields, partition=0, arrived=None):
    fields = {**fields, "timestamp": int((T0 - dt.datetime(1970, 1, 1)).total_seconds() + second) * 1000}
    return seq, "k", json.dumps(fields), arrived or T0 + dt.timedelta(seconds=second), partition


def _status(seq, order, status, amount, second, user=7, partition=0, **more):
    return _message(seq, second, {"order_id": order, "status": status, "user_id": user, "product_id": 1000, "channel": "APP",
                                  "is_new_user": 0, "amount": amount}, partition, **more)


def _payment(seq, order, user, second, partition=0):
    return _message(seq, second, {"order_id": order, "user_id": user, "product_id": 1, "category_id": 1, "amount": 5}, partition)


def _register(seq, user, second, arrived=None):
    return _message(seq, second, {"user_id": user, "user_name": "made up", "age": 30}, arrived=arrived)


def _end(seq=10**6):
    return seq, None, end_of_input(END), END, 0


class Feed:
    """A folder of slices that a test adds to."""

    def __init__(self, spark):
        self.spark, self.root, self.n = spark, tempfile.mkdtemp(prefix="feed-"), 0

    def add(self, *slices):
        for rows in slices:
            self.spark.createDataFrame(rows, RAW_FEED_SCHEMA).coalesce(1).write.parquet(f"{self.root}/{self.n:04d}")
            self.n += 1
            time.sleep(0.02)
        return self

    @property
    def path(self):
        return f"{self.root}/*"

    def stream(self):
        return read_feed_stream(self.spark, self.path, 1)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="stream-")


def _clean(spark, feed, name, root, **options):
    run_to_end(cleaning.start_cleaning(spark, feed.path, name, f"{root}/checkpoint", f"{root}/table", f"{root}/rejects", **ONE, **options), 300)
    return [sorted(r.msg_seq for r in spark.read.parquet(f"{root}/{t}").collect()) for t in ("table", "rejects")]


# ------------------------------------------------------------------ closed windows


# ------------------------------------------------------------------ two inputs


# ------------------------------------------------------------------ cleaning

def test_one_pass_writes_clean_and_rejected_rows(spark, root):
    bad = (2, "k", "{not json", T0, 0)
    feed = Feed(spark).add([_status(3, 1, "PAID", 1, 5), bad, _status(1, 1, " paid", 1, 5)], [_status(4, 1, "Paid", 1, 3), _status(5, 1, "PAID", 1, 8)])
    assert _clean(spark, feed, STATUS_FEED, root) == [[1, 5], [2]]
    assert _clean(spark, feed, STATUS_FEED, root) == [[1, 5], [2]]  # nothing new
    reject, = spark.read.parquet(f"{root}/rejects").collect()
    assert (reject.msg_value, reject.reject_reason) == ("{not json", "malformed")


def test_clicks_survive_a_first_batch_of_rejects(spark, root):
    def click(seq, second, province):
        return _message(seq, second, {"user_id": 7, "action": "view", "product_id": 1000, "province": province})

    feed = Feed(spark).add([(1, "k", "", T0, 0)], [click(3, 1, "b"), click(2, 1, "a")], [click(4, 1, "c"), click(5, 2, "d")])
    assert _clean(spark, feed, "user_click_log", root) == [[2, 5], [1]]


def test_a_status_is_forgotten_by_arrival_time(spark, root):
    def paid(seq, hour):
        return _status(seq, 1, "PAID", 1, 5, arrived=T0 + dt.timedelta(hours=hour))

    feed = Feed(spark).add([paid(1, 0)], [paid(2, 1)], [_status(3, 2, "PAID", 1, 5, arrived=T0 + dt.timedelta(hours=30))], [paid(4, 31)])
    assert _clean(spark, feed, STATUS_FEED, f"{root}/a", forget_after_seconds=24 * 3600)[0] == [1, 3, 4]
    assert _clean(spark, feed, STATUS_FEED, f"{root}/b")[0] == [1, 3]


def test_registration_is_remembered_for_thirty_days(spark, root):
    feed = Feed(spark).add(*[[_register(seq, 7, 5, arrived=T0 + dt.timedelta(days=day))] for seq, day in enumerate((0, 29, 30, 59, 60))])
    assert _clean(spark, feed, "user_register_log", root)[0] == [0, 2, 4]


def test_a_new_stream_goes_on_from_cleaned_history(spark, root):
    raw = spark.createDataFrame([_status(1, 1, "PAID", 1, 5), _status(2, 2, "PAID", 1, 5)], RAW_FEED_SCHEMA)
    cleaning.clean_history(raw, STATUS_FEED, f"{root}/table", f"{root}/rejects")
    history = spark.read.parquet(f"{root}/table/batch={cleaning.HISTORY}")
    feed = Feed(spark).add([_status(3, 1, "PAID", 1, 5), _status(4, 2, "PAID", 1, 6), _status(5, 3, "PAID", 1, 1)])
    assert _clean(spark, feed, STATUS_FEED, root, history=history)[0] == [1, 2, 4, 5]


def test_state_is_kept_by_group_not_by_key(spark, root):
    feed = Feed(spark).add([_payment(i, i, i, i) for i in range(3000)], [_payment(3000 + i, i, i, i) for i in range(3000)])
    query = cleaning.start_cleaning(spark, feed.path, "order_paid_log", f"{root}/checkpoint", f"{root}/table", f"{root}/rejects", **ONE)
    run_to_end(query, 300)
    assert spark.read.parquet(f"{root}/table").count() == 3000
    assert query.lastProgress.stateOperators[0].numRowsTotal <= GROUPS


def test_wide_rows_cost_python_no_more_columns(spark, root):
    """Python takes rows apart column by column, so what it only hands on must be one column."""
    def handed(more):
        rows = spark.readStream.schema("msg_seq long, msg_partition int, order_id long, event_time timestamp" + more).parquet(root)
        plan = pass_by_rule(rows, ["order_id"], "newer", F.col("event_time"))._jdf.queryExecution().analyzed().toString()
        return re.search(r"transformWithStateUDF\((.*?)\)", plan)[1].count("#")

    assert handed("") == handed(", province string, channel string, amount long")


# ------------------------------------------------------------------ carried on

def test_running_total_continues_after_a_restart(spark, root):
    def bought(seq, amount, action="purchase"):
        return _message(seq, seq, {"order_id": seq, "user_id": 1, "action": action, "amount": amount})

    feed = Feed(spark).add([bought(2, 5), bought(1, 10)], [bought(3, 9, "view")])
    for more in ([bought(4, None), bought(5, 7)], [bought(6, 1)]):
        run_to_end(totals.start_purchase_totals(spark, feed.path, f"{root}/checkpoint", f"{root}/table", **ONE), 300)
        feed.add(more)
    run_to_end(totals.start_purchase_totals(spark, feed.path, f"{root}/checkpoint", f"{root}/table", **ONE), 300)
    assert sorted((r.msg_seq, r.running_gmv) for r in spark.read.parquet(f"{root}/table").collect()) == [(1, 10), (2, 15), (4, 15), (5, 22), (6, 23)]


def test_lateness_does_not_depend_on_batches(spark, root):
    rows = [_status(1, 1, "PAID", 10, 1), _status(2, 2, "PAID", 20, 1000), _status(3, 3, "PAID", 5, 2), _status(4, 3, "REFUNDED", 2, 1001)]
    for name, slices in (("a", [rows]), ("b", [[r] for r in rows])):
        run_to_end(totals.start_late_revenue(spark, Feed(spark).add(*slices).path, f"{root}/{name}/checkpoint", f"{root}/{name}/report",
                                             f"{root}/{name}/late", **ONE), 300)
        report, = spark.read.parquet(f"{root}/{name}/report").collect()
        assert tuple(report) == (T0.date(), 4, 33, 1, 5, 1000 - 420 - 10)
        assert [r.msg_seq for r in spark.read.parquet(f"{root}/{name}/late").collect()] == [3]


def test_shops_of_one_topic_stay_apart(spark, root):
    feed = Feed(spark).add([_status(1, 1, "PAID", 10, 1), _status(1, 1, "PAID", 99, 1, partition=1)],
                           [_status(2, 1, "PAID", 50, 9), _status(3, 1, "REFUNDED", 4, 9)])
    run_to_end(totals.start_shop_revenue(spark, feed.path, f"{root}/checkpoint", f"{root}/table", **ONE), 300)
    got = {r.partition_id: (r.paid_orders, r.refunded_orders, r.refund_amount, r.gmv) for r in spark.read.parquet(f"{root}/table").collect()}
    assert got == {0: (1, 1, 4, 6), 1: (1, 0, 0, 99)}


# ------------------------------------------------------------------ running


def test_console_shows_rows(spark):
    query = start_console(Feed(spark).add([_end()]).stream().select(F.col("msg_seq")), available_now=True)
    run_to_end(query, 120)
    assert query.lastProgress.numInputRows == 1
