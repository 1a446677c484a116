"""Decoding of single messages, all made up for the test."""

import datetime as dt

import pytest

from strata.operators.quality import tag_rejects
from strata.sources.feeds import decode_feed

GOOD = '{"order_id":1,"status":"PAID","timestamp":1790812800000}'


def _decode(spark, text, feed="order_status_log"):
    raw = spark.createDataFrame([(1, "1", text, dt.datetime(2026, 10, 1))],
                                "msg_seq long, msg_key string, msg_value string, msg_time timestamp")
    return tag_rejects(decode_feed(raw, feed, keep_text=True), feed).first()


@pytest.mark.parametrize("text", [
    GOOD, f" {GOOD} ", '{"order_id":1,"status":"a}b"}', '{"order_id":1,"status":"PAID","meta":{"status":5}}',
    '{"order_id":1,"status":null}'])
def test_one_object_is_accepted(spark, text):
    row = _decode(spark, text)
    assert row.parse_ok and row.order_id == 1


@pytest.mark.parametrize("text", [
    "", "null", "[]", GOOD + GOOD, GOOD + "}", GOOD + " x}", "{'order_id':1}", GOOD[:-5], '{"order_id":"1"}',
    '{"order_id":1,"status":5}', f"{GOOD},{GOOD}"])
def test_anything_else_is_malformed(spark, text):
    row = _decode(spark, text)
    assert not row.parse_ok and row.reject_reason == "malformed" and row.order_id is None


def test_time_out_of_range_is_null(spark):
    row = _decode(spark, '{"order_id":1,"status":"PAID","timestamp":9223372036854775807}')
    assert row.parse_ok and row.event_time is None


def test_behaviour_feed_has_a_quarantine(spark):
    assert _decode(spark, "{", "user_behavior").reject_reason == "malformed"


def test_only_doubtful_messages_are_parsed_twice(spark):
    """Behind a plain "or", Spark would parse every message a second time."""
    raw = spark.createDataFrame([(1, "k", "{}", None)], "msg_seq long, msg_key string, msg_value string, msg_time timestamp")
    plan = decode_feed(raw, "order_status_log")._jdf.queryExecution().optimizedPlan().toString()
    assert "VariantType" in plan
    assert "OR (size(from_json" not in plan and "OR coalesce(static_invoke(SchemaOfVariant" not in plan
