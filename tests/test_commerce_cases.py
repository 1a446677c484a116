"""Hand-worked commerce cases on small rows built by the test.

All messages, ids and amounts below are made up for the test.
"""

import datetime as dt
import json
from decimal import Decimal


from strata.operators import cleaning, funnels, trade
from strata.sources.feeds import decode_feed

T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def _ms(seconds):
    return int((T0 - dt.datetime(1970, 1, 1)).total_seconds() * 1000 + seconds * 1000)


def _raw(spark, messages):
    rows = [(i, None, m if isinstance(m, str) else json.dumps(m), T0) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, "msg_seq long, msg_key string, msg_value string, msg_time timestamp")


def _status(order, user, new, status, amount, second, **extra):
    m = {"order_id": order, "status": status, "user_id": user, "product_id": 1000,
         "category_id": 101, "province": "北京", "channel": "APP", "is_new_user": new,
         "amount": amount, "timestamp": _ms(second)}
    m.update(extra)
    return m


def test_decode_flags_malformed_messages(spark):
    msgs = ['', 'null', '{"order_id":1,"status":"PAID"', '{"order_id"=1}', '[{"order_id":1}]',
            '{"order_id":1,"amount":"1200"}', '{"order_id":1} trailing', '{"order_id":1,"status":5}',
            '{"order_id":1,"province":"\\u5317\\u4eac","trace_id":"x","status":null}', '{}']
    got = decode_feed(_raw(spark, msgs), "order_status_log").orderBy("msg_seq").collect()
    assert [r.parse_ok for r in got] == [False] * 8 + [True, True]
    assert all(r.order_id is None for r in got[:8])
    assert got[8].province == "北京" and got[8].status is None and got[8].order_id == 1


def test_payment_time_spellings(spark):
    msgs = [{"order_id": 1, "user_id": 1, "amount": 5, "category_id": 1, "eventTime": _ms(1)},
            {"order_id": 2, "user_id": 1, "amount": 5, "category_id": 1, "timestamp": _ms(2),
             "eventTime": _ms(9)},
            {"order_id": 3, "user_id": 1, "amount": 5, "category_id": 1, "timestamp": None,
             "eventTime": _ms(3)}]
    got = decode_feed(_raw(spark, msgs), "order_paid_log").orderBy("msg_seq").collect()
    assert [r.event_time for r in got] == [T0 + dt.timedelta(seconds=s) for s in (1, 2, 3)]


def test_trade_summary_and_rollup(spark):
    msgs = [_status(1, 7, 1, "PAID", 1000, 1), _status(2, 7, 1, "PAID", 3000, 4),
            _status(1, 7, 1, "REFUNDED", 1000, 9), _status(3, 8, 0, "PAID", 500, 10),
            _status(3, 8, 0, "SHIPPED", 500, 12), _status(3, 8, 0, "REFUNDED", 500, 25)]
    status = cleaning.clean_order_status(decode_feed(_raw(spark, msgs), "order_status_log"))
    ledger = trade.signed_ledger(status)
    short = trade.trade_summary(ledger).orderBy("window_start").collect()
    assert [(r.gmv, r.refund_amount, r.order_count, r.pay_user_count, r.new_user_count,
             r.old_user_count) for r in short] == [(3000, 1000, 2, 2, 1, 0), (500, 0, 1, 1, 0, 1)]
    minute = trade.rollup_trade(trade.trade_summary(ledger)).collect()
    assert len(minute) == 1
    m = minute[0]
    assert (m.gmv, m.refund_amount, m.order_count, m.pay_user_count) == (3500, 1000, 3, 3)
    assert (m.refund_rate, m.aov, m.new_user_ratio) == (Decimal("0.2222"), Decimal("1500.00"),
                                                       Decimal("0.3333"))
    kept = trade.rollup_trade(trade.trade_summary(ledger, keep_refund_only=True)).collect()[0]
    assert (kept.gmv, kept.refund_amount) == (3000, 1500)


def test_status_dedup_keeps_first_and_newer(spark):
    msgs = [_status(1, 7, 0, s, 10, t) for s, t in
            [(" paid", 5), ("PAID", 5), ("Paid\t", 3), ("paid", 8)]]
    msgs += [_status(None, 7, 0, "PAID", 10, 1), _status(2, 7, 0, " ", 10, 1),
             _status(3, 7, 0, "PAID", -1, 1), _status(4, 7, 0, "PAID", None, 1)]
    decoded = decode_feed(_raw(spark, msgs), "order_status_log")
    got = cleaning.clean_order_status(decoded).orderBy("msg_seq").collect()
    assert [(r.msg_seq, r.status, r.event_time) for r in got] == [
        (0, "PAID", T0 + dt.timedelta(seconds=5)), (3, "PAID", T0 + dt.timedelta(seconds=8))]
    from strata.operators.quality import reject_counts, tag_rejects
    counts = {r.reject_reason: r.rejected_rows
              for r in reject_counts(tag_rejects(decoded, "order_status_log")).collect()}
    assert counts == {"null_order_id": 1, "null_status": 1, "bad_amount": 2}


def _reg(user, name, age, second):
    return {"user_id": user, "user_name": name, "age": age, "gender": 1, "province": "北京",
            "vip_level": 0, "timestamp": _ms(second)}


def test_registration_rules(spark):
    msgs = [_reg(1, "ab", 20, t) for t in (5, 5, 3, 8)]
    msgs += [_reg(2, "x", 20, 1), _reg(3, "ok", -1, 1), _reg(4, None, 20, 1)]
    decoded = decode_feed(_raw(spark, msgs), "user_register_log")
    first = cleaning.clean_user_register(decoded).collect()
    assert [(r.user_id, r.msg_seq) for r in first] == [(1, 0)]
    log = cleaning.user_dimension_changelog(decoded).orderBy("msg_seq").collect()
    assert [r.event_time.second for r in log] == [5, 3]
    snap = cleaning.user_dimension_snapshot(decoded).collect()
    assert [(r.msg_seq, r.event_time.second) for r in snap] == [(2, 3)]


def test_conversions_horizon_is_inclusive(spark):
    regs = spark.createDataFrame([(1, T0)], "user_id long, event_time timestamp")
    pays = spark.createDataFrame(
        [(10, 100, 1, T0 + dt.timedelta(milliseconds=1_800_000)),
         (11, 101, 1, T0 + dt.timedelta(milliseconds=1_800_001)),
         (12, 102, 99, T0 + dt.timedelta(seconds=5)),
         (13, 103, 1, T0 - dt.timedelta(seconds=5))],
        "msg_seq long, order_id long, user_id long, event_time timestamp")
    conv = funnels.conversions(pays, regs)
    assert sorted((r.msg_seq, r.is_converted) for r in conv.collect()) == [(10, True), (11, False)]
    f = funnels.user_funnel(conv, width="1 day").collect()
    assert [(r.register_count, r.converted_count) for r in f] == [(2, 1)]


def test_salted_product_gmv_equals_plain(spark):
    rows = [(i, i % 7, 1 if i % 3 else None, 1000 if i % 2 else 1001, 0,
             (i * 10) * (-1 if i % 5 == 0 else 1), T0 + dt.timedelta(seconds=i % 40))
            for i in range(400)]
    ledger = spark.createDataFrame(rows, "msg_seq long, order_id long, user_id long, "
                                         "product_id long, is_new_user int, amount_delta long, "
                                         "event_time timestamp")
    a = sorted(tuple(r) for r in trade.product_window_gmv(ledger).collect())
    b = sorted(tuple(r) for r in trade.product_window_gmv(ledger, salt_buckets=8).collect())
    assert a == b
