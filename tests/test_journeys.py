"""Hand-worked orders, payments and users (all made up)."""

import datetime as dt
import random
from decimal import Decimal

from strata.operators import clinic, journeys
from strata.operators.scan import running_aggregate


def _t(day, hour=0):
    return dt.datetime(2026, 10, day, hour)


STATUS = "msg_seq long, order_id long, user_id long, product_id long, status string, amount long, event_time timestamp"


def test_order_lifecycle(spark):
    rows = [(1, 1, 5, 9, "CREATED", 10, _t(1)), (2, 1, 5, 9, "PAID", 10, _t(2)), (3, 1, 5, 9, "PAID", 99, _t(3)),
            (4, 2, 6, 9, "PAID", 7, _t(1)), (5, 3, 7, 8, "CREATED", 1, _t(2)), (6, 3, 7, 8, "PAID", 1, _t(1)),
            (7, 4, 7, 8, "LOST", 1, _t(1))]
    got = {r.order_id: r for r in journeys.order_lifecycle(spark.createDataFrame(rows, STATUS)).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].paid_amount, got[1].paid_time, got[1].current_status, got[1].follows_lifecycle) == (10, _t(2), "PAID", True)
    assert not got[2].follows_lifecycle and got[2].created_time is None and not got[3].follows_lifecycle


def test_payment_reconciliation(spark):
    status = spark.createDataFrame([(i, i, 1, 1, "PAID", a, _t(1)) for i, a in ((1, 5), (2, 5), (3, 5))], STATUS)
    paid = spark.createDataFrame([(1, 1, 5, _t(2)), (2, 2, 6, _t(2)), (3, 4, 5, _t(2))],
                                 "msg_seq long, order_id long, amount long, event_time timestamp")
    got = {r.order_id: r.outcome for r in journeys.payment_reconciliation(status, paid).collect()}
    assert got == {1: "match", 2: "amount_differs", 3: "missing_payment", 4: "missing_status"}


def test_last_click_before_payment(spark):
    clicks = spark.createDataFrame([(1, 5, 70, "app", _t(1)), (2, 5, 71, None, _t(2)), (3, 5, 72, "web", _t(4)), (4, None, 1, "x", _t(1))],
                                   "msg_seq long, user_id long, product_id long, channel string, event_time timestamp")
    paid = spark.createDataFrame([(1, 1, 5, 10, _t(2)), (2, 2, 6, 10, _t(9)), (3, 3, None, 10, _t(9))],
                                 "msg_seq long, order_id long, user_id long, amount long, event_time timestamp")
    got = {r.msg_seq: (r.click_seq, r.click_channel) for r in journeys.last_click_before_payment(paid, clicks).collect()}
    assert got == {1: (2, None), 2: (None, None), 3: (None, None)}


def test_last_click_is_handed_on_over_hours(spark):
    """A busy user: the last click may lie hours before the payment."""
    clicks = spark.createDataFrame([(i, 5, i, "app", _t(1 + i // 12, i % 12 * 2)) for i in range(48) if i % 7],
                                   "msg_seq long, user_id long, product_id long, channel string, event_time timestamp")
    paid = spark.createDataFrame([(i, i, 5, 10, _t(1 + i // 12, i % 12 * 2) + dt.timedelta(minutes=i)) for i in range(48)],
                                 "msg_seq long, order_id long, user_id long, amount long, event_time timestamp")
    got = {r.msg_seq: r.click_seq for r in journeys.last_click_before_payment(paid, clicks).collect()}
    assert got == {i: i if i % 7 else i - 1 if i else None for i in range(48)}


CLICKS = "msg_seq long, user_id long, event_time timestamp, action string, product_id long"
PAID = "msg_seq long, user_id long, event_time timestamp, order_id long"


def _sessions(clicks, paid):
    """Visits by going through each user's clicks in turn."""
    pause, visits = dt.timedelta(minutes=30), []
    for _, user, t, action, product in sorted(clicks, key=lambda c: (c[1], c[2])):
        if not visits or visits[-1][0] != user or t - visits[-1][2] > pause:
            visits.append([user, t, t, [], set()])
        visits[-1][2] = t
        visits[-1][3].append(action)
        visits[-1][4].add(product)
    return sorted((user, start, end, len(a), a.count("view"), a.count("click"), a.count("cart") + a.count("add_to_cart"), len(p),
                   len({o for _, u, t, o in paid if u == user and start <= t <= end + pause})) for user, start, end, a, p in visits)


def test_click_sessions(spark):
    """Visits around 1970 and of any length, with clicks and payments exactly one pause apart."""
    rnd = random.Random(3)

    def rows(n, *values):
        return [(i, u := rnd.randint(1, 8), dt.datetime(1970, 1, 1) + dt.timedelta(minutes=5 * rnd.randint(-60 * u, 60 * u)),
                 *[rnd.choice(v) for v in values]) for i in range(n)]

    clicks, paid = rows(500, ["view", "click", "cart", "add_to_cart", None], range(6)), rows(300, range(200))
    got = journeys.click_sessions(spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(paid, PAID)).collect()
    assert sorted(map(tuple, got)) == _sessions(clicks, paid)


def test_click_sessions_of_odd_rows(spark):
    """Rows without user, time, product or order, and rows that come twice."""
    clicks = [(1, None, _t(1), "view", 7), (2, 5, None, "view", 7), (3, 5, _t(1), "view", None), (4, 5, _t(1), "view", 8), (4, 5, _t(1), "view", 8)]
    paid = [(1, None, _t(1), 1), (2, 5, None, 2), (3, 5, _t(1), None), (4, 5, _t(1), 4), (4, 5, _t(1), 4), (5, 6, _t(1), 5)]
    got = {(r.user_id, r.session_start): tuple(r)[2:] for r in journeys.click_sessions(
        spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(paid, PAID)).collect()}
    assert got == {(None, _t(1)): (_t(1), 1, 1, 0, 0, 1, 0), (5, None): (None, 1, 1, 0, 0, 1, 0), (5, _t(1)): (_t(1), 3, 3, 0, 0, 1, 1)}
    assert not journeys.click_sessions(spark.createDataFrame([], CLICKS), spark.createDataFrame(paid, PAID)).collect()


def test_click_sessions_scan_one_row_per_slot(spark, monkeypatch):
    """However often a user clicks, visits are found on few rows."""
    scanned = []

    def scan(rows, *args, **how):
        scanned.append(rows.count())
        return running_aggregate(rows, *args, **how)

    monkeypatch.setattr(journeys, "running_aggregate", scan)
    clicks = spark.createDataFrame([(i, 5, _t(1) + dt.timedelta(seconds=i), "view", i) for i in range(3000)], CLICKS)
    assert [r.event_count for r in journeys.click_sessions(clicks, spark.createDataFrame([], PAID)).collect()] == [3000]
    assert scanned and max(scanned) == 2


def test_daily_retention(spark):
    seen = "user_id long, event_time timestamp"
    users = spark.createDataFrame([(1, _t(1, 12)), (2, _t(1)), (3, _t(2))], seen)
    clicks = spark.createDataFrame([(1, _t(1)), (1, _t(1, 5)), (1, _t(3)), (3, _t(1)), (9, _t(1))], seen)
    paid = spark.createDataFrame([(2, _t(3))], seen)
    got = sorted((r.register_date.day, r.day_number, r.cohort_users, r.active_users, r.retention_rate)
                 for r in journeys.daily_retention(users, clicks, paid).collect())
    assert got == [(1, 0, 2, 1, Decimal("0.5000")), (1, 2, 2, 2, Decimal("1.0000"))]


def test_department_months(spark):
    visits = [(1, 5, 3, "2026-01-02", Decimal("2.00")), (1, 5, 3, "2026-01-02", Decimal("2.00")), (2, 5, 3, "2026-01-09", None),
              (3, 6, None, "0000-00-00", Decimal("1.00")), (None, 6, 3, "2026-01-02", Decimal("9.00"))]
    v = spark.createDataFrame(visits, "id long, patient_id long, dept_id long, visit_date string, fee decimal(10,2)")
    rx = spark.createDataFrame([(1, 1, Decimal("4.00")), (1, 1, Decimal("4.00")), (2, 1, Decimal("4.00")), (3, 9, Decimal("1.00"))],
                               "id long, visit_id long, total_price decimal(10,2)")
    names = spark.createDataFrame([(3, "a"), (3, "b")], "dep_id long, dept_name string")
    got = {r.dept_id: tuple(r)[2:] for r in clinic.department_months(v, rx, names).collect()}
    assert got == {3: ("b", 2, 1, Decimal("2.00"), Decimal("8.00")), None: (None, 1, 1, Decimal("1.00"), None)}


def test_mean_fee_is_rounded_once(spark):
    # 20,001 visits for 100.00 in total: the mean 0.00499975 is below half a cent.
    rows = spark.range(20_001).selectExpr(
        "1L AS patient_id", "'A*' AS patient_name", "'x' AS patient_gender", "30 AS patient_age", "DATE'2026-01-01' AS visit_date",
        "CAST(IF(id = 0, 100, 0) AS DECIMAL(10,2)) AS fee")
    assert clinic.patient_visit_stats(rows).first().avg_fee_per_visit == Decimal("0.00")
