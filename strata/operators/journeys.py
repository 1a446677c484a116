"""What orders, payments and users went through, across the cleaned feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.ratios import ratio
from strata.operators.products import CART_ACTIONS
from strata.operators.scan import null_safe_join, running_aggregate
from strata.session import written_once

LIFECYCLE = ["CREATED", "PAID", "SHIPPED", "REFUNDED"]


def order_lifecycle(statuses: DataFrame) -> DataFrame:
    """One row per order: when it reached each stage, how far it came and
    whether it went through the stages in order.  The first arrival of a
    status counts; a single aggregate per order, combined before its shuffle."""
    def first(value: Column, stage: str | None = None) -> Column:
        return F.min_by(value, F.when(F.col("status") == stage, F.col("msg_seq")) if stage else F.col("msg_seq"))

    facts = F.struct("event_time", "amount")
    rows = statuses.filter(F.col("status").isin(LIFECYCLE)).groupBy("order_id").agg(
        first(F.struct("user_id", "product_id")).alias("who"), *[first(facts, s).alias(s) for s in LIFECYCLE])
    furthest = F.coalesce(*[F.when(F.col(s).isNotNull(), F.lit(s)) for s in reversed(LIFECYCLE)])
    kept = F.lit(True)
    for before, stage in zip(LIFECYCLE, LIFECYCLE[1:]):
        in_order = F.coalesce(F.col(before)["event_time"] <= F.col(stage)["event_time"], F.lit(False))
        kept = kept & (F.col(stage).isNull() | in_order)
    return rows.select(
        "order_id", "who.user_id", "who.product_id",
        *[F.col(s)["event_time"].alias(f"{s.lower()}_time") for s in LIFECYCLE],
        F.col("PAID")["amount"].alias("paid_amount"), F.col("REFUNDED")["amount"].alias("refunded_amount"),
        furthest.alias("current_status"), kept.alias("follows_lifecycle"))


def payment_reconciliation(statuses: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's payment as the status feed and the payment feed tell it.
    Both sides are stacked and reduced in one aggregate, so there is one
    shuffle and no join."""
    cols = ["order_id", "msg_seq", "amount", "event_time"]
    both = statuses.filter(F.col("status") == "PAID").select(*cols, F.lit(True).alias("status_side")) \
        .unionByName(payments.select(*cols, F.lit(False).alias("status_side")))
    fact, side = F.struct("amount", "event_time"), F.col("status_side")
    rows = both.groupBy("order_id").agg(F.min_by(fact, F.when(side, F.col("msg_seq"))).alias("s"),
                                        F.min_by(fact, F.when(~side, F.col("msg_seq"))).alias("p"))
    outcome = F.when(F.col("p").isNull(), "missing_payment").when(F.col("s").isNull(), "missing_status") \
        .when(~F.col("s.amount").eqNullSafe(F.col("p.amount")), "amount_differs").otherwise("match")
    return rows.select("order_id", F.col("s.amount").alias("status_amount"), F.col("s.event_time").alias("status_time"),
                       F.col("p.amount").alias("payment_amount"), F.col("p.event_time").alias("payment_time"),
                       outcome.alias("outcome"))


def last_click_before_payment(payments: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each payment with the user's last click at or before it.

    Clicks order by time and arrival, so the last one is a running maximum over
    the clicks and payments of a user.  It is handed on from hour to hour: a user
    with a third of all clicks is spread over as many tasks as hours, and no pairs
    are formed."""
    click = F.struct(F.col("event_time").alias("click_time"), F.col("msg_seq").alias("click_seq"),
                     F.col("product_id").alias("click_product_id"), F.col("channel").alias("click_channel"))
    seen = clicks.filter(F.col("user_id").isNotNull()) \
        .select("user_id", "event_time", "msg_seq", F.lit(0).alias("kind"), click.alias("click"))
    paid = payments.select("user_id", "event_time", "msg_seq", F.lit(1).alias("kind"), "order_id", "amount")
    rows = running_aggregate(paid.unionByName(seen, allowMissingColumns=True), "click", ["event_time", "kind", "msg_seq"],
                             how="max", keys=["user_id"], out_col="last", chunk=F.date_trunc("hour", "event_time"),
                             only=F.col("kind") == 1)
    return rows.select(
        "msg_seq", "order_id", "user_id", "amount", F.col("event_time").alias("order_time"), "last.click_seq", "last.click_time",
        "last.click_product_id", "last.click_channel")


def daily_retention(users: DataFrame, clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """How many users of each day of registration came back on each later day.
    Activity shrinks to one row per user and day before it meets the users."""
    def day(c: str) -> Column:
        return F.to_date(F.col(c))

    active = clicks.select("user_id", day("event_time").alias("day")) \
        .unionByName(payments.select("user_id", day("event_time").alias("day"))).distinct()
    cohort = users.select("user_id", day("event_time").alias("register_date"))
    sizes = cohort.groupBy("register_date").agg(F.count("*").alias("cohort_users"))
    counts = cohort.join(active, "user_id").filter("day >= register_date") \
        .groupBy("register_date", F.datediff("day", "register_date").alias("day_number")).agg(F.count("*").alias("active_users"))
    return counts.join(sizes, "register_date").select(
        "register_date", "day_number", "cohort_users", "active_users",
        ratio("active_users", "cohort_users", 4).alias("retention_rate"))


SESSION_GAP_SECONDS = 30 * 60


def click_sessions(clicks: DataFrame, payments: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits to the shop: a user's clicks without a longer pause between them,
    and the orders paid from their start to ``gap_seconds`` after their end.

    Time is cut into slots as long as the pause, so a user's clicks of one slot
    always belong together.  Visits are found on one row per user and slot, however
    busy the user is; clicks and payments then look up the visit of their slot."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    width = max(int(gap_seconds * 1_000_000), 1)
    # "div" rounds towards zero, so what exceeds the slot's start goes first.
    slot = F.expr(f"(unix_micros(event_time) - pmod(unix_micros(event_time), {width})) div {width}").alias("slot")

    def earlier(slots: DataFrame, value: Column | str, out_col: str) -> DataFrame:
        return running_aggregate(slots, value, "slot", how="max", keys=["user_id"], inclusive=False, out_col=out_col)

    seen = clicks.select("user_id", slot, "event_time", F.lit(True).alias("clicked"), "action", "product_id")
    paid = payments.where("user_id IS NOT NULL").select("user_id", slot, "event_time", F.lit(False).alias("clicked"), "order_id")
    rows = written_once(seen.unionByName(paid, allowMissingColumns=True))
    click_time = F.when(F.col("clicked"), F.col("event_time"))
    slots = written_once(rows.groupBy("user_id", "slot").agg(F.min(click_time).alias("first"), F.max(click_time).alias("last")))

    # The visit before a slot is open until a pause after its last click; most have ended before the slot begins.
    until = F.col("before") + gap
    slots = written_once(earlier(slots, "last", "before").select(
        "user_id", "slot", "first", F.when(until >= F.timestamp_micros(F.col("slot") * width), until).alias("open_until")))
    t, first, until = F.col("event_time"), F.col("first"), F.col("open_until")
    begins = F.when(until.isNull() | (first > until), first)
    slots = earlier(slots, begins, "open_since").withColumn("open_since", F.when(until.isNotNull(), F.col("open_since")))

    # A payment may come before the first click of its slot, or belong to no visit.
    session = F.when(F.least(first, t) <= until, F.col("open_since")).when(first <= t, first)
    placed = null_safe_join(rows, slots, ["user_id", "slot"]).withColumn("session_start", session) \
        .where(F.col("clicked") | F.col("session_start").isNotNull())
    a = F.col("action")
    # One row per product and order of a visit first, so that both are counted once.
    parts = placed.groupBy("user_id", "session_start", "product_id", "order_id").agg(
        F.max(click_time).alias("session_end"), F.count_if("clicked").alias("event_count"), F.count_if(a == "view").alias("count_view"),
        F.count_if(a == "click").alias("count_click"), F.count_if(a.isin(CART_ACTIONS)).alias("count_cart"))
    return parts.groupBy("user_id", "session_start").agg(
        F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in ("event_count", "count_view", "count_click", "count_cart")],
        F.count("product_id").alias("product_count"), F.count("order_id").alias("order_count"))


def user_summary(users: DataFrame, clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per user of any source: registration, clicks, orders, revenue and
    the product paid for most often (the larger id on a tie)."""
    delta = F.col("amount_delta")
    payments = ledger.where(delta > 0)
    seen = clicks.groupBy("user_id").agg(F.count("*").alias("click_count"), F.max("event_time").alias("last_click_time"))
    orders = ledger.groupBy("user_id").agg(
        F.count_if(delta > 0).alias("paid_orders"), F.count_if(delta < 0).alias("refunded_orders"), F.sum(delta).alias("gmv"),
        F.min(F.when(delta > 0, F.col("event_time"))).alias("first_paid_time"),
        F.max(F.when(delta > 0, F.col("event_time"))).alias("last_paid_time"))
    favourite = payments.where("product_id IS NOT NULL").groupBy("user_id", "product_id").agg(F.count("*").alias("n")) \
        .groupBy("user_id").agg(F.max(F.struct("n", "product_id"))["product_id"].alias("favourite_product_id"))
    rows = users.select("user_id", "province", "vip_level", F.col("event_time").alias("register_time"))
    for part in (seen, orders, favourite):
        rows = rows.join(part, "user_id", "full")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("paid_orders", "refunded_orders", "gmv")]
    return rows.where("user_id IS NOT NULL").select(
        "user_id", "province", "vip_level", "register_time", F.coalesce("click_count", F.lit(0)).alias("click_count"), "last_click_time",
        *counts, "first_paid_time", "last_paid_time", "favourite_product_id")
