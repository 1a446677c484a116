"""Cleaning jobs of the detail layer: validate, normalise and deduplicate each
decoded feed, and build the user dimension.

Every function takes the decoded feed (see ``strata.sources.feeds``) and
returns a DataFrame; rejected rows are available from the same tagging pass
through ``tag_rejects``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import normalize_code
from strata.operators.dedup import keep_earlier, keep_first, keep_newer
from strata.operators.quality import rejected_rows, tag_rejects, valid_rows
from strata.operators.scan import running_aggregate

ORDER_STATUS_COLUMNS = ["msg_seq", "order_id", "status", "user_id", "product_id",
                        "category_id", "province", "channel", "is_new_user",
                        "amount", "event_time"]
ORDER_PAID_COLUMNS = ["msg_seq", "order_id", "user_id", "product_id", "category_id",
                      "amount", "province", "channel", "is_new_user", "event_time"]
USER_CLICK_COLUMNS = ["msg_seq", "user_id", "action", "product_id", "category_id",
                      "province", "channel", "event_time"]
USER_REGISTER_COLUMNS = ["user_id", "user_name", "age", "gender", "province",
                         "vip_level", "event_time", "msg_seq"]
USER_DIM_COLUMNS = ["msg_seq", "user_id", "user_name", "age", "gender", "province",
                    "vip_level", "event_time"]

# Keys of the click dedup: one click per user, product, action and millisecond.
CLICK_KEYS = ["user_id", "product_id", "action", "event_time"]


def valid_order_status(decoded: DataFrame) -> DataFrame:
    """Valid status rows with status and channel trimmed and upper-cased."""
    valid = valid_rows(tag_rejects(decoded, "order_status_log"))
    return (valid.withColumn("status", normalize_code("status"))
                 .withColumn("channel", normalize_code("channel")))


def clean_order_status(decoded: DataFrame, etl_time: Column | None = None) -> DataFrame:
    """Cleaned status detail rows.

    Validate, then normalise, then deduplicate per (order, status): a row
    passes when it is the first of its pair or strictly newer than every
    earlier row of the pair, so exact re-sends and older repeats drop while a
    newer repeat passes.  ``etl_time`` defaults to the processing time.
    """
    kept = keep_newer(valid_order_status(decoded), ["order_id", "status"])
    stamp = etl_time if etl_time is not None else F.current_timestamp()
    return kept.select(*ORDER_STATUS_COLUMNS, stamp.alias("etl_time"))


def clean_order_paid(decoded: DataFrame) -> DataFrame:
    """Cleaned payments: validate each row, then keep newer repeats per order."""
    valid = valid_rows(tag_rejects(decoded, "order_paid_log"))
    return keep_newer(valid, ["order_id"]).select(*ORDER_PAID_COLUMNS)


def clean_user_click(decoded: DataFrame, keys: list[str] = CLICK_KEYS) -> DataFrame:
    """Cleaned clicks: the first message per user, product, action and time.

    Actions compare exactly as sent.  ``keys=["event_time"]`` collapses all
    clicks of one millisecond, as the first version of the job did.
    """
    valid = valid_rows(tag_rejects(decoded, "user_click_log")).select(*USER_CLICK_COLUMNS)
    return keep_first(valid, keys, "msg_seq")


def clean_user_register(decoded: DataFrame) -> DataFrame:
    """Each user's first valid registration message (by arrival)."""
    valid = valid_rows(tag_rejects(decoded, "user_register_log")).select(*USER_REGISTER_COLUMNS)
    return keep_first(valid, ["user_id"], "msg_seq")


def user_dimension_changelog(decoded: DataFrame) -> DataFrame:
    """User dimension change log: per user in arrival order, a valid
    registration passes when it is the first or strictly earlier than all
    earlier ones, so the earliest registration wins."""
    valid = valid_rows(tag_rejects(decoded, "user_register_log")).select(*USER_DIM_COLUMNS)
    return keep_earlier(valid, ["user_id"])


def user_dimension_snapshot(decoded: DataFrame) -> DataFrame:
    """Current user dimension: per user, the valid registration with the
    smallest event time, then the smallest ``msg_seq``."""
    valid = valid_rows(tag_rejects(decoded, "user_register_log")).select(*USER_DIM_COLUMNS)
    return keep_first(valid, ["user_id"], ["event_time", "msg_seq"])


def feed_rejects(decoded: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """Rejected messages of a feed with their reason and the listed columns."""
    return rejected_rows(tag_rejects(decoded, feed)).select(*columns, "reject_reason")


def clicks_with_rejects(decoded: DataFrame) -> DataFrame:
    """One click stream: kept clicks (null reason) and rejected clicks with
    their reason.  Valid duplicates are left out.

    One pass over the decoded feed: a valid click's group is its dedup key,
    a rejected click's group is its own ``msg_seq``, and one ``keep_first``
    aggregate keeps the first message of every group.
    """
    tagged = tag_rejects(decoded, "user_click_log").select(*USER_CLICK_COLUMNS, "reject_reason")
    valid = F.col("reject_reason").isNull()
    group = F.when(valid, F.struct(*[F.col(k) for k in CLICK_KEYS],
                                   F.lit(None).cast("long").alias("_seq"))) \
        .otherwise(F.struct(*[F.lit(None).cast(tagged.schema[k].dataType).alias(k)
                              for k in CLICK_KEYS], F.col("msg_seq").alias("_seq")))
    kept = keep_first(tagged.withColumn("_group", group), ["_group"], "msg_seq")
    return kept.drop("_group")


FEED_OUTCOMES = ["malformed", "invalid", "duplicate", "accepted"]

# Deduplication rule of each cleaned feed: (keys, rule), where "newer" keeps
# the first and every strictly newer row of a key in arrival order and
# "first" keeps only the first message of a key.
FEED_DEDUP = {
    "order_status_log": (["order_id", "status"], "newer"),
    "order_paid_log": (["order_id"], "newer"),
    "user_click_log": (CLICK_KEYS, "first"),
    "user_register_log": (["user_id"], "first"),
}


def feed_outcome_counts(feed: str, decoded: DataFrame) -> DataFrame:
    """One row: the feed's messages that were malformed, invalid, duplicate
    (valid but not kept) or accepted, from a single pass over the decoded
    feed.

    For "first" feeds the accepted count is the number of distinct keys among
    valid rows; for "newer" feeds each valid row is flagged by the running
    comparison of the cleaning job.  Invalid rows compare with nothing: each is
    a key of its own, so many of them do not meet in one task.
    """
    keys, rule = FEED_DEDUP[feed]
    source = tag_rejects(decoded, feed)
    if feed == "order_status_log":
        source = source.withColumn("status", normalize_code("status"))
    reason = F.col("reject_reason")
    valid = reason.isNull()
    if rule == "newer":
        source = running_aggregate(source.withColumn("_own", F.when(~valid, F.col("msg_seq"))), "event_time", how="max",
                                   keys=[*keys, "_own"], inclusive=False, out_col="_prev")
        prev, t = F.col("_prev"), F.col("event_time")
        accepted = F.count_if(valid & (prev.isNull() | (t > prev)))
    else:
        accepted = F.count_distinct(F.when(valid, F.struct(*keys)))
    counts = source.agg(
        F.count_if(reason == "malformed").alias("malformed"),
        F.count_if(reason.isNotNull() & (reason != "malformed")).alias("invalid"),
        F.count_if(valid).alias("_valid"),
        accepted.alias("accepted"))
    return counts.select(F.lit(feed).alias("feed"), "malformed", "invalid",
                         (F.col("_valid") - F.col("accepted")).alias("duplicate"), "accepted")


def quality_report(counts: DataFrame) -> DataFrame:
    """Stack per-feed outcome counts into one row per feed and outcome."""
    stacked = counts.select(
        "feed",
        F.expr("stack(4, 'malformed', malformed, 'invalid', invalid, "
               "'duplicate', duplicate, 'accepted', accepted) as (outcome, messages)"))
    return stacked.select("feed", "outcome", F.col("messages").cast("long"))
