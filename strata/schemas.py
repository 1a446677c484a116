"""Declared message schemas of the commerce feeds.

Feeds are never schema-inferred: every field is declared with its JSON type,
and a message whose field has another JSON type is malformed.  ``timestamp``
and ``eventTime`` are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Wire fields per feed, in message order.
ORDER_STATUS_FIELDS = [
    ("order_id", L), ("status", S), ("user_id", L), ("product_id", L),
    ("category_id", L), ("province", S), ("channel", S), ("is_new_user", I),
    ("amount", L), ("timestamp", L),
]
# Two producer versions coexist: the old one sends eventTime only, the newer
# one timestamp plus province, channel and is_new_user.
ORDER_PAID_FIELDS = [
    ("order_id", L), ("user_id", L), ("product_id", L), ("category_id", L),
    ("amount", L), ("eventTime", L), ("timestamp", L), ("province", S),
    ("channel", S), ("is_new_user", I),
]
USER_CLICK_FIELDS = [
    ("user_id", L), ("action", S), ("product_id", L), ("category_id", L),
    ("province", S), ("channel", S), ("timestamp", L),
]
USER_REGISTER_FIELDS = [
    ("user_id", L), ("user_name", S), ("age", I), ("gender", I),
    ("province", S), ("vip_level", I), ("timestamp", L),
]
USER_BEHAVIOR_FIELDS = [
    ("order_id", L), ("user_id", L), ("action", S), ("product_id", L),
    ("amount", L), ("category_id", L), ("province", S), ("channel", S),
    ("is_new_user", I), ("timestamp", L),
]

FEED_FIELDS = {
    "order_status_log": ORDER_STATUS_FIELDS,
    "order_paid_log": ORDER_PAID_FIELDS,
    "user_click_log": USER_CLICK_FIELDS,
    "user_register_log": USER_REGISTER_FIELDS,
    "user_behavior": USER_BEHAVIOR_FIELDS,
}

# Typed output columns of each decoded feed (after msg_seq, msg_time, parse_ok).
FEED_COLUMNS = {
    "order_status_log": ["order_id", "status", "user_id", "product_id",
                         "category_id", "province", "channel", "is_new_user",
                         "amount", "event_time"],
    "order_paid_log": ["order_id", "user_id", "product_id", "category_id",
                       "amount", "province", "channel", "is_new_user",
                       "event_time"],
    "user_click_log": ["user_id", "action", "product_id", "category_id",
                       "province", "channel", "event_time"],
    "user_register_log": ["user_id", "user_name", "age", "gender", "province",
                          "vip_level", "event_time"],
    "user_behavior": ["order_id", "user_id", "action", "product_id", "amount",
                      "category_id", "province", "channel", "is_new_user",
                      "event_time"],
}

# Raw broker record as stored or received.  ``msg_seq`` is the offset, which is
# unique within a partition of the topic only; feeds of one partition may leave
# ``msg_partition`` out.
RAW_FEED_SCHEMA = T.StructType([
    T.StructField("msg_seq", L, False),
    T.StructField("msg_key", S, True),
    T.StructField("msg_value", S, True),
    T.StructField("msg_time", T.TimestampType(), True),
    T.StructField("msg_partition", I, True),
])


def message_schema(feed: str) -> T.StructType:
    """The declared JSON schema of one feed's messages."""
    return _struct(FEED_FIELDS[feed])


# Product dimension as loaded into the lookup table.
PRODUCT_DIM_SCHEMA = T.StructType([
    T.StructField("product_id", L, True),
    T.StructField("product_name", S, True),
    T.StructField("category_id", L, True),
    T.StructField("category_name", S, True),
    T.StructField("price", T.DecimalType(10, 2), True),
])
