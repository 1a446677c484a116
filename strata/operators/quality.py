"""Validation of decoded feed rows.

Each feed has an ordered list of reject rules; a row gets the reason of the
first rule it breaks, or a null ``reject_reason`` when it is valid.  A single
pass tags every row, and the clean and reject outputs are two filters of it,
so clean + rejects always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_blank_code

MALFORMED = "malformed"


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = F.when(~F.col("parse_ok"), F.lit(MALFORMED))
    for reason, broken in rules:
        expr = expr.when(broken, F.lit(reason))
    return expr


def order_status_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("null_order_id", c("order_id").isNull()),
        ("null_status", is_blank_code("status")),
        ("null_event_time", c("event_time").isNull()),
        ("bad_amount", c("amount").isNull() | (c("amount") < 0)),
    ]


def order_paid_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("null_order_id", c("order_id").isNull()),
        ("null_user_id", c("user_id").isNull()),
        ("bad_amount", c("amount").isNull() | (c("amount") < 0)),
        ("bad_category", c("category_id").isNull() | (c("category_id") < 0)),
        ("null_event_time", c("event_time").isNull()),
    ]


def user_click_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("null_user_id", c("user_id").isNull()),
        ("null_product_id", c("product_id").isNull()),
        ("negative_product_id", c("product_id") < 0),
        ("null_event_time", c("event_time").isNull()),
    ]


def user_register_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("null_user_id", c("user_id").isNull()),
        # Names are measured as sent: code points, blanks counted.
        ("bad_name", c("user_name").isNull() | (F.length("user_name") < 2)),
        ("bad_age", c("age").isNull() | (c("age") < 0)),
        ("null_event_time", c("event_time").isNull()),
    ]


RULES = {
    "order_status_log": order_status_rules,
    "order_paid_log": order_paid_rules,
    "user_click_log": user_click_rules,
    "user_register_log": user_register_rules,
    "user_behavior": lambda: [],  # only malformed messages are rejected
}


def tag_rejects(decoded: DataFrame, feed: str) -> DataFrame:
    """Add ``reject_reason``: the first broken rule of the feed, else null."""
    return decoded.withColumn("reject_reason", _first_reason(RULES[feed]()))


def valid_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reject_reason").isNotNull())


def reject_counts(tagged: DataFrame) -> DataFrame:
    """Rejected messages per reason (reasons that occur at least once)."""
    return (rejected_rows(tagged).groupBy("reject_reason")
            .agg(F.count(F.lit(1)).alias("rejected_rows")))
