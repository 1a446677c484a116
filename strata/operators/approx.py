"""Distinct-user counts per group with bounded memory.

Two ways are offered:

* ``"exact"`` (default): a two-level aggregate, first one row per (group,
  user), then a count per group.  Each level combines rows map-side and
  spills to disk when a task's hash map fills, so memory stays bounded
  whatever the number of users; the shuffle carries distinct (group, user)
  pairs, far fewer than the events.
* ``"sketch"``: ``approx_count_distinct`` (HyperLogLog++), a fixed-size
  register array per group.  Its error is about 1% on large groups, but on a
  group of a handful of users a single register collision is an error of
  20% or more, so it suits only reports whose groups are all large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01


def distinct_users(df: DataFrame, keys: list[Column | str], user: str, out: str,
                   method: str = "exact", rsd: float = DEFAULT_RSD) -> DataFrame:
    """Distinct non-null ``user`` values per group of ``keys``, as a double."""
    if method == "sketch":
        return df.groupBy(*keys).agg(
            F.approx_count_distinct(user, rsd).cast("double").alias(out))
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    pairs = df.groupBy(*key_cols, F.col(user).alias("_u")).agg(F.lit(1).alias("_one"))
    names = [c for c in pairs.columns if c not in ("_u", "_one")]
    return pairs.groupBy(*names).agg(F.count("_u").cast("double").alias(out))


def daily_active_clickers(clicks: DataFrame, method: str = "exact") -> DataFrame:
    """Distinct users per UTC day and channel (as sent, null is a group)."""
    return distinct_users(clicks, [F.to_date("event_time").alias("day"), "channel"],
                          "user_id", "approx_users", method)


def product_unique_viewers_daily(clicks: DataFrame, method: str = "exact") -> DataFrame:
    """Distinct viewing users per product and UTC day."""
    views = clicks.filter(F.col("action") == "view")
    return distinct_users(views, ["product_id", F.to_date("event_time").alias("day")],
                          "user_id", "approx_viewers", method)
