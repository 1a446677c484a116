"""Deduplication rules of the cleaning jobs, in batch form.

Feeds have no order of their own other than ``msg_seq`` (arrival order), so
every rule that depends on arrival takes it as an explicit column.

* ``keep_first``: per key, the row with the smallest order value.  This is
  a plain aggregate (``min`` of a struct led by the order column), so Spark
  combines rows map-side before the shuffle and a hot key costs no more than
  a cold one.
* ``keep_newer`` / ``keep_earlier``: per key in arrival order, a row passes
  when it is the first or its event time is strictly later (earlier) than
  every earlier row of the key.  Because a row that fails is never later than
  the rows that passed before it, "every earlier passed row" equals "every
  earlier row", so the rule is a running maximum (minimum) over arrival order,
  computed by the skew-safe scan in ``strata.operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.scan import running_aggregate


def keep_first(df: DataFrame, keys: list[str], order: list[str] | str = "msg_seq") -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values.

    ``order`` should be unique within a key (``msg_seq`` is), so the result
    does not depend on how rows are spread over tasks.  Null keys form one
    group, as in SQL ``GROUP BY``.
    """
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
              .select(*df.columns))


def _keep_by_running(df: DataFrame, keys: list[str], time_col: str, how: str) -> DataFrame:
    scanned = running_aggregate(df, time_col, how=how, keys=keys, inclusive=False, out_col="_prev")
    prev, t = F.col("_prev"), F.col(time_col)
    passes = prev.isNull() | ((t > prev) if how == "max" else (t < prev))
    return scanned.filter(passes).drop("_prev")


def keep_newer(df: DataFrame, keys: list[str], time_col: str = "event_time") -> DataFrame:
    """Rows that are, by ``msg_seq``, the first of their key or strictly newer
    than all earlier ones."""
    return _keep_by_running(df, keys, time_col, "max")


def keep_earlier(df: DataFrame, keys: list[str], time_col: str = "event_time") -> DataFrame:
    """Rows that are, by ``msg_seq``, the first of their key or strictly older
    than all earlier ones."""
    return _keep_by_running(df, keys, time_col, "min")
