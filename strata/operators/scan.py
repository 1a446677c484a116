"""Running (prefix) aggregates that stay parallel under skew.

A running total "over all earlier rows" is a window with an unbounded
preceding frame.  Written naively, a global running total moves every row into
one task, and a per-key running total moves a hot key's rows into one task.

``running_aggregate`` cuts the order into chunks of fixed width, so no pass over
the data is needed to find them and their size does not depend on the input:

1. total per (key, chunk): a partial aggregate, so a hot key shrinks before
   the shuffle;
2. offset per (key, chunk): the running total of the earlier chunks of the
   same key.  Only keys found in several chunks have one, which are few when
   keys live shortly;
3. running total inside each (key, chunk), where the offset stands in front as
   one more row.  Rows are therefore dealt out once, and joined with nothing.

No task ever holds more than one chunk of one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Messages per chunk: arrival numbers are unique, so this is also a bound.
CHUNK_MESSAGES = 1_000_000

_AGGS = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
}


def arrival_chunk(order_col: str = "msg_seq", size: int = CHUNK_MESSAGES) -> Column:
    """The chunk of an arrival number."""
    return F.floor(F.col(order_col) / size)


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{c}" for c in cols])


def running_aggregate(df: DataFrame, value: Column | str, order: str | list[str] = "msg_seq",
                      how: str = "sum", keys: list[str] | tuple = (),
                      inclusive: bool = True, out_col: str = "running",
                      chunk: Column | None = None, only: Column | None = None) -> DataFrame:
    """Add ``out_col``: the ``how`` aggregate of ``value`` over rows of the same
    ``keys`` in ``order`` up to this row (``inclusive``) or before it.  ``order``
    must be unique within a key.  Nulls in ``value`` are skipped; with no value
    to aggregate the result is null.

    ``chunk`` is a column that never decreases along ``order``, such as the hour
    of a time; by default it is the range of the arrival number.  With ``only``,
    the rows for which it is not true count, but are not returned.
    """
    agg = _AGGS[how]
    keys, order = list(keys), [order] if isinstance(order, str) else order
    value = F.col(value) if isinstance(value, str) else value
    asked = F.lit(True) if only is None else F.coalesce(only, F.lit(False))
    staged = df.withColumn("_scan_v", value).withColumn("_chunk", arrival_chunk(order[0]) if chunk is None else chunk) \
        .withColumn("_asked", asked)
    parts = keys + ["_chunk"]

    totals = staged.groupBy(*parts).agg(agg("_scan_v").alias("_ctot"), F.bool_or("_asked").alias("_any"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_any", agg("_ctot").over(earlier).alias("_scan_v")) \
        .where(F.col("_any") & F.col("_scan_v").isNotNull()).drop("_any")

    # An offset has no "_asked", which puts it first and takes it out again.
    within = Window.partitionBy(*parts).orderBy(F.col("_asked").isNotNull(), *order)
    running = agg("_scan_v").over(within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    return staged.unionByName(offsets, allowMissingColumns=True).withColumn(out_col, running) \
        .where("_asked").drop("_scan_v", "_chunk", "_asked")
