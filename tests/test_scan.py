"""The chunked running aggregate equals a plain window, also for a hot key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.scan import arrival_chunk, running_aggregate


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for seq in range(3000):
        # Key 1 holds about a third of all rows; values may be null or negative.
        key = 1 if rnd.random() < 0.34 else rnd.randint(2, 40)
        value = None if rnd.random() < 0.05 else rnd.randint(-50, 100)
        data.append((seq * 3 + 1, key, value))
    return spark.createDataFrame(data, "seq long, k long, v long")


@pytest.mark.parametrize("how", ["sum", "max", "min"])
@pytest.mark.parametrize("keys", [[], ["k"]])
@pytest.mark.parametrize("inclusive", [True, False])
def test_chunked_equals_plain_window(rows, how, keys, inclusive):
    got = running_aggregate(rows, "v", "seq", how=how, keys=keys, inclusive=inclusive,
                            out_col="r", chunk=arrival_chunk("seq", 700))
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    w = Window.partitionBy(*keys).orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    want = rows.withColumn("r", agg("v").over(w))
    a = sorted(tuple(r) for r in got.select("seq", "k", "v", "r").collect())
    b = sorted(tuple(r) for r in want.select("seq", "k", "v", "r").collect())
    assert a == b


def test_a_hot_key_is_spread_over_chunks(rows):
    sizes = rows.filter("k = 1").groupBy(arrival_chunk("seq", 700)).count().collect()
    assert len(sizes) > 10 and max(r["count"] for r in sizes) < 150


def test_rows_are_dealt_out_once(rows):
    """Besides the rows, only totals of chunks are shuffled: once by chunk and once by key."""
    plan = running_aggregate(rows, "v", "seq", keys=["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan


def test_only_some_rows_are_returned(rows):
    how = {"how": "max", "keys": ["k"], "out_col": "r", "chunk": arrival_chunk("seq", 700)}
    wanted = F.col("v") % 9 == 0
    got = running_aggregate(rows, "v", "seq", only=wanted, **how)
    assert got.columns == ["seq", "k", "v", "r"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, running_aggregate(rows, "v", "seq", **how).where(wanted).collect()))


def test_rows_without_key_or_value_and_repeated_rows(spark):
    odd = spark.createDataFrame([(1, None, None), (2, None, 5), (2, None, 5), (900, None, 4), (901, 1, None), (None, 1, 3)], "seq long, k long, v long")
    got = running_aggregate(odd, "v", "seq", keys=["k"], out_col="r", chunk=arrival_chunk("seq", 700))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (1, None, None, None), (2, None, 5, 5), (2, None, 5, 10), (900, None, 4, 14), (901, 1, None, 3), (None, 1, 3, 3)]))
