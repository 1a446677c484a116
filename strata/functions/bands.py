"""Banding of numbers into labelled ranges (stock level, age group)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(col: Column | str, cuts: list, labels: list[str]) -> Column:
    """Label a value by the first cut it is below; the last label otherwise.

    ``labels`` has one entry more than ``cuts``.  A null value falls through
    every test and gets the last label.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("labels must have one entry more than cuts")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for cut, label in zip(cuts, labels[:-1]):
        expr = F.when(c < cut, F.lit(label)) if expr is None else expr.when(c < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])


# Stock bands of the medicine table: under 10 about to run out, under 100
# low, otherwise sufficient.
STOCK_CUTS = [10, 100]
STOCK_LABELS = ["即将缺货", "库存紧张", "库存充足"]

# Age groups of the patient summary.  The date-partitioned summary labels the
# top band 60岁以上 instead of 60岁及以上.
AGE_CUTS = [18, 30, 45, 60]
AGE_LABELS = ["0-17岁", "18-29岁", "30-44岁", "45-59岁", "60岁及以上"]
AGE_LABELS_DATED = ["0-17岁", "18-29岁", "30-44岁", "45-59岁", "60岁以上"]


def stock_band(col: Column | str) -> Column:
    return band(col, STOCK_CUTS, STOCK_LABELS)


def age_group(col: Column | str, labels: list[str] = AGE_LABELS) -> Column:
    return band(col, AGE_CUTS, labels)
