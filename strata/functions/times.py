"""Time column expressions: epoch conversion, tumbling windows, calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def from_epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp.  Null stays null; a value outside
    the years 1 to 9999 is no usable time and gives null too."""
    ms = _c(col)
    return F.timestamp_millis(F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms))


def epoch_millis(col: Column | str) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(_c(col))


def with_tumbling_window(df: DataFrame, time_col: str, width: str,
                         prefix: str = "window") -> DataFrame:
    """Add epoch-aligned, end-exclusive ``window_start``/``window_end`` columns.

    Uses ``F.window`` so that the same code serves batch and streaming plans.
    """
    w = F.window(time_col, width)
    return (df.withColumn("_w", w)
              .withColumn(f"{prefix}_start", F.col("_w.start"))
              .withColumn(f"{prefix}_end", F.col("_w.end"))
              .drop("_w"))


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a date, null when it does not match the format."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("date")


def parse_timestamp(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a UTC timestamp, null when it does not match the format."""
    return F.try_to_timestamp(_c(col), F.lit(fmt))


def leading_hour(col: Column | str) -> Column:
    """The first two characters as an integer, null when they are not one."""
    return F.substring(_c(col), 1, 2).try_cast("int")


def iso_weekday_text(date_col: Column | str) -> Column:
    """'1' for Monday to '7' for Sunday; null without a date."""
    return (F.weekday(_c(date_col)) + 1).cast("string")


def completed_years(birth: Column | str, as_of: Column | str) -> Column:
    """Whole years from ``birth`` to ``as_of``.

    A birthday on 29 February is reached on 28 February of a common year.
    Null when either date is null.
    """
    b, a = _c(birth), _c(as_of)
    leap = ((F.year(a) % 4 == 0) & (F.year(a) % 100 != 0)) | (F.year(a) % 400 == 0)
    bday = F.when((F.month(b) == 2) & (F.dayofmonth(b) == 29) & ~leap, F.lit(28)) \
            .otherwise(F.dayofmonth(b))
    before = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < bday))
    return (F.year(a) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")
