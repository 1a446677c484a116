"""Running totals and lateness in arrival order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.times import with_tumbling_window
from strata.operators.scan import running_aggregate
from strata.session import written_once

DEFAULT_LATENESS_SECONDS = 7 * 60


def cumulative_gmv(trade: DataFrame) -> DataFrame:
    """Each summary window with the total GMV of all windows up to it.

    The scan is chunked by calendar day of the window, so each task holds one
    day of windows.  It reads its input twice, so that is written once.
    """
    windows = written_once(trade.select("window_start", "window_end", "gmv"))
    scanned = running_aggregate(windows, "gmv", "window_start", out_col="cumulative_gmv",
                                chunk=F.unix_date(F.to_date("window_start")))
    return scanned.select("window_start", "window_end", "gmv", "cumulative_gmv")


def purchase_running_gmv(behavior: DataFrame) -> DataFrame:
    """Running total of purchase amounts in arrival order; a null amount adds
    0 and repeated messages count again."""
    purchases = behavior.filter(F.col("parse_ok") & (F.col("action") == "purchase")) \
        .select("msg_seq", "order_id", "user_id", "amount")
    scanned = running_aggregate(purchases, F.coalesce(F.col("amount"), F.lit(0)), out_col="running_gmv")
    return scanned.select("msg_seq", "order_id", "user_id", "amount", "running_gmv")


def with_bound(ledger: DataFrame, width: str = "10 seconds", lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
               seen: datetime | None = None) -> DataFrame:
    """Add each row's window and ``bound``: the largest event time among rows
    that arrived earlier, minus the lateness.  ``seen`` is the largest time before
    the first row."""
    staged = running_aggregate(with_tumbling_window(ledger, "event_time", width), "event_time", how="max",
                               inclusive=False, out_col="_before")
    before = F.greatest("_before", F.lit(seen).cast("timestamp"))
    return staged.withColumn("bound", before - F.make_dt_interval(secs=F.lit(lateness_seconds))).drop("_before")


def is_late() -> Column:
    """Whether a row's window had ended at or before its bound."""
    return F.coalesce(F.col("window_end") <= F.col("bound"), F.lit(False))


def late_rows(ledger: DataFrame, width: str = "10 seconds", lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Rows that a streaming window aggregate with this lateness would drop."""
    rows = with_bound(ledger.select("msg_seq", "order_id", "event_time"), width, lateness_seconds)
    return rows.where(is_late()).select("msg_seq", "order_id", "event_time", "window_end", "bound")
