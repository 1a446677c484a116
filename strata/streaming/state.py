"""Stateful processors for Structured Streaming.

Arrival-order rules ("pass the first row of a key and every strictly newer one")
need state per key across micro-batches.  Each processor keeps a few numbers per
key in the state store and sorts its rows of a micro-batch by arrival, so the
result does not depend on how the input was split.

A call to the state store, or handing a group of rows to Python, costs far more
than a row.  Keys are therefore spread over ``GROUPS`` groups by their hash.  The
rows of a group come as one data frame, and its state is read and written as one
value, so a micro-batch needs a few calls per group, however many keys it has.

With ``clock``, a watermarked time column, a key's state is dropped once the
watermark passes its last row.  The clock is part of the data, so a replay drops
the same state at the same place.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Ship the processor classes to Python workers by value: workers then need
# only pyspark, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ARRIVAL = ["msg_seq", "msg_partition"]
NEVER = 2 ** 62
# Part of every checkpoint: a stream cannot go on with another number.
GROUPS = 1024
# What a group stores for each key: its digest and two times.
ENTRY = "<16sqq"


def key_digest(keys: list[str]) -> Column:
    """The values of ``keys`` as 16 bytes; nulls are equal to each other."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(k).cast("string").alias(k) for k in keys])))).alias("digest")


def key_group() -> Column:
    """The group of a ``key_digest``."""
    return F.pmod(F.xxhash64("digest"), F.lit(GROUPS)).alias("key_group")


def _pack(entries: Iterable[tuple]) -> bytes:
    return b"".join(struct.pack(ENTRY, *entry) for entry in entries)


def _unpack(stored: tuple | None) -> Iterator[tuple]:
    return struct.iter_unpack(ENTRY, stored[0]) if stored else iter(())


def _by_arrival(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    batch = pd.concat(list(frames), ignore_index=True)
    return batch.take(np.lexsort([batch[c] for c in reversed(ARRIVAL)]))


class PassByRule(StatefulProcessor):
    """Passes a key's first row and, by ``rule``, later ones: those ``newer``
    than all before, none (``first``), or those ``period`` after the last that
    passed (``again``).  A row that is not ``compared`` always passes, without
    state."""

    def __init__(self, rule: str, period: int, columns: list[str]):
        """``columns`` are handed on: the rows, behind the clock if there is one."""
        self.rule, self.period, self.columns, self.expires = rule, period, columns, len(columns) > 1

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "keys binary, until long")

    def passes(self, at: int, last: int | None) -> bool:
        if last is None:
            return True
        return at > last if self.rule == "newer" else self.rule == "again" and at - last >= self.period

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        stored = self.seen.get()
        known = _pack((k, at, NEVER) for k, at in zip(initialState["digest"], initialState["at_micros"].tolist()))
        self.seen.update(((stored[0] if stored else b"") + known, NEVER))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored, now = self.seen.get(), timerValues.getCurrentWatermarkInMs() if self.expires else -1
        seen = {k: (last, until) for k, last, until in _unpack(stored) if not self.expires or until > now}
        batch = _by_arrival(rows)
        passed, changed = [], False
        for digest, at, until, compared in zip(*(batch[c].tolist() for c in ("digest", "at_micros", "until_millis", "compared"))):
            passes = not compared or self.passes(at, seen.get(digest, (None,))[0])
            passed.append(passes)
            if compared and passes:
                seen[digest], changed = (at, until), True
        if changed:
            last = max(until for _, until in seen.values())
            self.seen.update((_pack((k, *times) for k, times in seen.items()), last))
            if self.expires and (stored is None or stored[1] != last):
                if stored is not None:
                    self.handle.deleteTimer(stored[1])
                self.handle.registerTimer(last)
        yield batch.loc[passed, self.columns]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.seen.clear()
        return iter(())

    def close(self) -> None:
        pass


def pass_by_rule(df: DataFrame, keys: list[str], rule: str, at: Column, period_seconds: int = 0,
                 clock: str | None = None, known: DataFrame | None = None) -> DataFrame:
    """The rows of a stream that pass ``PassByRule``, compared by the time
    ``at``.  Rows with a ``reject_reason`` are not compared.  ``known`` holds keys
    that passed earlier, each once, with their last time (``at_micros`` in microseconds)."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    compared = F.col("reject_reason").isNull() if "reject_reason" in df.columns else F.lit(True)
    digest = F.when(compared, key_digest(keys)).otherwise(key_digest(ARRIVAL)).alias("digest")
    # Python handles rows at a price per column, so what is only handed through goes as one: a list of texts.
    packed = [f for f in df.schema if f.name != clock]
    clocks = [clock] if clock else []
    staged = df.select(digest, F.coalesce(F.unix_micros(at), F.lit(0)).alias("at_micros"),
                       (F.unix_millis(clock) if clock else F.lit(NEVER)).alias("until_millis"), compared.alias("compared"), *ARRIVAL,
                       *clocks, F.array(*[F.col(f.name).cast("string") for f in packed]).alias("packed")).select("*", key_group())
    if known is not None:
        known = known.select(key_digest(keys), "at_micros").select("*", key_group()).groupBy("key_group")
    passed = staged.groupBy("key_group").transformWithStateInPandas(
        PassByRule(rule, period_seconds * 1_000_000, [*clocks, "packed"]), staged.select(*clocks, "packed").schema, "Append",
        "EventTime" if clock else "None", known, clock or "")
    return passed.select(*clocks, *[F.get("packed", F.lit(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(packed)])


class Conversions(StatefulProcessor):
    """Pairs each payment of a user with the user's first registration by
    arrival, if it was made at or before the payment.

    A payment waits for the registration until the watermark passes its window;
    a registration is remembered for good."""

    def __init__(self, horizon: int):
        self.horizon = horizon

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.registered = handle.getValueState("registered", "keys binary")
        self.waiting = handle.getValueState("waiting", "keys binary, until long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = {k: at for k, at, _ in _unpack(self.registered.get())}
        stored = self.waiting.get()
        payments, before = list(_unpack(stored)), len(known)
        held = len(payments)
        batch = _by_arrival(rows)
        for digest, at, until, registers in zip(*(batch[c].tolist() for c in ("digest", "at_micros", "until_millis", "registers"))):
            if registers:
                known.setdefault(digest, at)
            else:
                payments.append((digest, at, until))
        if len(known) > before:
            self.registered.update((_pack((k, at, 0) for k, at in known.items()),))
        waiting = [p for p in payments if p[0] not in known]
        if len(waiting) != held or len(payments) > held:
            self._wait(waiting, stored)
        pairs = [(until, at - known[k] <= self.horizon) for k, at, until in payments if k in known and at >= known[k]]
        if pairs:
            windows, converted = zip(*pairs)
            yield pd.DataFrame({"window_start": pd.to_datetime(list(windows), unit="ms", utc=True), "is_converted": converted})

    def _wait(self, payments: list[tuple], stored: tuple | None) -> None:
        """Store the waiting payments, with a timer for the first that ends."""
        first = min((until for _, _, until in payments), default=None)
        if stored is not None and stored[1] != first:
            self.handle.deleteTimer(stored[1])
        if first is None:
            self.waiting.clear()
            return
        self.waiting.update((_pack(payments), first))
        if stored is None or stored[1] != first:
            self.handle.registerTimer(first)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        stored = self.waiting.get()
        self._wait([p for p in _unpack(stored) if p[2] > timerValues.getCurrentWatermarkInMs()], stored)
        return iter(())

    def close(self) -> None:
        pass
