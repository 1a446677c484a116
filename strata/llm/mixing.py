"""Mixing sources to target weights, in words.

Each source gets a budget from its weight; a source that is too small for its
share is capped, and the excess goes to the others by weight.  A source whose
budget exceeds its size is taken whole as often as it fits, and the rest of the
budget is a subset-sum problem: which documents add up to it?

Documents of equal length are interchangeable there, so the problem is solved
on the number of documents of each exact length.  An even share of every length
covers most of the budget and keeps the mix representative; a bounded-knapsack
dynamic program over the counts still free fills what is left to the word, or as
near as the lengths allow.  The documents themselves are
drawn by a seeded hash, as many of each length as the solution says.

Only counts travel: one row per source and length.  The largest group that one
task handles is the list of distinct lengths of one source.  The draw ranks
documents within slices of the hash, so that even a length shared by a third of
all documents is spread over many tasks.

Defined cases: a null text and a blank text have size 0, are never needed for a
budget and are taken as often as their source is taken whole; sources are
ordered by code point with null last; rows that repeat a document id are drawn
one by one, ties in the hash falling to the smaller id; an empty table gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import sent_if_small, stored
from strata.llm.words import count_words

# Largest remainder handed to the dynamic program, in words.
EXACT = 20_000
SLICES = 256


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], total: float,
                   most: float = 2.0) -> dict[str | None, float]:
    """Budget of each source: ``total`` words by weight, none above ``most``
    times its size.  ``weights`` repeat along the sources in order."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target = {s: 0.0 for s in order}
    open_, left = list(order), total
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * share >= most * sizes[s]]
        for s in full or open_:
            target[s] = most * sizes[s] if full else weight[s] * share
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ = [s for s in open_ if s not in set(full)]
    return target


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact: int = EXACT) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, so that
    their words come as near to ``budget`` as possible without exceeding it.

    Budgets up to ``exact`` are met as nearly as any choice can.  The more of it
    an even share covers, the more representative the choice, so less is left to
    it only while the rest can't be filled to the word."""
    if budget <= 0 or not (lengths * counts).sum():
        return np.zeros(len(lengths), np.int64)
    best = None
    for share in (1 - 1e-9, 0.9, 0.5, 0.0):
        take = _fill(lengths, counts, budget, exact, share)
        if best is None or (lengths * take).sum() > (lengths * best).sum():
            best = take
        if (lengths * best).sum() == budget:
            break
    return best


def _fill(lengths: np.ndarray, counts: np.ndarray, budget: int, exact: int, share: float) -> np.ndarray:
    size = int((lengths * counts).sum())
    if budget >= size:
        return counts.astype(np.int64)
    take = np.floor(counts * (budget / size) * share).astype(np.int64)
    left = budget - int((lengths * take).sum())
    # Long documents first, until the rest is small enough to be solved exactly.
    for i in np.argsort(-lengths):
        if left <= exact:
            break
        if lengths[i]:
            more = min(int(counts[i] - take[i]), (left - exact // 2) // int(lengths[i]))
            if more > 0:
                take[i] += more
                left -= more * int(lengths[i])
    free = [(int(n), i, int(counts[i] - take[i])) for i, n in enumerate(lengths) if 0 < n <= left and counts[i] > take[i]]
    # reached[s]: the length added last on the way to sum s; used: how many of it.
    reached = np.full(left + 1, -1, np.int64)
    reached[0] = len(lengths)
    for n, i, most in sorted(free, reverse=True):
        used = np.zeros(left + 1, np.int64)
        for start in range(0, left + 1 - n, n):
            stop = min(start + n, left + 1 - n)
            now, after = slice(start, stop), slice(start + n, stop + n)
            new = (reached[now] >= 0) & (reached[after] < 0) & (used[now] < most)
            reached[after][new] = i
            used[after][new] = used[now][new] + 1
        if reached[left] >= 0:
            break
    rest = int(np.flatnonzero(reached >= 0).max())
    while rest:
        i = int(reached[rest])
        take[i] += 1
        rest -= int(lengths[i])
    return take


def plan_mix(sized: DataFrame, weights: Sequence[float], ratio: float, most: float) -> DataFrame:
    """Per source and size: the source's size and target, how often all its
    documents are taken (``whole``), and how many once more (``extra``)."""
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    # One row per source reaches the driver.
    sizes = {r["source"]: int(r["words"]) for r in
             lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    targets = source_targets(sizes, weights, ratio * sum(sizes.values()), most)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        source = rows["source"].iloc[0]
        source = None if pd.isna(source) else source
        words, target = sizes[source], targets[source]
        whole = int(target // words) if words else 0
        extra = fit_budget(rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64),
                           round(target) - whole * words)
        return rows.assign(source_size=words, target=target, whole=whole, extra=extra)

    return lengths.groupBy("source").applyInPandas(
        solve, "source string, size long, n long, source_size long, target double, whole long, extra long")


def draw(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to each document."""
    chance = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sliced = sized.withColumn("chance", chance).withColumn("slice", F.pmod("chance", F.lit(SLICES)))
    group = ["source", "size"]
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*group, "slice").agg(F.count("*").alias("here")) \
        .withColumn("before", F.coalesce(F.sum("here").over(earlier), F.lit(0)))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group]
    quota = slices.alias("a").join(plan.alias("b"), same).select(
        "a.source", "a.size", "a.slice", "source_size", "target", "whole",
        (F.col("extra") - F.col("before")).alias("quota"))
    within = Window.partitionBy(*group, "slice").orderBy("chance", "doc_id")
    ranked = sliced.withColumn("rank", F.row_number().over(within))
    same.append(F.col("a.slice") == F.col("b.slice"))
    return ranked.alias("a").join(quota.alias("b"), same).select(
        "a.*", "source_size", "target",
        (F.col("whole") + F.when(F.col("rank") <= F.col("quota"), 1).otherwise(0)).alias("copies")) \
        .drop("chance", "slice", "rank")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), ratio: float = 1.5, most: float = 2.0,
        seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` of its source and ``copies``, how often the mix
    takes it.

    ``ratio`` times all words are shared among the sources; ``most`` bounds how
    often a source, and so a document, may be repeated (rounded up).
    """
    sized = stored(docs.select(docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"),
                               count_words(docs[text_col]).alias("size")))
    return draw(sized, plan_mix(sized, weights, ratio, most), seed)


def apply_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes their ids, with the
    columns of ``docs``."""
    held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    copies = stored(mixed.where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")))
    return held.join(sent_if_small(copies), F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))) \
        .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
