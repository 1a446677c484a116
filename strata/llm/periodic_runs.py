"""Runs of repeated words, and texts without the repeats.

A run is a stretch of words with a smallest period q (words q apart are equal)
of at least ``max(SHORTEST, 2 * q)`` words that neither neighbour extends, as in
looping model output or a boilerplate line copied many times.  All runs of a
text are found, whatever their period:

1. Every word of a run lies in a repeated sequence of ``GRAM`` words.  Only
   stretches of such words go on, which ordinary prose has few of.
2. The root of a run holds a word sequence that is the longest Lyndon word at
   its place, under the order of the suffixes or its reverse.  So every place
   gives two candidate periods: the way to the next smaller and to the next
   larger suffix.
3. Common prefixes of suffixes, in the suffix trees of the stretch and of its
   reversal, extend each candidate to both sides in constant time.

Time is linear in the length of the text but for sorting.  A suffix tree takes
about 300 bytes per word of its stretch, in the one task that has the text.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return, compared as they are.  Defined cases: null, empty
and short texts have no runs; repeated rows are treated alike; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.suffix_tree import CommonPrefixes

SHORTEST = 12
GRAM = SHORTEST // 2

_NONE = np.zeros((0, 3), np.int64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TYPE = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def repeated_stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each stretch whose words all lie in sequences of
    ``GRAM`` words that occur twice or more in it."""
    grams = np.zeros(max(len(ids) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        grams = (grams ^ ids[i:i + len(grams)].astype(np.uint64)) * _FACTOR
        grams ^= grams >> np.uint64(29)
    place, covered, before = np.arange(len(grams)), 0, -1
    begin = end = np.zeros(0, np.int64)
    while len(place) and covered != before:
        before = covered
        _, group, times = np.unique(grams[place], return_inverse=True, return_counts=True)
        place = place[times[group] > 1]
        if not len(place):
            return []
        apart = np.flatnonzero(np.diff(place) > GRAM)
        begin, end = place[np.append(0, apart + 1)], place[np.append(apart, len(place) - 1)] + GRAM
        covered = int((end - begin).sum())
        # The next round compares sequences only within their stretch.
        stretch = np.searchsorted(begin, place, side="right").astype(np.uint64)
        grams[place] = (grams[place] ^ stretch) * _FACTOR
    return [(a, b) for a, b in zip(begin.tolist(), end.tolist()) if b - a >= SHORTEST]


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, else 0."""
    found, open_places = [0] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def runs_of(ids: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs, by start and period.  ``ids``
    numbers equal words alike."""
    found = [_NONE]
    for begin, end in repeated_stretches(ids):
        n = end - begin
        symbols = (np.unique(ids[begin:end], return_inverse=True)[1] + 1).tolist()
        ahead = CommonPrefixes(symbols)
        rank = ahead.rank.tolist()
        at = np.tile(np.arange(n), 2)
        then = np.array(_next_smaller(rank)[:n] + _next_smaller([-r for r in rank])[:n])
        at, then = at[then > 0], then[then > 0]
        right = ahead.common(at, then)
        del ahead
        left = CommonPrefixes(symbols[::-1]).common(n - at, n - then)
        start, length, period = at - left, then - at + left + right, then - at
        whole = length >= np.maximum(SHORTEST, 2 * period)
        found.append(np.unique(np.stack([start + begin, length, period], 1)[whole], axis=0))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without the words that follow the first period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def periodic_runs(text: Column) -> Column:
    """A struct per text: ``runs`` (start, length and period in words) and
    ``collapsed``, the text with each run cut to its first period and words
    joined by one space."""
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, rows, collapsed = [0], [_NONE], []
            for text in texts.cast(pa.large_binary()):
                words = (text.as_py() or b"").split()  # of bytes: splits at the six blanks alone
                number: dict[bytes, int] = {}
                runs = runs_of(np.array([number.setdefault(w, len(number)) for w in words], np.int64))
                rows.append(runs)
                sizes.append(sizes[-1] + len(runs))
                collapsed.append(without_repeats(words, runs) if len(runs) else b" ".join(words))
            columns = [pa.array(c) for c in np.concatenate(rows).T]
            items = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), items), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["runs", "collapsed"])

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, _TYPE)(text)


def longest(runs: Column) -> Column:
    """The run with the most words; of equal ones the first, then that with the
    smallest period.  Null without runs."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                            (-r["period"]).alias("period"))))
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"),
                                             (-best["period"]).alias("period")))


def as_lines(runs: Column) -> Column:
    """One line ``start,length,period`` per run."""
    return F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
