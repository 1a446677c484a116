"""Language identification by labelling every word of a text.

A linear-chain conditional random field gives each word a language.  Word
evidence comes from hashed features: three- and four-letter n-grams, of which
those that touch a word's border are its affixes, and the whole word, which is
the learned lexicon.  Learned transitions say how likely the language is to
switch from one word to the next, so a short or shared word follows its
neighbours, and a text that mixes languages keeps its parts apart.  The
forward-backward algorithm yields each word's probabilities; a document gets
the language with the largest mean over its words, and that mean as score.

Labels exist per document only.  Training therefore joins spans of labelled
documents in different languages into chains, whose words have known languages
and known switches.

Defined cases: a text that is null or has no letter is ``und`` with score 0,
as is every text when there was nothing to learn from; equal means go to the
first language in sorted order; words beyond the chain length start a new
chain, so texts of any length are read whole in bounded memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import split_words

UNDETERMINED = "und"
BITS = 17
CHAIN = 64
# Letters handled at once; bounds the memory of a task.
BLOCK = 400_000


@dataclass(frozen=True)
class Model:
    """``weights``: features by languages; ``switch``: from language to language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    switch: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Words:
    """The words of a block of text: their features, grouped by word, and the
    place of each word's first letter."""

    features: list[np.ndarray]  # one array per kind, each as long as ``word_of``
    word_of: np.ndarray
    lexicon: np.ndarray
    at: np.ndarray


def find_words(text: str) -> Words:
    """Letters of ``text`` grouped into words, with the hashed features of each."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[points]
    points = np.where(letter, points, 0).astype(np.uint64)
    place = np.flatnonzero(letter)
    first = ~letter[place - 1]
    word_of = np.cumsum(first) - 1
    at = place[first]
    k = [np.uint64(x) for x in (0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93, 0xA5A3564E27F88631, 0xC2B2AE3D27D4EB4F)]
    before, here, after = points[place - 1], points[place], points[place + 1]
    three = before * k[0] + here * k[1] + after * k[2]
    beyond = np.where(letter[place + 1], points[np.minimum(place + 2, len(points) - 1)], np.uint64(1))
    four = three + beyond * k[3] + np.uint64(7)
    if len(at):
        inside = (place - at[word_of] + 1).astype(np.uint64)
        spread = here * k[0] + inside * k[1]
        spread = (spread ^ (spread >> np.uint64(29))) * k[2]
        lexicon = _mix(np.add.reduceat(spread, np.flatnonzero(first)))
    else:
        lexicon = np.zeros(0, np.int64)
    return Words([_mix(three), _mix(four)], word_of, lexicon, at)


def _evidence(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language."""
    starts = np.flatnonzero(np.diff(words.word_of, prepend=-1))
    scores = weights[words.lexicon]
    for features in words.features:
        scores = scores + np.add.reduceat(weights[features], starts, axis=0)
    return scores


def _forward_backward(scores: np.ndarray, held: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities and expected switches.

    ``scores``: chains x places x languages; ``held``: which places hold words
    (a chain's words come first).
    """
    chains, length, k = scores.shape
    fit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(switch)
    ahead, back = np.empty_like(fit), np.ones_like(fit)
    now = fit[:, 0] / fit[:, 0].sum(axis=1, keepdims=True)
    ahead[:, 0] = now
    for t in range(1, length):
        now = (now @ step) * fit[:, t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[:, t] = now
    for t in range(length - 2, -1, -1):
        later = (fit[:, t + 1] * back[:, t + 1]) @ step.T
        later /= later.sum(axis=1, keepdims=True)
        back[:, t] = np.where(held[:, t + 1, None], later, 1.0)
    chance = ahead * back
    chance /= chance.sum(axis=2, keepdims=True)
    both = held[:, 1:]
    a, b = ahead[:, :-1][both], (fit * back)[:, 1:][both]
    total = ((a @ step) * b).sum(axis=1, keepdims=True)
    return chance, step * ((a / total).T @ b)


def _chains(word_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each word its chain and its place there; a chain stays in one document."""
    n = len(word_doc)
    new = np.diff(word_doc, prepend=-1) != 0
    within = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
    chain = np.cumsum(within % CHAIN == 0) - 1
    return chain, within % CHAIN, int(chain[-1]) + 1


def word_chances(scores: np.ndarray, word_doc: np.ndarray, switch: np.ndarray) -> np.ndarray:
    """Language probabilities of each word, from the words of whole documents."""
    chain, place, n = _chains(word_doc)
    grid = np.zeros((n, int(place.max()) + 1, scores.shape[1]), np.float32)
    held = np.zeros(grid.shape[:2], bool)
    grid[chain, place], held[chain, place] = scores, True
    return _forward_backward(grid, held, switch)[0][chain, place]


def predict(texts: list[str | None], model: Model) -> list[tuple[str, float]]:
    """Language and score of each text."""
    k = len(model.languages)
    totals, counts = np.zeros((len(texts), k)), np.zeros(len(texts))

    def read(parts: list[str], owners: list[int]) -> None:
        words = find_words(" ".join(parts))
        if not len(words.at):
            return
        ends = np.cumsum([len(p) + 1 for p in parts])
        doc = np.array(owners)[np.searchsorted(ends, words.at - 1, side="right")]
        chance = word_chances(_evidence(words, model.weights), doc, model.switch)
        starts = np.flatnonzero(np.diff(doc, prepend=-1))
        totals[doc[starts]] += np.add.reduceat(chance, starts, axis=0)
        counts[doc[starts]] += np.diff(np.append(starts, len(doc)))

    parts, owners, size = [], [], 0
    for i, text in enumerate(texts if k else []):
        text, start = (text or "").lower(), 0
        while start < len(text):
            end = min(start + BLOCK, len(text))
            while end < len(text) and text[end].isalpha() and end < start + 2 * BLOCK:
                end += 1  # a word is not cut
            parts.append(text[start:end])
            owners.append(i)
            size, start = size + end - start, end
            if size >= BLOCK:
                read(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        read(parts, owners)
    best = totals.argmax(axis=1) if k else counts
    return [(model.languages[b], min(1.0, float(t[b] / n))) if n else (UNDETERMINED, 0.0)
            for b, t, n in zip(best, totals, counts)]


def sample_spans(labelled: DataFrame, text_col: str, label_col: str, per_language: int, span: int) -> list[tuple[str, str]]:
    """About ``per_language`` spans of ``span`` words for each language, one per
    text, from places anywhere in it, and never more.  Texts are drawn by their
    hash, so reruns draw the same; copies of a text count and come once."""
    rows = labelled.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")) \
        .where("label IS NOT NULL AND text IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.countDistinct("hash").alias("n")).collect()}
    if not sizes:
        return []
    rate = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, per_language / n))])
    draw = F.pmod("hash", F.lit(1_000_000)) / 1_000_000.0
    drawn = rows.where(draw < rate[F.col("label")]).select("label", "hash", "text", split_words(F.col("text")).alias("words"))
    begin = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.size("words") - span, F.lit(0)) + 1) + 1
    spans = drawn.select("label", "hash", F.left(F.array_join(F.slice("words", begin.cast("int"), span), " "), F.lit(20 * span))
                         .alias("span")).distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.pmod("hash", F.lit(1_000_000)), "hash"))
    spans = spans.withColumn("place", place).where(F.col("place") <= per_language)
    return sorted((r["label"], r["span"]) for r in spans.collect())


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 1_500,
          span: int = 40, rounds: int = 12, seed: int = 7) -> Model:
    """Learn from a bounded sample: at most ``per_language`` spans of
    ``span`` words for each language.  The rest of the table is only counted."""
    spans = sample_spans(labelled, text_col, label_col, per_language, span)
    languages = tuple(sorted({label for label, _ in spans}))
    k = len(languages)
    weights, switch = np.zeros((1 << BITS, k), np.float32), np.zeros((k, k), np.float32)
    if k < 2:
        return Model(languages, weights, switch)
    number = {label: i for i, label in enumerate(languages)}
    draw = np.random.default_rng(seed)
    seen, seen_switch = np.full_like(weights, 1e-2), np.full_like(switch, 1e-2)
    # Each span is cut at a random word; the pieces, shuffled, follow each other.
    for _ in range(rounds):
        pieces = []
        for label, text in spans:
            cut = text.lower().split(" ")
            at = int(draw.integers(0, len(cut) + 1))
            pieces += [(number[label], " ".join(p)) for p in (cut[:at], cut[at:]) if p]
        pieces = [pieces[i] for i in draw.permutation(len(pieces))]
        for begin in range(0, len(pieces), 256):
            batch = pieces[begin:begin + 256]
            words = find_words(" ".join(p for _, p in batch))
            if not len(words.at):
                continue
            ends = np.cumsum([len(p) + 1 for _, p in batch])
            truth = np.array([i for i, _ in batch])[np.searchsorted(ends, words.at - 1, side="right")]
            chain, place, n = _chains(np.zeros(len(truth), int))
            grid = np.zeros((n, int(place.max()) + 1, k), np.float32)
            held = np.zeros(grid.shape[:2], bool)
            grid[chain, place], held[chain, place] = _evidence(words, weights), True
            chance, switches = _forward_backward(grid, held, switch)
            miss = np.eye(k, dtype=np.float32)[truth] - chance[chain, place]
            slope = np.zeros_like(weights)
            np.add.at(slope, words.lexicon, miss)
            for features in words.features:
                np.add.at(slope, features, miss[words.word_of])
            seen += slope * slope
            weights += 0.1 * slope / np.sqrt(seen)
            same = chain[1:] == chain[:-1]
            found = np.zeros_like(switch)
            np.add.at(found, (truth[:-1][same], truth[1:][same]), 1)
            slope = found - switches
            seen_switch += slope * slope
            switch += 0.1 * slope / np.sqrt(seen_switch)
    return Model(languages, weights, switch)


def identify(text: Column, model: Model) -> Column:
    """A struct ``lang``, ``score`` for each text."""
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(predict(texts.tolist(), model), columns=["lang", "score"])

    label.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(label, "lang string, score double")(text)
