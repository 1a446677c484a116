"""Fingerprints of documents as homomorphic multiset hashes.

A fingerprint is a wide vector: the sum of the vectors of a document's
paragraphs, modulo powers of two.  So the order of paragraphs does not matter,
and a paragraph is inserted or deleted by adding or subtracting its vector,
without reading the rest of the document.

A paragraph's vector has two parts.  ``LANES`` counters tell how many of its
word pairs hash to each lane; documents that share text have similar counters,
and their correlation estimates the share of common text.  Four sums of hashes
identify the content: texts differ if these do.

Only built-in Spark expressions are used.  Paragraphs are summed in the tasks
that read them, and only sums travel.

Defined cases: a null text is an empty one, whose fingerprint is all zero; a
paragraph of one word counts as one pair; blank paragraphs count only in the
sums; the likeness of two empty texts is 1, that of an empty and another text
0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import split_words

LANES = 120
# Two counters of 32 bits share one 64-bit sum.  A text that fits in a row has
# fewer pairs than either holds, so none runs into the other.
PACK, WIDTH = 2, 32
SUMS = 4


def _features(text: Column) -> Column:
    """Per paragraph its word pairs as hashes, and its own hash."""
    def paragraph(line: Column) -> Column:
        def pairs(words: Column) -> Column:
            after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(1)))
            return F.when(F.size(words) < 2, F.transform(words, lambda w: F.xxhash64(w))).otherwise(
                F.slice(F.zip_with(words, after, lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size(words) - 1))

        hashed = F.transform(F.array(split_words(line)), pairs)[0]
        return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b"), hashed.alias("pairs"))

    return F.transform(F.split(text, "\n"), paragraph)


def fingerprints(texts: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with ``vector``: the summed counters, then
    the identifying sums.  Rows with equal keys are parts of one document."""
    held = [f"key{i}" for i in range(len(keys))]
    low = 0xFFFFFFFF
    lines = texts.select(*[F.col(k).alias(h) for k, h in zip(keys, held)],
                         F.explode(_features(F.coalesce(F.col(text_col), F.lit("")))).alias("line"))
    pairs = lines.select(*held, "line.a", "line.b", F.posexplode_outer("line.pairs").alias("at", "pair"))
    # The paragraph's own hash rides on its first pair, so that it counts once.
    first = F.coalesce("at", F.lit(0)) == 0
    lane = F.pmod("pair", F.lit(LANES)).cast("int")
    step = F.when(lane % PACK == 0, F.lit(1)).when(lane % PACK == 1, F.lit(1 << WIDTH)).otherwise(0).cast("long")
    placed = pairs.select(*held, F.floor(lane / PACK).cast("int").alias("slot"), step.alias("step"),
                          F.when(first, F.col("a")).otherwise(0).alias("a"), F.when(first, F.col("b")).otherwise(0).alias("b"))
    packed = [F.sum(F.when(F.col("slot") == i, F.col("step")).otherwise(0)).alias(f"s{i}") for i in range(LANES // PACK)]
    sums = [F.sum(half).bitwiseAND(low) for c in ("a", "b")
            for half in (F.col(c).bitwiseAND(low), F.shiftrightunsigned(c, 32))]
    summed = placed.groupBy(*held).agg(*packed, *[x.alias(f"h{i}") for i, x in enumerate(sums)])
    counters = [F.shiftright(F.col(f"s{i}"), WIDTH * j).bitwiseAND((1 << WIDTH) - 1)
                for i in range(LANES // PACK) for j in range(PACK)]
    return summed.select(*[F.col(h).alias(k) for k, h in zip(keys, held)],
                         F.array(*counters, *[f"h{i}" for i in range(SUMS)]).alias("vector"))


def _combine(a: Column, b: Column, sign: int) -> Column:
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(1 << WIDTH)))


def insert(vector: Column, paragraphs: Column) -> Column:
    """The vector of a document after paragraphs with that vector were added."""
    return _combine(vector, paragraphs, 1)


def delete(vector: Column, paragraphs: Column) -> Column:
    """The vector of a document after paragraphs with that vector were removed."""
    return _combine(vector, paragraphs, -1)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common text, from 0 to 1; exactly 1 for equal content."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    x, y = F.slice(a, 1, LANES), F.slice(b, 1, LANES)
    n, m = total(x), total(y)
    xy = total(F.zip_with(x, y, lambda p, q: p.cast("double") * q)) - n * m / LANES
    xx = total(F.transform(x, lambda p: p.cast("double") * p)) - n * n / LANES
    yy = total(F.transform(y, lambda p: p.cast("double") * p)) - m * m / LANES
    close = F.when((xx > 0) & (yy > 0), F.least(F.greatest(xy / F.sqrt(xx * yy), F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(close)


def as_text(vector: Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers."""
    return F.array_join(F.transform(vector, lambda x: F.lower(F.hex(x))), ".")
