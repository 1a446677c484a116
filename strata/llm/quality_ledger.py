"""Rule-based document quality, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measured
values and one integer, ``failures``, whose bit *i* says that rule *i* failed.
A policy is a named, versioned set of rules, so changing a policy, comparing
two versions or asking what a single rule costs never reads the texts again:
all of that is bit arithmetic over the ledger.

Only built-in Spark expressions are used.  A document is measured within its
own row, so there is no shuffle, whatever the distribution of sources.

Defined cases: a null or blank text has no words, measures 0 everywhere and
fails ``few_words``; repeated rows are judged one by one; an empty table gives
an empty ledger; columns of the input that carry a ledger column's name are
replaced in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import BLANKS, fresh, split_words

SYMBOLS = "#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper"]


@dataclass(frozen=True)
class Rule:
    """A named test over the measures; ``failed`` is SQL, true on failure."""

    name: str
    failed: str


# The position in this list is the rule's bit in the ledger.  Append new rules
# at the end: stored ledgers then stay readable.
RULES = [
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("shouting", "100 * n_upper > 50 * word_chars"),
]

# Policies by version.  A version never changes once ledgers were judged by it.
POLICIES = {
    "base": ["few_words", "repeated_phrases"],
    "v1": [r.name for r in RULES],
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once: the optimizer cannot
    copy it into the lambdas that ``body`` may hold."""
    return F.transform(F.array(value), body)[0]


def from_item(items: Column, start: int) -> Column:
    return F.slice(items, F.lit(start), F.size(items))


def repeated_words(words: Column) -> Column:
    """Words covered by any three-word window that occurs at least twice.

    Windows are sorted by hash, equal neighbours give the repeated positions,
    and the gaps between those positions give the words covered.  The cost is
    that of one sort, even for a text that is one long repetition; a text that
    repeats no window skips the sort.
    """
    def windows(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, from_item(hashes, 2), lambda a, b: F.xxhash64(a, b))
        return F.slice(F.zip_with(pairs, from_item(hashes, 3), lambda a, b: F.xxhash64(a, b)),
                       F.lit(1), F.size(hashes) - 2)

    def covered(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)) \
            .otherwise(let(F.sort_array(placed), gaps))

    def gaps(ordered: Column) -> Column:
        equal = F.zip_with(ordered, from_item(ordered, 2),
                           lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        starts = F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull())))
        return let(F.sort_array(starts), lambda s: F.aggregate(
            F.zip_with(s, from_item(s, 2),
                       lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, x: total + x))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 4, F.lit(0)) \
        .otherwise(let(hashes, lambda h: let(windows(h), covered)))


def build_ledger(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in ``keep``, the measures, and
    ``failures`` with one bit per rule."""
    kept = [c for c in keep if c.lower() not in [*MEASURES, "failures"]]
    text, words, lines = (fresh(x, kept) for x in ("text", "words", "lines"))
    staged = docs.select(*kept, F.coalesce(docs[text_col], F.lit("")).alias(text))
    staged = staged.select(
        *kept, text, split_words(F.col(text)).alias(words),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0).alias(lines))
    measured = staged.select(
        *kept,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col(words)).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_upper"))
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.failed), F.lit(1 << i).cast("long"))
                              .otherwise(F.lit(0).cast("long")))
    return measured.withColumn("failures", bits)


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    places = {r.name: i for i, r in enumerate(RULES)}
    return sum(1 << places[name] for name in POLICIES[policy])


def passes(policy: str, failures: Column | None = None) -> Column:
    """True where no rule of ``policy`` failed."""
    failures = F.col("failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does: documents that fail it, and documents
    that only it rejects, which would return if the rule were dropped.

    The ledger shrinks to one row per combination of failures before any
    counting, so a ledger of any size costs one small aggregate.
    """
    mask = F.lit(policy_mask(policy)).cast("long")
    combos = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failed")) \
        .agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if r.name in POLICIES[policy]])
    each = combos.select("failed", "n", F.explode(rules).alias("r"))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0))
        .alias("rejected_alone"))


def accepted(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with their own columns unchanged."""
    held = F.struct(*[docs[c] for c in docs.columns])
    rows = docs.select(held.alias("doc"))
    return build_ledger(rows.withColumn("text", F.col(f"doc.`{text_col}`")), "text", ["doc"]) \
        .where(passes(policy)).select("doc.*")
