"""Runs of repeated words against a plain search.  All texts are made up."""

import random

import numpy as np

from strata.llm.periodic_runs import SHORTEST, periodic_runs, runs_of
from strata.llm.suffix_tree import CommonPrefixes


def _plain_runs(words):
    """Tries every period; a stretch is kept for its smallest one."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(SHORTEST, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def _random_words(draw):
    words = []
    while len(words) < draw.randrange(5, 140):
        part = [draw.choice("abcd"[:draw.randint(1, 4)]) for _ in range(draw.randint(1, 9))]
        words += part * draw.choice([1, 1, 2, 3, 7])
    return words


def test_runs_equal_a_plain_search():
    draw = random.Random(5)
    for _ in range(600):
        words = _random_words(draw)
        got = runs_of(np.array([ord(w) for w in words]))
        assert list(map(tuple, got.tolist())) == [(s, n, q) for s, n, q in sorted(_plain_runs(words), key=lambda r: (r[0], r[2]))]


def test_common_prefixes_of_all_suffixes():
    draw = random.Random(6)
    for _ in range(100):
        s = [draw.randint(1, draw.choice([1, 2, 5])) for _ in range(draw.randint(1, 30))]
        tree = CommonPrefixes(s)
        assert tree.order.tolist() == sorted(range(len(s) + 1), key=lambda i: s[i:])
        pairs = np.array([(i, j) for i in range(len(s) + 1) for j in range(len(s) + 1) if i != j])
        want = [next((k for k in range(len(s)) if s[i + k:i + k + 1] != s[j + k:j + k + 1] or not s[i + k:i + k + 1]
                      or not s[j + k:j + k + 1]), len(s)) for i, j in pairs]
        assert tree.common(pairs[:, 0], pairs[:, 1]).tolist() == want


def test_texts_collapse_to_one_period(spark):
    draw = random.Random(7)
    texts = [None, "", " \n", "a b c", "x y " * 12, "no " * 30_000, "a b\tc  d " * 4 + "e"]
    texts += [" ".join(_random_words(draw)) for _ in range(40)]
    rows = [(i, t, "r", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int").repartition(3)
    got = docs.select("doc_id", periodic_runs(docs["text"]).alias("f")).collect()
    assert len(got) == len(rows)
    for doc_id, found in got:
        words = [w for w in (texts[doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else sorted(_plain_runs(words), key=lambda r: (r[0], r[2]))
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert list(map(tuple, found.runs)) == runs
        assert found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table_has_no_runs(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(periodic_runs(docs["text"])).collect() == []
