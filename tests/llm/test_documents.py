"""Document operators against brute force, exact round trips and held-out
accuracy, on small rows built here.  All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
import support
import tiktoken
from pyspark.sql import functions as F

from strata.llm import (fingerprints, language, mixing, ngram_join, quality_ledger, queries, sharding, token_counts)
from strata.llm.byte_bpe import PATTERN, ByteBpe, Transducer, count_ids, read_ranks

WORD = re.compile("[^\x20\x09-\x0D]+")
# Extra columns carry the names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, node long, words string, found string, slot int"


def _docs(spark, texts, sources=("a", None)):
    rows = [(i, t, "en", sources[i % len(sources)], 1, "w", "f", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _texts():
    draw = random.Random(3)
    words = [f"W{i}" for i in range(400)]
    base = [draw.choices(words, k=60) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "One", "two words", "a b a b a b a b", "a " * 3000, "é\x0bß 漢字 #$ <b>|"]
    for b in base:
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(b)
            for _ in range(edits):
                copy[draw.randrange(60)] = draw.choice(words)
            texts.append(" ".join(copy) + ("\nsame line\nsame line" if edits == 2 else ""))
    return texts


def test_similar_documents_equal_brute_force(spark):
    texts, n, percent = _texts(), 4, 85
    sets = []
    for t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")]
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = ngram_join.join_similar(_docs(spark, texts), n, percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_cluster_tiles_find_the_same_links(spark, monkeypatch):
    docs = _docs(spark, _texts())
    whole = sorted(map(tuple, ngram_join.join_similar(docs, 3, 70).collect()))
    monkeypatch.setattr(ngram_join, "TILE", 2)
    monkeypatch.setattr(ngram_join, "FRAGMENT", 7)
    assert sorted(map(tuple, ngram_join.join_similar(docs, 3, 70).collect())) == whole


def test_one_document_of_each_group_stays(spark):
    docs = _docs(spark, ["a b c d e f", "a b c d e f", "x y z", None, ""])
    docs = docs.union(docs.where("doc_id = 2"))
    kept = ngram_join.keep_one(docs, ngram_join.join_similar(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4] and kept.columns == docs.columns


def test_quality_measures_equal_brute_force(spark):
    texts = _texts()
    got = {r.doc_id: tuple(r)[1:6] for r in quality_ledger.build_ledger(_docs(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert got[i] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))


def test_policies_and_ablation(spark):
    ledger = quality_ledger.build_ledger(_docs(spark, ["w" + str(i) + " x" for i in range(3)] + [" ".join(f"word{i}" for i in range(60))]))
    assert ledger.where(quality_ledger.passes("v1")).count() == 1
    few = {r.rule: (r.failed, r.rejected_alone) for r in quality_ledger.ablation(ledger, "base").collect()}
    assert few == {"few_words": (3, 3), "repeated_phrases": (0, 0)}


def test_mix_meets_targets(spark):
    texts = ["w " * n for n in range(1, 40)] + [None, ""]
    docs = _docs(spark, texts, ("a", "b", None, "b"))
    rows = mixing.mix(docs).collect()
    assert sorted(map(tuple, mixing.mix(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    for source in ("a", "b", None):
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in mine) - mine[0].target) <= 1
        assert all(r.copies <= 2 for r in mine) and mine[0].source_size == sum(r["size"] for r in mine)
    assert mixing.apply_mix(docs, mixing.mix(docs)).count() == sum(r.copies for r in rows)


def test_budget_fit_is_the_best_subset():
    draw = np.random.default_rng(1)
    for _ in range(2_000):
        lengths = np.unique(draw.integers(1, 60, 5))
        counts = draw.integers(1, 4, len(lengths))
        budget = int(draw.integers(0, 250))
        take = mixing.fit_budget(lengths, counts, budget)
        sums = {0}
        for n, most in zip(lengths.tolist(), counts.tolist()):
            sums = {s + n * k for s in sums for k in range(most + 1)}
        assert (take <= counts).all() and (take * lengths).sum() == max(s for s in sums if s <= budget)


def test_language_accuracy_on_held_out_documents(spark):
    rows = queries.document_languages(spark, support.data_dir("sf0.01")).join(
        spark.read.parquet(f"{support.data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_training_sample_takes_each_text_once_and_keeps_its_bound(spark):
    rows = [("copied text", "en")] * 2_000 + [(f"text number {i}", "en") for i in range(40)] + [(f"der text {i}", "de") for i in range(3_000)]
    spans = Counter(language.sample_spans(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", 50, 40))
    assert set(spans.values()) == {1}
    labels = Counter(label for label, _ in spans)
    assert labels["en"] == 41 and 20 < labels["de"] <= 50


def test_code_switched_words_keep_their_languages(spark):
    model = language.train(spark.createDataFrame(
        [("the cat and the dog with this house that was there " * 4, "en"), ("der hund und die katze mit dem haus das nicht ist " * 4, "de")] * 30,
        "text string, lang string"))
    text = "the dog with this house und die katze mit dem haus"
    words = language.find_words(text)
    chance = language.word_chances(language._evidence(words, model.weights), np.zeros(len(words.at), int), model.switch)
    assert [model.languages[i] for i in chance.argmax(axis=1)] == ["en"] * 5 + ["de"] * 6
    assert language.predict([None, "", "12 !", text], model)[:3] == [("und", 0.0)] * 3
    untrained = language.train(spark.createDataFrame([], "text string, lang string"))
    assert language.predict(["word"], untrained) == [("und", 0.0)]


@pytest.fixture(scope="module")
def ranks():
    with open(queries.rank_file(), "rb") as f:
        return read_ranks(f.read())


def test_token_ids_equal_the_library(ranks):
    own, pieces = Transducer(ranks, max_arcs=2_000, max_pieces=50), regex.compile(PATTERN)
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "漢", "😀", "1", "'s", "!!", "\t", "ß", "re", "on", "tion", "<|endoftext|>"]
    for text in ["", "x" * 20_000] + ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(2_000)]:
        ids = own.encode(text, pieces)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text) and own.decode(ids) == text


def test_encoded_column_decodes(spark):
    bpe = ByteBpe(spark, queries.rank_file())
    texts = _texts()
    rows = _docs(spark, texts).select("doc_id", bpe.encode(F.col("text")).alias("ids")) \
        .select("doc_id", count_ids(F.col("ids")).alias("n"), bpe.decode(F.col("ids")).alias("text")).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(texts)} and any(r.n for r in rows)


def test_piece_counts_equal_brute_force(ranks):
    scores = token_counts.rank_scores(ranks)
    trie = token_counts.PieceTrie(scores, max_nodes=500)
    for word in ["", "a", " thing", " things", "thinner", "漢字", "x" * 200, "thing"]:
        data = word.encode()
        best = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            best.append(max((best[s][0] + scores[data[s:end]], best[s][1] - 1) for s in range(end) if data[s:end] in scores))
        assert trie.count(word) == -best[-1][1]


def test_a_very_long_word_stays_within_the_node_limit(ranks, monkeypatch):
    scores = token_counts.rank_scores(ranks)
    trie = token_counts.PieceTrie(scores, max_nodes=2_000)
    word = "thinganding" * 90
    shared = trie.count(word)
    monkeypatch.setattr(token_counts, "LONGEST_SHARED", 100)
    assert token_counts.PieceTrie(scores).count(word) == shared
    assert trie.count("thing" * 40_000) > 0 and len(trie.best) < 2_000


def test_fingerprints_add_up(spark):
    texts = [(0, "a b c\nd e f"), (1, "d e f\na b c"), (2, "a b c"), (3, "d e f"), (4, None), (5, ""), (6, "a b c\nx y z")]
    rows = fingerprints.fingerprints(spark.createDataFrame(texts, "at int, text string"), ["at"]).collect()
    v = {r["at"]: r["vector"] for r in rows}
    assert v[0] == v[1] != v[6] and v[4] == v[5]
    df = spark.createDataFrame([(v[0], v[2], v[3], v[6])], "whole array<long>, first array<long>, second array<long>, other array<long>")
    row = df.select(fingerprints.insert(F.col("first"), F.col("second")), fingerprints.delete(F.col("whole"), F.col("second")),
                    fingerprints.likeness(F.col("whole"), F.col("whole")), fingerprints.likeness(F.col("whole"), F.col("other"))).first()
    assert row[0] == v[0] and row[1] == v[2] and row[2] == 1 and 0.2 < row[3] < 0.9


def test_fingerprints_count_millions_of_equal_pairs(spark):
    texts = [(0, "a " * 1_200_000 + "\nx y"), (1, "a " * 1_200_000), (2, "x y")]
    rows = fingerprints.fingerprints(spark.createDataFrame(texts, "at int, text string").coalesce(1), ["at"]).collect()
    v = {r["at"]: r["vector"] for r in rows}
    assert sum(v[1][:fingerprints.LANES]) == 1_199_999
    df = spark.createDataFrame([(v[0], v[1], v[2])], "whole array<long>, first array<long>, second array<long>")
    row = df.select(fingerprints.insert(F.col("first"), F.col("second")), fingerprints.delete(F.col("whole"), F.col("first")),
                    fingerprints.likeness(F.col("whole"), F.col("first"))).first()
    assert row[0] == v[0] and row[1] == v[2] and row[2] > 0.99


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    full, less = sharding.fill_table(names, 1_009), sharding.fill_table(names[:-1], 1_009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    assert sum(a != b for a, b in zip(full, less)) < 0.2 * len(full)
    docs = _docs(spark, _texts())
    placed = sharding.place(docs, names, size=1_009)
    assert placed.count() == docs.count() and set(placed.columns) == {*docs.columns, "shard"}
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1_000)


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).where("doc_id < 0")
    bpe = ByteBpe(spark, queries.rank_file())
    for result in (ngram_join.join_similar(docs), mixing.mix(docs), quality_ledger.build_ledger(docs), sharding.place(docs, ["a"]),
                   quality_ledger.accepted(docs), docs.select(bpe.encode(F.col("text"))),
                   fingerprints.fingerprints(docs, ["doc_id"])):
        assert result.count() == 0
