"""The trie of conversations against plain counting.  All turns are made up."""

import hashlib
import random

import numpy as np

from strata.llm import conversation_trie
from strata.llm.conversation_trie import Brackets, build_trie, turn


def _conversations():
    draw = random.Random(4)
    found = {7: [], 8: None, 9: [(None, None)], 12: [("", "")], 20_000: [("user", "hi")]}
    for i in range(100, 400):
        found[i] = [(draw.choice(["user", None]), draw.choice(["hi", "hey you", "é漢"])) for _ in range(draw.randrange(6))]
    for i in range(400, 9_000, 20):
        found[i] = [("user", "the same"), ("assistant", "again")]
    return found


def _plain_trie(conversations):
    paths = {c: tuple((r or "", t or "") for r, t in turns or []) for c, turns in conversations.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in convs if paths[c] == node)))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in under), sum(n not in inner for n in under),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _table(spark, conversations):
    schema = "conv_id long, t array<struct<role:string,text:string>>, node int, path string, depth int"
    table = spark.createDataFrame([(c, t, 1, "p", 2) for c, t in conversations.items()], schema).repartition(4)
    from pyspark.sql import functions as F

    return table.withColumn("turns", F.transform("t", lambda t: turn(t["role"], t["text"])))


def test_trie_equals_plain_counting(spark, monkeypatch):
    conversations = _conversations()
    want = _plain_trie(conversations)
    got = [tuple(r) for r in build_trie(_table(spark, conversations)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_spines_of_tiny_shards_merge():
    """Every few paths begin a new shard, so most nodes lie on a spine."""
    import pandas as pd
    import pyarrow as pa

    conversations = _conversations()
    paths = {}
    for c, turns in conversations.items():
        marks = [(hashlib.md5(repr((r or "", t or "")).encode()).digest(), len(t or "")) for r, t in turns or []]
        paths.setdefault((b"".join(m for m, _ in marks), tuple(n for _, n in marks)), []).append(c)
    rows = [(path, list(chars), len(ids), min(ids), ",".join(map(str, sorted(ids)))) for (path, chars), ids in sorted(paths.items())]
    batch = pa.RecordBatch.from_pylist([dict(zip("abcde", r)) for r in rows])
    before, conversation_trie.SHARD = conversation_trie.SHARD, 3
    try:
        nodes = pd.concat([b.to_pandas() for b in conversation_trie._shards(iter([batch]))])
    finally:
        conversation_trie.SHARD = before
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    spine = nodes[nodes.spine].groupby(["node", "parent", "depth", "chars"], dropna=False, as_index=False) \
        .agg({"conv_id": "min", **{c: "sum" for c in counts}, "ends": "first"})
    merged = conversation_trie._merge_spines(spine)
    columns = ["conv_id", "depth", *counts]
    got = {tuple(r) for r in pd.concat([merged[columns], nodes.loc[~nodes.spine, columns]]).astype(int).itertuples(index=False)}
    assert len(merged) > 50 and got == {r[:2] + r[3:7] for r in _plain_trie(conversations)}


def test_closing_brackets():
    draw = random.Random(8)
    for size in (1, 2, 9, 40, 700):
        text, depth, left = [], 0, size
        while left or depth:
            up = left and (not depth or draw.random() < 0.6)
            text.append(bool(up))
            depth, left = (depth + 1, left - 1) if up else (depth - 1, left)
        stack, close = [], {}
        for i, up in enumerate(text):
            if up:
                stack.append(i)
            else:
                close[stack.pop()] = i
        at = np.flatnonzero(text)
        assert Brackets(np.array(text)).find_close(at).tolist() == [close[i] for i in at.tolist()]


def test_no_conversations_give_no_nodes(spark):
    assert build_trie(_table(spark, {})).collect() == []
