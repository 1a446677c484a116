"""Similarity join of documents on the Jaccard overlap of their word n-grams.

Texts link when ``100 * |A and B| >= percent * |A or B|``; linked texts form
groups.  The join is exact: no candidate is dropped, whatever the number of
copies or of documents that share a passage.

All n-grams are placed in one global order (their 64-bit hash), which is cut
into fragments (vertical partitioning):

1. The leading fragment of each text is the part in which any partner must
   share a known number of n-grams with it.  Only this part is exchanged to
   count in how many texts each n-gram occurs.  Texts without enough n-grams in
   common with others end here, which is most of them.
2. The others are keyed by their rarest n-grams of the leading fragment, just
   enough of them that linked texts share a key.  The most typical text of each
   key is its hub.  Every pair that shares a key belongs to the cluster of one
   hub, so pairs themselves are never listed.
3. Within a cluster the overlaps are counted fragment by fragment and summed
   per pair.  Only a spanning forest of the links leaves the task.  Clusters
   beyond ``TILE`` texts are compared with their hub first, and only what does
   not link with it is compared with all others, in tiles.

Texts with the same words in the same order count as one text throughout.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased.  Defined cases: a text of
fewer than ``n`` words is one n-gram; a null or blank text has none and links
with nothing; repeated rows are copies of each other; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import sent_if_small, stored

TILE = 600
# Bytes of text handled at once, and n-grams per fragment of a cluster.
BLOCK = 2_000_000
FRAGMENT = 4_096

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_K = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * _K[1]
    h = (h ^ (h >> np.uint64(27))) * _K[2]
    return h ^ (h >> np.uint64(31))


def _places(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of equal numbers, and each item's place in its run."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return starts, np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))


def hash_ngrams(texts: list[bytes], n: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A hash of each text's word sequence (0 without words), and the sorted
    distinct hashes of its n-grams."""
    raw = np.frombuffer(b" ".join([*texts, b""]).translate(_LOWER), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    letter = np.flatnonzero(~_BLANK[raw])
    sequence, none = np.zeros(len(texts), np.uint64), np.zeros(0, np.uint64)
    if not len(letter):
        return sequence, [none] * len(texts)
    word = np.cumsum(np.diff(letter, prepend=-2) > 1) - 1
    starts, place = _places(word)
    words = _mix(np.add.reduceat(_mix(raw[letter] * _K[0] + place.astype(np.uint64) * _K[3]), starts))
    doc = np.searchsorted(ends, letter[starts], side="right")
    starts, place = _places(doc)
    sequence[doc[starts]] = np.add.reduceat(_mix(words + place.astype(np.uint64) * _K[3]), starts) | np.uint64(1)
    grams = words[:max(len(words) - n + 1, 0)].copy()
    for i in range(1, n):
        grams = _mix(grams * _K[0] + words[i:i + len(grams)])
    counts = np.zeros(len(texts), np.int64)
    counts[doc[starts]] = np.diff(np.append(starts, len(doc)))
    first = np.zeros(len(texts), np.int64)
    first[doc[starts]] = starts
    return sequence, [np.unique(grams[a:a + c - n + 1]) if c >= n else (_mix(sequence[i:i + 1]) if c else none)
                      for i, (a, c) in enumerate(zip(first.tolist(), counts.tolist()))]


def _blocks(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """Ids, sequence hashes and n-grams, for a few megabytes of text at a time."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        begin, size = 0, 0
        lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist()
        for i, length in enumerate(lengths):
            size += length
            if size >= BLOCK or i == len(lengths) - 1:
                block = [t or b"" for t in texts[begin:i + 1].to_pylist()]
                yield batch.column(0)[begin:i + 1], *hash_ngrams(block, n)
                begin, size = i + 1, 0


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams of its leading fragment a text of ``size`` n-grams
    shares with a linked text that is no smaller."""
    return (size - -(-size * percent // 100)) // 2 + 1


def sequences(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``node`` (the text's identity) and ``n_shingles``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, nodes, grams in _blocks(batches, n):
            yield pa.record_batch([ids, _signed(nodes), pa.array([len(g) for g in grams], pa.int64())],
                                  ["doc_id", "node", "n_shingles"])

    return docs.mapInArrow(rows, "doc_id long, node long, n_shingles long")


def leading_ngrams(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The leading fragment of each text: ``gram``, ``node``, ``size``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, nodes, grams in _blocks(batches, n):
            fresh = [i for i, node in enumerate(nodes.tolist()) if len(grams[i]) and not (node in seen or seen.add(node))]
            if len(seen) > 1_000_000:
                seen.clear()
            if not fresh:
                continue
            size = np.array([len(grams[i]) for i in fresh], np.int64)
            most = np.minimum(size, size - -(-size * percent // 100) + least_shared(size, percent))
            yield pa.record_batch(
                [_signed(np.concatenate([grams[i][:m] for i, m in zip(fresh, most)])),
                 _signed(np.repeat(nodes[fresh], most)), pa.array(np.repeat(size, most).astype(np.int32))],
                ["gram", "node", "size"])

    return docs.mapInArrow(rows, "gram long, node long, size int")


def ngram_sets(docs: DataFrame, n: int) -> DataFrame:
    """All n-grams of each text: ``node``, ``grams`` as packed 64-bit numbers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, grams in _blocks(batches, n):
            yield pa.record_batch([_signed(nodes), pa.array([g.tobytes() for g in grams], pa.binary())],
                                  ["node", "grams"])

    return docs.mapInArrow(rows, "node long, grams binary")


def clusters(leading: DataFrame, percent: int) -> DataFrame:
    """``hub``, ``node``: clusters such that linked texts share one."""
    shared = leading.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    # A set, as copies of a text may come from many tasks.
    rare = F.sort_array(F.collect_set(F.struct("texts", "gram")))
    # ceil(size * percent / 100) is the size of the smallest text it may link with.
    least = F.expr(f"CAST((s - CEIL(s * {percent} / 100)) DIV 2 + 1 AS INT)")
    found = leading.join(shared, "gram").groupBy("node", "size").agg(
        rare.alias("grams"), (F.sum("texts") / F.first("size")).alias("typical")) \
        .withColumn("s", F.expr(f"CAST(CEIL(size * {percent} / 100) AS INT)")).withColumn("least", least)
    keys = stored(found.where(F.size("grams") >= F.col("least")).select(
        "node", "typical", F.explode(F.slice("grams", F.lit(1), F.size("grams") - F.col("least") + 1)).alias("key")) \
        .select("node", "typical", "key.gram"))
    hubs = keys.groupBy("gram").agg(F.max(F.struct("typical", "node")).alias("top"), F.min("node").alias("a"),
                                    F.max("node").alias("b")).where("a <> b").select("gram", F.col("top.node").alias("hub"))
    return keys.join(hubs, "gram").select("hub", "node").distinct()


def link_cluster(grams: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index of its group within the cluster.

    Shared n-grams are counted fragment by fragment of the global order and
    summed per pair.
    """
    size = np.array([len(g) for g in grams])
    owner = np.repeat(np.arange(len(grams)), size)
    values, column, texts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    useful = texts > 1
    number = np.cumsum(useful) - 1
    kept = useful[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(grams), len(grams)), np.float64)
    for begin in range(0, int(useful.sum()), FRAGMENT):
        a, b = np.searchsorted(column, [begin, begin + FRAGMENT])
        part = np.zeros((len(grams), min(FRAGMENT, int(useful.sum()) - begin)), np.float32)
        part[owner[a:b], column[a:b] - begin] = 1
        overlap += part @ part.T
    linked = 100 * overlap >= percent * (size[:, None] + size[None, :] - overlap)
    np.fill_diagonal(linked, True)
    group = np.arange(len(grams))
    while True:
        lower = np.where(linked, group[None, :], len(grams)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def _near_hub(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Which members of a tile link with the hub, whose row is among them."""
    hub = np.frombuffer(rows.loc[rows["node"] == rows["hub"], "grams"].iloc[0], np.uint64)
    own = rows[rows["node"] != rows["hub"]]
    linked = []
    for grams in own["grams"]:
        grams = np.frombuffer(grams, np.uint64)
        shared = np.count_nonzero(hub[np.minimum(np.searchsorted(hub, grams), len(hub) - 1)] == grams)
        linked.append(100 * shared >= percent * (len(hub) + len(grams) - shared))
    return own[["hub", "node"]].assign(linked=np.array(linked, bool))


def _tile(tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), tiles).cast("int")


def _all_tiles(tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), (tiles - 1).cast("int")))


def links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``u``, ``v`` that connect each group of linked texts.

    A cluster of up to ``TILE`` texts is compared in one task.  In a larger one
    all texts are compared with the hub first.  Those that link with it are one
    group already; only the others, few among near copies, are compared with
    every text of the cluster, tile by tile."""
    large = stored(members.groupBy("hub").agg(F.ceil(F.count("*") / TILE).alias("tiles")).where("tiles > 1"))
    inside = members.join(sent_if_small(large), "hub")
    tiled = inside.where("node <> hub").select("hub", "node", _tile(F.col("tiles")).alias("tile")) \
        .unionByName(large.select("hub", F.col("hub").alias("node"), _all_tiles(F.col("tiles")).alias("tile")))
    near = stored(tiled.join(sets, "node").groupBy("hub", "tile").applyInPandas(
        lambda rows: _near_hub(rows, percent), "hub long, node long, linked boolean"))
    others = near.where("NOT linked")
    rests = stored(others.groupBy("hub").agg(F.ceil(F.count("*") / TILE).alias("rests")))
    rests = sent_if_small(rests.join(large, "hub"))
    one = F.lit(0).alias("rest"), F.lit(0).alias("tile")
    placed = members.join(sent_if_small(large), "hub", "left_anti").select("hub", "node", *one) \
        .unionByName(others.join(rests, "hub").select("hub", "node", _tile(F.col("rests")).alias("rest"), _all_tiles(F.col("tiles")).alias("tile"))) \
        .unionByName(members.join(rests, "hub").select("hub", "node", _all_tiles(F.col("rests")).alias("rest"), _tile(F.col("tiles")).alias("tile")))

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node", ignore_index=True)
        group = link_cluster([np.frombuffer(g, np.uint64) for g in rows["grams"]], percent)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"u": nodes, "v": nodes[group]})[group != np.arange(len(group))]

    found = placed.join(sets, "node").groupBy("hub", "rest", "tile").applyInPandas(connect, "u long, v long")
    return found.unionByName(near.where("linked").select(F.col("node").alias("u"), F.col("hub").alias("v")))


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (its distinct n-grams)
    and ``component_id``, the smallest id that links lead to."""
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    nodes = stored(sequences(texts, n))
    members = stored(clusters(leading_ngrams(texts, n, percent), percent))
    # One document stands for each text whose whole set of n-grams is needed.
    needed = sent_if_small(stored(members.select("node").distinct()))
    chosen = stored(nodes.join(needed, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    picked = texts.join(sent_if_small(chosen), "doc_id")
    sets = ngram_sets(picked, n).dropDuplicates(["node"])
    roots = connected_components(links(members, sets, percent))
    grouped = nodes.join(sent_if_small(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Only groups of several documents are looked up.  Stored, they are either
    # sent to every task or joined by a shuffle that splits large groups.
    least = stored(grouped.groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
                   .where("rows > 1").select("root", "least"))
    alone = (F.col("n_shingles") == 0) | F.col("least").isNull()
    return grouped.join(sent_if_small(least), "root", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def keep_one(docs: DataFrame, joined: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose document leads its group in ``joined``.

    Rows that repeat an id and a text are reduced to one; rows with one id and
    different texts stand or fall together.
    """
    state = joined.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("least"))
    special = stored(state.where("least < doc_id OR rows > 1").select(
        F.col("doc_id").alias("_special_id"), (F.col("least") < F.col("doc_id")).alias("_gone")))
    same = docs[id_col] == F.col("_special_id")
    repeated = docs.join(sent_if_small(special.where("NOT _gone")), same, "left_semi").dropDuplicates()
    return docs.join(sent_if_small(special), same, "left_anti").unionByName(repeated)
