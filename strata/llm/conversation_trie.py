"""Shared beginnings of conversations, as a trie of turns.

Conversations that begin with the same turns share the nodes of these turns, so
a model server or a trainer needs to read them only once.  For each node: how
many conversations pass it, how many children and leaves lie below, and how many
characters are saved there.

Conversations are sorted by the digests of their turns, which puts every subtree
side by side, and cut into shards of at most ``SHARD`` nodes.  A shard writes its
part of the trie as balanced parentheses:

* the closing bracket of a node, found through minima of the excess of open
  brackets over blocks, delimits its subtree;
* the rank of pairs ``()`` counts leaves;
* sums over the nodes in order give conversations and savings of any subtree.

Only nodes on the first and the last path of a shard can go on in another one.
These spines, a few nodes per shard, are merged in the end.

Conversations with the same turns become one path before they are sorted, in
pieces of bounded size, so one that holds a third of all rows costs no more than
others.  Texts are never shuffled, only their digests.

Defined cases: null roles and texts are empty ones; a conversation without turns
belongs to the root alone; an empty table gives no nodes.  Ids are unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import sent_if_small, stored

SHARD = 500_000
BLOCK = 16
DIGEST = 16

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ("spine boolean, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, chars long, ends string")
_NO_ENDS = hashlib.sha256().hexdigest()


def turn(role: Column, text: Column) -> Column:
    """What the trie needs of a turn: ``digest`` and ``chars``."""
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    return F.struct(F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), "UTF-8")).alias("digest"),
                    F.length(text).alias("chars"))


class Brackets:
    """A tree as balanced parentheses, ``True`` for an opening one."""

    def __init__(self, opening: np.ndarray):
        self.excess = np.cumsum(np.where(opening, 1, -1)).astype(np.int32)
        blocks = -(-len(opening) // BLOCK)
        self.first = 1 << max(blocks - 1, 0).bit_length()
        self.blocks = np.full((self.first, BLOCK), len(opening) + 1, np.int32)
        self.blocks.reshape(-1)[:len(opening)] = self.excess
        # A heap of minima: the children of ``i`` are ``2 * i`` and ``2 * i + 1``.
        self.low = np.empty(2 * self.first, np.int32)
        self.low[self.first:] = self.blocks.min(axis=1)
        width = self.first
        while width > 1:
            width //= 2
            self.low[width:2 * width] = self.low[2 * width:4 * width].reshape(-1, 2).min(axis=1)

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing brackets of the opening ones ``at``: the next places
        where the excess falls below theirs."""
        target = self.excess[at] - 1
        block = at // BLOCK
        inside = (self.blocks[block] <= target[:, None]) & (np.arange(BLOCK) > (at % BLOCK)[:, None])
        found = block * BLOCK + inside.argmax(axis=1)
        far = np.flatnonzero(~inside.any(axis=1))
        below, node = target[far], block[far] + self.first + 1
        while (up := self.low[node] > below).any():
            left = up & (node % 2 == 0)
            node = np.where(left, node + 1, np.where(up, (node + 1) // 2, node))
        while (down := node < self.first).any():
            right = self.low[np.where(down, 2 * node, node)] > below
            node = np.where(down, 2 * node + right, node)
        hit = self.blocks[node - self.first] <= below[:, None]
        found[far] = (node - self.first) * BLOCK + hit.argmax(axis=1)
        return found


class Shard:
    """The trie of neighbouring paths, added in sorted order."""

    def __init__(self):
        self.opening = bytearray(b"\1")
        self.parent, self.depth, self.chars, self.digest = [-1], [0], [0], [b""]
        self.own, self.least, self.ends = [0], [np.iinfo(np.int64).max], [None]
        self.path, self.stack = b"", [0]
        self.first: list[int] | None = None

    def add(self, path: bytes, chars: list[int], own: int, least: int, ends: str) -> None:
        depth, shared = len(path) // DIGEST, 0
        most = min(depth, len(self.stack) - 1)
        while shared < most and path[shared * DIGEST:(shared + 1) * DIGEST] == self.path[shared * DIGEST:(shared + 1) * DIGEST]:
            shared += 1
        self.opening += bytes(len(self.stack) - 1 - shared) + b"\1" * (depth - shared)
        del self.stack[shared + 1:]
        for d in range(shared, depth):
            self.parent.append(self.stack[-1])
            self.stack.append(len(self.depth))
            self.depth.append(d + 1)
            self.chars.append(chars[d])
            self.digest.append(path[d * DIGEST:(d + 1) * DIGEST])
            self.own.append(0)
            self.least.append(np.iinfo(np.int64).max)
            self.ends.append(None)
        at = self.stack[-1]
        self.own[at], self.least[at], self.ends[at] = own, least, ends
        self.path = path
        self.first = self.first or list(self.stack)

    def nodes(self) -> pa.Table:
        """All nodes.  Those of a spine leave themselves out of ``n_leaves`` and
        ``saved_tokens``, and other spine nodes out of ``n_children``."""
        opening = np.frombuffer(bytes(self.opening) + bytes(len(self.stack)), np.bool_)
        at = np.flatnonzero(opening)
        close = Brackets(opening).find_close(at)
        begin, end = np.arange(len(at)), np.arange(len(at)) + (close - at + 1) // 2
        parent, depth, chars = np.array(self.parent), np.array(self.depth), np.array(self.chars, np.int64)
        spine = np.zeros(len(at), bool)
        spine[self.first + self.stack] = True

        def below(values: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(values))
            return sums[end] - sums[begin]

        n_convs = below(np.array(self.own, np.int64))
        pairs = np.zeros(len(opening) + 1, np.int64)
        pairs[at[(close == at + 1) & ~spine] + 1] = 1
        rank = np.cumsum(pairs)
        least = np.array(self.least)
        by_depth = np.argsort(-depth, kind="stable")
        for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[:-1]:
            np.minimum.at(least, parent[level], least[level])
        keys: dict[int, bytes] = {}
        for i in np.flatnonzero(spine).tolist():  # parents come first
            keys[i] = hashlib.md5(keys.get(self.parent[i], b"") + self.digest[i]).digest()
        above = np.where(parent >= 0, spine[parent], False)
        return pa.table({
            "spine": pa.array(spine), "node": pa.array([keys.get(i) for i in range(len(at))], pa.binary()),
            "parent": pa.array([keys[p] if a else None for p, a in zip(self.parent, above.tolist())], pa.binary()),
            "conv_id": least, "depth": depth.astype(np.int64), "parent_conv_id": pa.array(least[parent], mask=above | (parent < 0)),
            "n_convs": n_convs, "n_children": np.bincount(parent[~spine], minlength=len(at)).astype(np.int64),
            "n_leaves": rank[close] - rank[at], "saved_tokens": below(np.where(spine, 0, (n_convs - 1) * chars)),
            "chars": chars, "ends": pa.array(self.ends, pa.string())})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted pieces of paths (``path``, ``chars``, ``own``, ``least``,
    ``ids``); the pieces of a path follow each other."""
    shard, last = Shard(), None

    def close() -> None:
        if last:
            path, chars, own, least, digest = last
            shard.add(path, chars, own, least, digest.hexdigest())

    for batch in batches:
        for path, chars, own, least, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if last and last[0] == path:
                last[2] += own
                last[4].update(b"," + ids.encode())
                continue
            close()
            if len(shard.depth) > SHARD:
                yield from shard.nodes().to_batches(10_000)
                shard = Shard()
            last = [path, chars, own, least, hashlib.sha256(ids.encode())]
    close()
    if last:
        yield from shard.nodes().to_batches(10_000)


def _merge_spines(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds to every spine node what the spine nodes below it left out."""
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    place = {node: i for i, node in enumerate(nodes["node"])}
    children, ids = nodes["n_children"].tolist(), nodes["conv_id"].tolist()
    above = [place.get(p) for p in nodes["parent"]]
    leaves, saved = [0] * len(nodes), [0] * len(nodes)
    for i, (p, n, chars) in enumerate(zip(above, nodes["n_convs"].tolist(), nodes["chars"].tolist())):
        leaves[i] += not children[i]
        saved[i] += (n - 1) * chars
        if p is not None:
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    return nodes.assign(n_children=children, n_leaves=nodes["n_leaves"] + leaves, saved_tokens=nodes["saved_tokens"] + saved,
                        parent_conv_id=pd.array([None if p is None else ids[p] for p in above], "Int64"))


def build_trie(conversations: DataFrame) -> DataFrame:
    """One row per node, from ``conv_id`` and ``turns`` (a list of ``turn``):
    ``conv_id`` (the smallest one that passes), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters of
    turns that need not be read again, in the whole subtree) and
    ``ends_sha256``, a digest of the sorted ids that end in the node."""
    turns = F.coalesce("turns", F.array().cast("array<struct<digest:string,chars:int>>"))
    ids = F.sort_array(F.collect_list("conv_id"))
    pieces = conversations.select("conv_id", F.unhex(F.array_join(turns["digest"], "")).alias("path"), turns["chars"].alias("chars")) \
        .groupBy("path", "chars", F.shiftright("conv_id", 12).alias("piece")) \
        .agg(F.count("*").alias("own"), F.min("conv_id").alias("least"), F.array_join(ids, ",").alias("ids"))
    nodes = stored(pieces.repartitionByRange("path").sortWithinPartitions("path", "piece")
                   .select("path", "chars", "own", "least", "ids").mapInArrow(_shards, _NODE))
    spines = nodes.where("spine").groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS], F.max("ends").alias("ends"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", *_COUNTS, "ends"]
    merged = stored(spines.groupBy().applyInPandas(
        lambda rows: _merge_spines(rows)[columns], ", ".join(f"{c} {'binary' if c == 'node' else 'string' if c == 'ends' else 'long'}" for c in columns)))
    tops = sent_if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("top")))
    inner = nodes.where("NOT spine").join(tops, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top"))
    return inner.select(columns).unionByName(merged).select(
        "conv_id", "depth", "parent_conv_id", *_COUNTS, F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256"))
