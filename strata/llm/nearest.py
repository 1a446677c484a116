"""Nearest vectors by inner product, found by counting collisions.

Each vector is projected on many directions, and a block of vectors keeps one
sorted array per direction.  A window centred on the query in each array takes in
the vectors that collide with it there; a wider radius only widens the windows
(virtual rehashing), so collisions add up from radius to radius.  Vectors that
collide often enough are verified: their inner product is computed in full.  A
query ends when its k-th best verified vector lies within the radius.

Inner products become distances by one more component, which gives all vectors
of a block the same length; the nearest then has the largest product.  The
directions are orthonormal, which makes the counts of near vectors vary less
than those of independent ones.

All vectors are searched, in blocks of about ``BLOCK`` by ``LANE`` queries: the
work of a task is bounded, and a block adds at most k rows per query.  Both sides
are shuffled by block, so the cost grows with queries times vectors.

Defined cases: vectors that are null or empty, hold null or non-finite
components, or are all zero take no part; only vectors as long as the query are
candidates; a query never finds its own id; with fewer than k candidates all are
returned; equal products rank by smaller id; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8_192
LANE = 1_024
# Directions, at least; half the width of a window, in radii; the share of the
# directions in which a vector collides before it is verified; radius growth.
DIRECTIONS = 64
WIDTH = 1.8
SHARE = 0.9
GROWTH = 1.06


def usable(vector: Column) -> Column:
    """Whether all components are finite and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(size: int) -> np.ndarray:
    """Orthonormal bases side by side, the same in every task."""
    draw = np.random.default_rng(size)
    bases = [np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(-(-DIRECTIONS // size))]
    return np.concatenate(bases, 1) * math.sqrt(size)


class CollisionIndex:
    """The sorted arrays of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        length = np.linalg.norm(vectors, axis=1)
        self.reach = length.max()
        level = np.sqrt(np.maximum(self.reach ** 2 - length ** 2, 0))
        self.axes = directions(vectors.shape[1] + 1)
        places = (np.column_stack([vectors, level]) @ self.axes).T
        self.order = np.argsort(places, axis=1)
        self.sorted = np.take_along_axis(places, self.order, 1)

    def first_radius(self, scaled: np.ndarray, k: int, barred: np.ndarray) -> np.ndarray:
        """About the distance of the k-th nearest vector: that of the nearest
        in every k-th vector of the block."""
        products = scaled @ self.vectors[::k].T
        own = (barred >= 0) & (barred % k == 0)
        products[own, barred[own] // k] = -np.inf
        best = np.clip(products.max(1), -self.reach ** 2, 0.99 * self.reach ** 2)
        return np.sqrt(2 * (self.reach ** 2 - best))

    def search(self, queries: np.ndarray, k: int, barred: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, the places of its ``k`` nearest vectors
        (more, if equal) and their products; ``barred`` is the place of a
        vector that it can't find, or -1."""
        n, most, reach = len(self.vectors), math.floor((1 - SHARE) * len(self.sorted)), self.reach ** 2
        scaled = queries * (self.reach / np.linalg.norm(queries, axis=1))[:, None]
        centres = scaled @ self.axes[:-1]
        radius = self.first_radius(scaled, k, barred)
        # In how many arrays a vector lies outside the query's window.  Windows
        # take in most of an array, so this is less to count than collisions.
        missed = np.zeros((len(queries), n), np.int16)
        products = np.full((len(queries), n), -np.inf)
        begin = end = None
        active = np.arange(len(queries))
        while len(active):
            low, high = (np.stack([np.searchsorted(row, c) for row, c in zip(self.sorted, (
                centres[active] + sign * WIDTH * radius[active, None]).T)], 1) for sign in (-1, 1))
            done = np.zeros(len(active), bool)
            for i, q in enumerate(active.tolist()):
                if begin is None:
                    missed[q] = self.count(0, low[i]) + self.count(high[i], n)
                else:
                    missed[q] -= self.count(low[i], begin[i]) + self.count(end[i], high[i])
                # Beyond twice the reach all vectors are verified.
                last = radius[q] > 2 * self.reach
                often = np.flatnonzero(((missed[q] <= most) | last) & (products[q] == -np.inf))
                products[q, often] = self.vectors[often] @ scaled[q]
                if barred[q] >= 0:
                    products[q, barred[q]] = -np.inf
                done[i] = last or np.count_nonzero(products[q] >= reach - radius[q] ** 2 / 2) >= k
                if done[i]:
                    yield q, *self.best(queries[q], products[q], k)
            begin, end, active = low[~done], high[~done], active[~done]
            radius[active] *= GROWTH

    def count(self, begin: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """How often each vector lies between two places of the sorted arrays."""
        begin, end = np.broadcast_arrays(begin, end)
        inside = [row[a:b] for row, a, b in zip(self.order, begin.tolist(), end.tolist())]
        return np.bincount(np.concatenate(inside), minlength=len(self.vectors)).astype(np.int16)

    def best(self, query: np.ndarray, products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact products of the ``k`` largest and all equal to them."""
        found = np.flatnonzero(products > -np.inf)
        if len(found) > k:
            least = np.partition(products[found], -k)[-k]
            found = found[products[found] >= least - 1e-9 * self.reach ** 2]
        # Row by row, so that equal vectors have equal products.
        return found, (self.vectors[found] * query).sum(1)


def _search_block(rows: pa.Table, k: int) -> pa.Table:
    """The rows of one block and one lane of queries: ``id``, ``vector``, ``asks``."""
    ids, asks = rows["id"].to_numpy(), rows["asks"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    own, queries = ids[~asks], ids[asks]
    found = []
    if len(own) and len(queries):
        place = {v: i for i, v in enumerate(own.tolist())}
        barred = np.array([place.get(q, -1) for q in queries.tolist()])
        for q, places, products in CollisionIndex(vectors[~asks]).search(vectors[asks], k, barred):
            best = np.lexsort((own[places], -products))[:k]
            found.append((np.full(len(best), queries[q]), own[places[best]], products[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` vectors
    with the largest inner product with each query.  Both tables have the columns
    ``id``, unique within a table, and ``vector``."""
    blocks, lanes = (max(1, math.ceil(t.count() / size)) for t, size in ((vectors, BLOCK), (queries, LANE)))

    def dealt(table: DataFrame, own: tuple[str, int], other: tuple[str, int], asks: bool) -> DataFrame:
        return table.where(usable(F.col("vector"))).select(
            "id", "vector", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(own[1])).cast("int").alias(own[0]),
            F.explode(F.sequence(F.lit(0), F.lit(other[1] - 1))).alias(other[0]))

    block, lane = ("block", blocks), ("lane", lanes)
    rows = dealt(vectors, block, lane, False).unionByName(dealt(queries, lane, block, True))
    found = rows.groupBy("block", "lane", F.size("vector").alias("length")).applyInArrow(
        lambda group: _search_block(group, k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
