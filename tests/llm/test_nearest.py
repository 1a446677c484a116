"""Nearest vectors against all inner products."""

import math
import os

import numpy as np
import support

from strata.llm import nearest, queries


def _table(spark, vectors):
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id long, vector array<double>, block string, asks int").repartition(3)


def _all_products(vectors, k, ids):
    usable = {i: np.array(v) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in ids:
        if q in usable:
            near = [(-float((v * usable[q]).sum()), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            found[q] = [i for _, i in sorted(near)[:k]]
    return found


def _found(rows):
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append(r.id)
    return got


def test_odd_vectors_ties_and_few_candidates(spark):
    vectors = [[1.0, 0.0], [1.0, 0.0], [2.0, 0.0], None, [], [0.0, 0.0], [math.nan, 1.0], [None, 1.0], [math.inf, 0.0],
               [-1.0, 0.5], [1.0, 0.0], [1.0, 2.0, 3.0], [3.0, 2.0, 1.0], [5.0]]
    table = _table(spark, vectors)
    want = {q: ids for q, ids in _all_products(vectors, 3, range(len(vectors))).items() if ids}
    assert _found(nearest.nearest(table, table, 3).collect()) == want
    assert nearest.nearest(table.limit(0), table.limit(0), 3).collect() == []


def test_many_equal_vectors_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 90)
    monkeypatch.setattr(nearest, "LANE", 7)
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((400, 8)) * draw.uniform(0.5, 2, (400, 1))
    vectors[::3] = 5 * vectors[0]
    vectors = vectors.tolist()
    table = _table(spark, vectors)
    got = _found(nearest.nearest(table, table.where("id % 20 = 0"), 10).collect())
    want = _all_products(vectors, 10, range(0, 400, 20))
    assert got[0] == want[0] == list(range(3, 33, 3))
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 10 * len(want)


def test_recall_on_embeddings(spark):
    folder = support.data_dir("sf0.1")
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding").collect()
    ids = np.array([r.vec_id for r in rows])
    vectors = np.array([r.embedding for r in rows], float)
    got = {}
    for r in queries.nearest_vectors(spark, folder).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for q in ids[ids % 20 == 0].tolist():
        products = dict(zip(ids.tolist(), vectors @ vectors[ids == q][0]))
        del products[q]
        assert len(got[q]) == 20 and all(abs(products[i] - s) < 1e-12 for i, s in got[q].items())
        hits += len(set(sorted(products, key=lambda i: -products[i])[:20]) & set(got[q]))
    assert hits >= 0.95 * 20 * len(got)
