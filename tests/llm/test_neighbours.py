"""Neighbour search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from cartflow.llm import neighbours


def brute_force(rows, k=10):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows])
    out = {}
    for i in ids[ids % 100 == 0]:
        away = np.sqrt(((vectors - vectors[ids == i][0]) ** 2).sum(1))
        out[int(i)] = [(int(ids[j]), float(away[j])) for j in np.lexsort((ids, away)) if ids[j] != i][:k]
    return out


def search(spark, rows):
    found = {}
    for r in sorted(neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_recall_on_random_directions(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SEGMENT", 2000)
    monkeypatch.setattr(neighbours, "BLOCK", 30)
    r = np.random.default_rng(0)
    vectors = r.normal(size=(6000, 64))
    vectors[100:400] = vectors[100]  # copies: ties go to the smaller id
    rows = list(enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32).astype(float).tolist()))
    expected, found = brute_force(rows), search(spark, rows)
    assert found.keys() == expected.keys()
    assert found[100] == expected[100]
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 10 for q in expected]) > 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (100, [1.0, 0.0]), (200, None)]
    assert search(spark, rows) == {0: [(100, 0.0), (1, 2**0.5)], 100: [(0, 0.0), (1, 2**0.5)]}
    assert search(spark, [(1, None)]) == {}
