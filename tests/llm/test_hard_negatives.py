"""Mining of hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, every=10):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in whole:
        if a % every:
            continue
        vector, label = whole[a]
        score = {i: sum(x * y for x, y in zip(vector, v, strict=True)) for i, (v, _) in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][1] == label][:5]:
            fits = [n for n in order if whole[n][1] != label and 50 * score[p] <= 100 * score[n] <= 95 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:3], 1)]
    return sorted(out)


def mine(spark, rows, every=10):
    return sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect())


def test_negatives_equal_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SEGMENT", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "HELD", 500)
    r = np.random.default_rng(3)
    vectors = r.normal(size=(400, 8)) + 0.7
    vectors[50:150] = vectors[50]  # copies: ties go to the smaller id
    rows = [(i, v, int(r.choice([0, 0, 1, 2])), "x") for i, v in enumerate(vectors.tolist())]
    expected = brute_force(rows)
    assert len(expected) > 400
    assert mine(spark, rows) == expected


@pytest.mark.parametrize("size", [1, 100, 20_000, 2**28])
def test_scores_are_exact_whatever_the_number_of_fields(size):
    r = np.random.default_rng(size)
    a, b = r.integers(-size, size + 1, (5, 7)), r.integers(-size, size + 1, (11, 7))
    assert hard_negatives.scores(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(v, w, strict=True)) for w in b] for v in a]


@pytest.mark.parametrize("scale", [1, 2**50])
def test_keys_order_scores_that_lie_close_or_far_apart(scale):
    found = np.array([[3, -7, 3, 0], [2, 2, 9, -1]]) * scale
    ranking = hard_negatives.Ranking(found)
    rows, values = ranking.read(np.sort(ranking.keys, axis=1)[:, ::-1])
    assert rows.tolist() == [[0, 2, 3, 1], [2, 0, 1, 3]]
    assert (values == np.take_along_axis(found, rows, axis=1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(10, None, 1, None), (20, [None, 1.0], 1, None), (30, [nan, 1.0], 1, None), (40, [1.0, inf], 1, None), (None, [1.0, 1.0], 1, None), (50, [1.0, 1.0], None, None), (60, [], 1, None), (70, [1.0, 1e300], 1, None), (80, [1.0], 1, None)]
    good = [(0, [1.0, 0.0], 1, "a"), (1, [1.0, 0.0], 1, "a"), (2, [0.9, 0.0], 2, "a"), (3, [0.5, -3.0], 2, "a"), (4, [0.4, 0.0], 2, "a"), (90, [0.0, 0.0], 3, "a")]
    expected = brute_force(good)
    assert [(a, p, n) for a, p, _, n, *_ in expected] == [(0, 1, 2), (0, 1, 3)]
    assert mine(spark, odd + good + good[:3]) == expected
    assert mine(spark, odd[:3]) == mine(spark, []) == []
