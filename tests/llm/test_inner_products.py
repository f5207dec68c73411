"""Highest inner products against all products in Python's integers."""

import math

import numpy as np
import pytest

from pagepulse.llm import inner_products


def plain(rows, count):
    whole = {(k, tuple(math.floor(64 * x) for x in v)) for k, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for k, v in whole:
        if k % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != k)[:count]
            found += [(k, r, j, min(-s, 2 ** 63 - 1)) for r, (s, j) in enumerate(scores, 1)]
    return sorted(found)


def search(spark, rows, count=7):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, rank long, tile long")
    return sorted(map(tuple, inner_products.highest_products(docs, "vec_id % 5 = 0", count).collect()))


@pytest.mark.parametrize("kind", ["mixed", "short tail", "huge"])
def test_products_equal_all_pairs(spark, monkeypatch, kind):
    for name, value in (("TILE", 60), ("STEP", 16), ("QUERIES", 20)):
        monkeypatch.setattr(inner_products, name, value)
    random = np.random.default_rng(4)
    lengths = random.exponential(1, 260) if kind == "mixed" else np.r_[np.full(30, 50), np.full(230, 0.1)]
    rows = [(k, (random.normal(size=8) * lengths[k] * [5, 3, 1, 1, 1, .1, .1, .1]).tolist()) for k in range(260)]
    rows += [(300 + k, rows[0][1]) for k in range(40)] + [rows[5], rows[5]] + [(400 + k, [0.0] * 8) for k in range(30)]
    rows += [(500, None), (505, [1.0, None]), (510, [float("nan")] * 8), (515, [float("inf")] * 8), (520, []), (525, [9.0, 2.0])]
    if kind == "huge":
        rows += [(600, [3e7] * 8), (601, [2e7] * 7 + [-1e7])]
    assert search(spark, rows) == plain(rows, 7)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (5, [0.5, 0.5])]
    assert search(spark, rows) == plain(rows, 7) and len(plain(rows, 7)) == 4
    assert search(spark, rows[:1]) == search(spark, []) == []


def test_short_vectors_are_not_compared():
    queries = np.array([[10, 0], [0, 10]])
    state = inner_products.Search(np.array([1, 2]), queries, np.array([500, 500]), np.eye(2), 1)
    assert not state.look_at(np.array([7]), np.array([[20, 20]]), np.array([28.3]))
    assert state.look_at(np.array([8]), np.array([[60, 1]]), np.array([60.1]))
    assert (state.found.tolist(), state.scores.tolist(), state.lowest.tolist()) == ([8], [600], [600, 500])
