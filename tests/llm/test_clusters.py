"""Clusters against a plain run over all vectors in Python's integers."""

import hashlib
import itertools
import math

import numpy as np
import pytest

from pagepulse.llm import clusters


def plain(rows, count, rounds, components):
    kept = [(k, [math.floor(64 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(axis) // len(g) for axis in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(k, *nearest(v)[::-1]) for k, v in kept]
    most = 2 ** 63 - 1
    sums = {c: sum(d for _, n, d in found if n == c) for c in {n for _, n, _ in found}}
    return sorted((k, c, min(d, most), min(sums[c], most), min(sum(sums.values()), most),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for k, c, d in found)


@pytest.mark.parametrize("huge", [False, True])
def test_clusters_equal_a_plain_run(spark, monkeypatch, huge):
    monkeypatch.setattr(clusters, "BLOCK", 16)
    random = np.random.default_rng(5)
    centres = random.normal(0, 9, (6, 4))
    rows = [(k, (centres[k % 6] + random.normal(0, 0.2 + k % 3, 4)).tolist()) for k in range(150)]
    rows += [(200 + k, rows[0][1]) for k in range(40)] + [rows[3], rows[3]]
    rows += [(300, None), (301, [1.0, None, 2.0, 3.0]), (302, [1.0, float("nan"), 2.0, 3.0]), (303, []),
             (304, [1.0, 2.0, float("-inf"), 3.0]), (305, [1.0] * 5)]
    if huge:
        rows += [(400, [3e8, -2e8, 1e7, 5.0]), (401, [-3e8, 2e8, 1e7, 5.0])]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, cluster long, id long")
    found = clusters.centroid_clusters(docs, count=5, components=4)
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 3, 4)


def test_few_and_no_vectors(spark):
    rows = [(k, [float(k), 0.5]) for k in range(3)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, clusters.centroid_clusters(docs, components=2).collect())) == plain(rows, 16, 3, 2)
    assert clusters.centroid_clusters(docs).collect() == []


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_touch(axes, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    place = clusters.hilbert_place(points, bits)
    assert sorted(place) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_far_centroids():
    centroids = np.array([[0, 0], [100, 0], [8, 9], [1000, 1000]])
    assert clusters.candidates(np.array([-1, -1]), np.array([2, 2]), centroids).tolist() == [0]
    assert clusters.candidates(np.array([0, 0]), np.array([9, 9]), centroids).tolist() == [0, 2]
