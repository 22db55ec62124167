"""Exact k-means against plain recounting, on random vectors made for the tests."""

import hashlib
import math
import random

import pytest

from tooltally.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(rows, clusters, rounds, size):
    """(id, cluster, distance, cluster inertia, inertia, centroid hash) by comparing all vectors with all centroids."""
    kept = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, _sha(f"3:{r[0]}"), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[near(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    placed = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, k, d in placed if k == n) for n in range(len(centroids))]
    return [(i, k, d, inertia[k], sum(inertia), _sha(",".join(map(str, centroids[k])))) for i, k, d in placed]


def _order(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("clusters, rounds, size, step", [(5, 10, 3, 1), (8, 3, 6, 64), (1, 2, 3, 8), (7, 0, 3, 8), (40, 4, 2, 1)])
def test_same_clusters_as_comparing_all(spark, clusters, rounds, size, step):
    pick = random.Random(clusters)
    # few distinct values: many equal distances, equal vectors and empty clusters
    rows = [(k, [pick.randint(-4 * step, 4 * step) / 8 / step for _ in range(size)]) for k in range(150)]
    rows += [(200, None), (201, []), (202, [0.5] * (size + 1)), (203, [None] * size), (204, [float("nan")] * size),
             (205, [math.inf] * size), (None, [0.25] * size), rows[0], rows[0]]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = cluster_vectors(frame, clusters, rounds, size)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert _order(map(tuple, got.collect())) == _order(_expected(rows, clusters, rounds, size))


def test_empty_table_and_very_large_components(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    huge = [(1, [3e38, -3e38]), (2, [131072.0, -131072.0])]
    got = cluster_vectors(spark.createDataFrame([(*r, "x", 1) for r in huge], SCHEMA), 1, 1, 2).collect()
    assert [(r.cluster, r.distance) for r in got] == [(0, 0), (0, 0)]
