"""Clusters against plain rounds of assigning every vector, on made-up vectors."""

import hashlib
import math

import numpy as np

from parcelbook.llm import bounded_clusters
from parcelbook.llm.bounded_clusters import cluster_vectors


def _plain(rows, clusters, rounds):
    """Centroids, assignments and squared distances in Python's whole numbers."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            members = [whole[i] for i, (_, c) in nearest.items() if c == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return centroids, assign()


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=4) * 0.4 + rng.integers(-2, 3, 4)).tolist()) for i in range(700)]
    rows += [(700 + i, [0.5, 0.25 * (i % 3), 0.0, -0.25]) for i in range(40)]  # ties and repeats
    rows += [(900, [4e5, -4e5, 0.0, 1.0])]  # too large for exact doubles
    odd = [(1000, None), (1001, [1.0]), (1002, [1.0, None, 1.0, 1.0]), (1003, [float("nan")] * 4), (1004, [float("inf")] * 4), (1005, [1e30] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    for clusters, rounds in ((12, 5), (1, 2)):
        centroids, nearest = _plain(rows, clusters, rounds)
        got = cluster_vectors(table, clusters, rounds, size=4).collect()
        assert {r.vec_id: (r.distance, r.cluster) for r in got} == nearest and len(got) == len(rows)
        assert all(r.centroid == centroids[r.cluster] and r.inertia == sum(d for d, _ in nearest.values()) for r in got)
        assert all(r.cluster_inertia == sum(d for d, c in nearest.values() if c == r.cluster) for r in got)


def test_settled_vectors_are_not_compared_again(monkeypatch):
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.integers(0, 50, (200, 3)), rng.integers(1000, 1050, (200, 3))]).astype(np.int32)
    seen, distances = [], bounded_clusters._distances
    monkeypatch.setattr(bounded_clusters, "_distances", lambda x, c: seen.append(len(x)) or distances(x, c))
    heaps, centroids = [[], []], np.array([[0, 0, 0], [1000, 1000, 1000]])
    bounded_clusters._reassign(rows, heaps, centroids, np.zeros(2))
    moved = bounded_clusters._reassign(rows, heaps, centroids + 25, np.full(2, 2 * 25 * 3 ** 0.5))
    assert seen == [400] and not moved.any() and sorted(map(len, heaps)) == [200, 200]


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, cluster string, block int, label int"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [0.5, 1.0], "a", 1, 1), (7, [0.5, 1.0], None, None, None), (7, [0.5, 1.0], None, None, None)]
    got = cluster_vectors(spark.createDataFrame(rows, schema), clusters=2, size=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in got) == [(0, 0, 0), (7, 0, 0), (7, 0, 0)]
