"""Clustering against a brute-force version, and the bounds against true distances."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from regatlas.llm.centroid_clusters import Simplex, cluster_vectors, nearest, starting_centroids, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string, apex string, distance string"


def _rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 2, (5, 6))
    points = np.vstack([c + rng.normal(0, .3, (40, 6)) for c in centres]).astype(np.float32)
    vectors = [p.tolist() for p in points] + [points[0].tolist()] * 30  # one vector is very common
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [0.0] * 5, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [0.0] * 6]
    rows = [(i, v, "c", "v", "a", "d") for i, v in enumerate(vectors + odd)]
    return rows + rows[:3]


def _cluster(rows: list[tuple], k: int, rounds: int) -> Counter:
    kept = [(r[0], [math.floor(256 * x) for x in r[1]]) for r in rows
            if r[1] and len(r[1]) == 6 and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        where = assign()
        for i in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, where) if c == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    where = assign()
    inertia = Counter()
    for d, c in where:
        inertia[c] += d
    return Counter((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                   for (i, _), (d, c) in zip(kept, where))


@pytest.mark.parametrize("k, rounds", [(7, 3), (1, 1), (400, 1)])
def test_clusters_match_brute_force(spark, k, rounds):
    rows = _rows()
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 6, 256)
    got = cluster_vectors(vectors, starting_centroids(vectors, k, seed=2), rounds).collect()
    assert Counter(map(tuple, got)) == _cluster(rows, k, rounds)


def test_nothing_to_cluster(spark):
    vectors = whole_vectors(spark.createDataFrame([(1, None, "", "", "", "")], SCHEMA), 6, 256)
    assert cluster_vectors(vectors, starting_centroids(vectors, 3, seed=2), 2).count() == 0


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(4)
    centres = rng.integers(-900, 900, (30, 64))
    vectors = centres[rng.integers(0, 30, 2000)] + rng.integers(-40, 41, (2000, 64))
    simplex = Simplex(np.vstack([centres, centres[:3]]), 12)
    a, b = simplex.apexes(vectors), simplex.apexes(centres)
    true = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    low = ((a[:, None] - b) ** 2).sum(axis=2)
    assert (low <= true + 1).all() and (true <= low + 4 * np.outer(a[:, -1], b[:, -1]) + 1).all()
    cluster, distance, compared = nearest(vectors, a, centres, b)
    assert (cluster == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()
    assert compared < 2 * len(vectors)  # of 30 centroids, hardly any but the nearest is left
