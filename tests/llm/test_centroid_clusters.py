"""Clusters by bisector tournament against plain distances over all pairs.  All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from shelfcast.llm import centroid_clusters


def by_distance(vectors, centroids):
    """The nearest centroid by computing every squared distance; ties to the smaller number."""
    return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for v in vectors]


def test_tournament_finds_the_nearest_and_breaks_ties_down():
    pick = np.random.default_rng(1)
    vectors = pick.integers(-6, 7, (3000, 3))
    centroids = np.concatenate([pick.integers(-6, 7, (9, 3)), [[0, 0, 0], [0, 0, 0]]])  # two alike
    winner = centroid_clusters.nearest(vectors, centroid_clusters.bisectors(centroids))
    assert [j for _, j in by_distance(vectors.tolist(), centroids.tolist())] == winner.tolist()
    one = centroids[:1]
    assert not centroid_clusters.nearest(vectors, centroid_clusters.bisectors(one)).any()


def expected_clusters(rows, k, rounds):
    kept = []
    for i, x in rows:
        if x is not None and len(x) == 64 and all(c is not None and math.isfinite(c) for c in x):
            kept.append((i, [math.floor(256 * c) for c in x]))
    digest = lambda i: "~" if i is None else hashlib.sha256(f"2:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:k]]
    for _ in range(rounds):
        home = [j for _, j in by_distance([v for _, v in kept], centroids)]
        for j in range(len(centroids)):
            own = [v for (_, v), h in zip(kept, home) if h == j]
            if own:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    found = by_distance([v for _, v in kept], centroids)
    inertia = [sum(d for d, h in found if h == j) for j in range(len(centroids))]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, j, d, inertia[j], sum(inertia), sha[j]) for (i, _), (d, j) in zip(kept, found)]


@pytest.mark.parametrize("count", [0, 5, 400])
def test_embedding_clusters_equal_brute_force(spark, scratch, count):
    pick = random.Random(count)
    rows = [(i, [pick.gauss(i % 3, 1) for _ in range(64)]) for i in range(count)]
    if count:
        odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 63 + [None]), (904, [float("nan")] + [1.0] * 63)]
        rows += odd + [(905, [float("-inf")] + [0.0] * 63), (None, [0.5] * 64), rows[0], rows[0]]
    table = spark.createDataFrame([(i, x, 7) for i, x in rows], "vec_id bigint, embedding array<float>, cluster int")
    table.repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    stored = [(r.vec_id, r.embedding) for r in table.collect()]
    found = [tuple(r) for r in centroid_clusters.embedding_clusters(spark, scratch, k=12).collect()]
    assert sorted(found, key=str) == sorted(expected_clusters(stored, 12, 5), key=str)
