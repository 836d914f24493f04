"""Clusters of vectors against a plain version that compares every vector with every centroid."""

import hashlib
import math

import numpy as np

from tickerlake.llm import centroids


def plain_clusters(rows, size, scale, count, rounds, seed):
    kept = {i: [math.floor(scale * float(x)) for x in v] for i, v in rows
            if v is not None and len(v) == size and all(
                x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [kept[i] for i in first[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centres[k] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (nearest(v)[1], nearest(v)[0], centres[nearest(v)[1]]) for i, v in kept.items()}


def test_clusters_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(i % 4, 0.4, 5).round(3)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]          # a hot vector
    rows += [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0, None, 1.0, 1.0, 1.0]),
             (2004, [math.nan] * 5), (2005, [math.inf] * 5), (2006, [-0.0001] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = centroids.clusters(df, count=6, rounds=4, size=5, scale=100, seed=9).collect()
    want = plain_clusters(rows, 5, 100, 6, 4, 9)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want
    for r in got:
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d, _ in want.values())


def test_nearest_takes_the_smallest_of_equally_near_centroids():
    rng = np.random.default_rng(1)
    for k in (1, 2, 9):
        centres = rng.integers(-2, 3, (k, 2))                    # many ties, some centroids equal
        points = rng.integers(-3, 4, (500, 2))
        every = ((points[:, None] - centres) ** 2).sum(axis=2)
        cluster, distance = centroids.nearest(points, centres)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, cluster string"
    assert centroids.clusters(spark.createDataFrame([], schema)).count() == 0
    one = spark.createDataFrame([(None, [0.5] * 64, "x"), (None, [0.5] * 64, "x")], schema)
    assert [r.distance for r in centroids.clusters(one).collect()] == [0, 0]
