"""Clusters against a plain computation with Python's own numbers, and odd vectors."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm.clustering import Curve, candidates, hilbert_positions, k_means, nearest

COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def plain_k_means(vectors, k, rounds):
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in order[:k]]

    def assign():
        away = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for _, p in points]
        return [(d.index(min(d)), min(d)) for d in away]

    for _ in range(rounds):
        cluster = [c for c, _ in assign()]
        for c in range(len(centroids)):
            own = [p for (_, p), at in zip(points, cluster) if at == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for at, d in found if at == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (c, d) in zip(points, found))


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, 6))
    rows = [(i, [float(x) for x in np.float32(centres[i % 5] + rng.normal(scale=0.3, size=6))]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # one vector many times
    rows += [rows[3]] * 2
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    found = k_means(table, k=4, rounds=6, length=6)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain_k_means(rows, 4, 6)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.25]), (2, [0.5, -0.25]), (3, None), (4, []), (5, [1.0]), (6, [1.0, nan]), (7, [inf, 0.0]),
            (8, [None, 1.0]), (9, [1e300, 0.0]), (None, [0.0, 0.0]), (10, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    found = k_means(table, k=8, length=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (2, 0), (10, 0)]
    assert {r.inertia for r in found} == {0}
    nothing = k_means(table.limit(0), length=2)
    assert nothing.columns == COLUMNS and nothing.count() == 0


def test_curve_visits_neighbours_in_turn():
    for bits, axes in ((4, 2), (2, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * axes), axis=-1).reshape(-1, axes)
        position = hilbert_positions(grid, bits)
        assert sorted(position) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_farther_centroids():
    rng = np.random.default_rng(2)
    points = rng.integers(-1000, 1000, (4000, 3))
    points = points[np.argsort(Curve.fit(points).positions(points))]
    centroids = rng.integers(-1000, 1000, (8, 3))
    centroids[7] = centroids[2]  # equal distances everywhere
    blocks = points.reshape(-1, 32, 3)
    possible = candidates(blocks.min(axis=1), blocks.max(axis=1), centroids)
    assert possible.mean() < 0.5
    narrow = nearest(points, np.repeat(possible, 32, axis=0), centroids)
    full = nearest(points, np.ones((len(points), 8), bool), centroids)
    assert (narrow[0] == full[0]).all() and (narrow[1] == full[1]).all()
