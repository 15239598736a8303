"""Clustering against a plain version in Python's whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from clicktrail.llm.centroid_clustering import Bisectors, cluster_vectors


def plain_clusters(vectors, k, rounds, scale):
    points = [(i, [math.floor(x * scale) for x in v]) for i, v in vectors]
    centroids = [p for _, p in sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())[:k]]

    def nearest(p):
        return min((sum((x - y) ** 2 for x, y in zip(p, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(p)[1] for _, p in points]
        centroids = [[sum(x) // own.count(j) for x in zip(*(p for (_, p), o in zip(points, own) if o == j))] or c
                     for j, c in enumerate(centroids)]
    return {(i, nearest(p)[1], nearest(p)[0]) for i, p in points}, centroids


@pytest.mark.parametrize("size", [1.0, 3e6, 4e9])
def test_clusters_equal_plain_version(spark, size):
    rng = np.random.default_rng(2)
    # The largest numbers differ little, so that their squares exceed 64 bits and their distances don't.
    vectors = [(i, (np.round(rng.standard_normal(4), 1) + (size if size > 1e9 else 0)) * (1 if size > 1e9 else size))
               for i in range(200)]
    vectors += [(200 + i, vectors[0][1]) for i in range(40)]
    broken = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4),
              (905, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, list(map(float, v)), 5) for i, v in vectors]
                                  + [(i, v, 5) for i, v in broken], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(table.repartition(3), k=7, rounds=3, dimensions=4)
    rows, centroids = plain_clusters(vectors, 7, 3, 64)
    assert found.centroids == centroids
    assert set(map(tuple, found.rows.collect())) == rows


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 2.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<float>")
    found = cluster_vectors(table, k=5, dimensions=2)
    assert len(found.centroids) == 3
    assert {tuple(r) for r in found.rows.collect()} == {(1, 0, 0), (None, 2, 0)}
    assert cluster_vectors(table.where("false"), dimensions=2).rows.count() == 0


def test_equal_distances_favour_the_smaller_number():
    planes = Bisectors([[4, 0], [0, 0], [2, 2], [0, 0]])
    assert planes.nearest(np.array([[2, 0], [0, 0], [1, 1], [9, 9]])).tolist() == [0, 1, 1, 2]
