"""Clusters against plain arithmetic over all vectors."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from obitus.llm.clustering import cluster_vectors


def expected(rows, clusters, rounds, dimensions, scale):
    kept = [
        (key, [math.floor(scale * x) for x in vector]) for key, vector in rows
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, vector in kept:
            members[nearest(vector)[1]].append(vector)
        for k, vectors in members.items():
            centroids[k] = [sum(column) // len(vectors) for column in zip(*vectors)]
    found = [(key, *reversed(nearest(vector))) for key, vector in kept]
    inertia = defaultdict(int)
    for _, k, distance in found:
        inertia[k] += distance
    return [(key, k, distance, inertia[k], sum(inertia.values()), centroids[k]) for key, k, distance in found]


def test_clusters_match_plain_arithmetic(spark):
    draw = np.random.default_rng(1)
    rows = [(k, draw.normal(k % 4, 0.4, 3).tolist()) for k in range(200)]
    rows += [(5, rows[5][1]), (7, rows[8][1]), (None, [1.0, 1.0, 1.0]), (300, [1e5, -1e5, 0.0]), (301, None), (302, []),
             (303, [1.0, 2.0]), (304, [1.0, None, 2.0]), (305, [1.0, math.nan, 2.0]), (306, [1.0, math.inf, 2.0])]
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<double>, cluster string")
    got = [tuple(row) for row in cluster_vectors(df, clusters=5, rounds=3, dimensions=3).collect()]
    want = expected(rows, 5, 3, 3, 64)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_equal_vectors_leave_centroids_empty(spark):
    df = spark.createDataFrame([(k, [0.5, 0.5]) for k in range(6)], "vec_id long, embedding array<float>")
    rows = cluster_vectors(df, clusters=3, dimensions=2).collect()
    assert len(rows) == 6 and {(r.cluster, r.distance, r.inertia) for r in rows} == {(0, 0, 0)}


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster_vectors(df).count() == 0


def test_components_beyond_the_bound_are_refused(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="must stay within"):
        cluster_vectors(df, dimensions=2).count()
