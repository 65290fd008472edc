"""Clusters against a plain version that measures every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tidemark.llm.centroids import LARGEST, ClusterSettings, SortedCentroids, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, components string"


@pytest.mark.parametrize("spread", [1, 3, 1000, LARGEST])
def test_sorted_lists_find_the_nearest(spread):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-spread, spread + 1, (17, 6))
    points = rng.integers(-spread, spread + 1, (500, 6))
    every = np.square(points[:, None] - centroids[None]).sum(axis=2)
    number, distance = SortedCentroids(centroids).nearest(points)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_clusters(rows, settings):
    kept = [(i, tuple(math.floor(settings.scale * x) for x in v)) for i, v in rows
            if v is not None and len(v) == settings.dimensions
            and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: hashlib.sha256(
        f"{settings.seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = [v for _, v in drawn[:settings.clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i)
                   for i, c in enumerate(centroids))

    for _ in range(settings.rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [tuple(sum(x) // len(m) for x in zip(*m, strict=True)) if m else c
                     for m, c in zip(members, centroids, strict=True)]
    return [(i, *nearest(v)[::-1], hashlib.sha256(",".join(map(
        str, centroids[nearest(v)[1]])).encode()).hexdigest()) for i, v in kept]


def test_clusters_equal_the_plain_version(spark):
    settings = ClusterSettings(clusters=7, dimensions=5, rounds=3)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((300, 5)), 1).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 4, [1.0] * 6, [1.0, None, 0.0, 0.0, 0.0],
           [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0]]
    rows = list(enumerate([*vectors, *odd])) + [(None, vectors[0]), (0, vectors[0])]
    table = spark.createDataFrame([(i, v, "clash", None) for i, v in rows], SCHEMA)
    found = cluster_vectors(table.repartition(4), settings).collect()
    expected = plain_clusters(rows, settings)
    key = lambda r: tuple((x is None, x or 0) for x in r[:3])
    assert sorted(((r["vec_id"], r["cluster"], r["distance"], r["centroid_sha256"])
                   for r in found), key=key) == sorted(expected, key=key)
    for r in found:
        assert r["inertia"] == sum(e[2] for e in expected)
        assert r["cluster_inertia"] == sum(e[2] for e in expected if e[1] == r["cluster"])


def test_few_or_no_vectors(spark):
    settings = ClusterSettings(clusters=4, dimensions=2)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), settings).count() == 0
    one = cluster_vectors(spark.createDataFrame([(1, [3e38, 0.5], "", "")], SCHEMA),
                          settings).collect()
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in one] == [(1, 0, 0)]
