"""Clusters of made-up vectors against distances to every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from shoplake.llm import clusters
from shoplake.session import run_folder


def test_tree_search_equals_a_full_search():
    draw = np.random.default_rng(1)
    for spread in (3, 40):  # a small spread makes ties and equal centroids
        centroids = draw.integers(-spread, spread, (40, 3))
        vectors = draw.integers(-spread, spread, (2_000, 3))
        away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, distance = clusters.Tree(centroids).nearest(vectors)
        assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(i % 3, 0.2, 4).tolist(), "x") for i in range(300)]
    odd = [(900, None, ""), (901, [1.0], ""), (902, [1.0, None, 0.0, 0.0], ""), (903, [math.nan, 0.0, 0.0, 0.0], ""), (904, [math.inf, 0.0, 0.0, 0.0], "")]
    df = spark.createDataFrame(rows + odd + rows[:1], "id long, vector array<double>, cluster string")
    found = clusters.cluster_vectors(df, "id", "vector", 4, run_folder(spark, "clusters"), clusters=5).collect()

    whole = rows + rows[:1]
    values = np.array([[math.floor(256 * x) for x in v] for _, v, _ in whole])
    first = sorted(range(len(whole)), key=lambda i: hashlib.sha256(f"2:{whole[i][0]}".encode()).hexdigest())[:5]
    centroids = values[first]
    for turn in range(6):
        away = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        if turn < 5:
            centroids = np.array([values[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(5)])
    least = away.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = [(i, c, d, least[nearest == c].sum(), least.sum(), digests[c]) for (i, _, _), c, d in zip(whole, nearest, least)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (None, [0.5, 0.5])], "id long, vector array<float>")
    found = clusters.cluster_vectors(df, "id", "vector", 2, run_folder(spark, "clusters")).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in found] == [(0, 0, 0)] * 2
    assert clusters.cluster_vectors(df.limit(0), "id", "vector", 2, run_folder(spark, "clusters")).count() == 0
