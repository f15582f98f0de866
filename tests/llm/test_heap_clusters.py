"""Clusters against plain k-means on whole numbers."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import heap_clusters
from rillet.llm.heap_clusters import cluster_vectors, rescan


def expected(rows, clusters, rounds, dimensions, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, nearest(v)) for i, v in kept]
    sums = [sum(d for _, (d, k) in found if k == j) for j in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, k, d, sums[k], sum(sums), digests[k]) for i, (d, k) in found), key=str)


@pytest.mark.parametrize("count, size, block", [(900, 1.0, 64), (5, 1.0, 4096), (1, 1.0, 4096), (200, 20000.0, 50)])
def test_matches_plain_rounds(spark, monkeypatch, count, size, block):
    monkeypatch.setattr(heap_clusters, "BLOCK_ROWS", block)
    rng = np.random.default_rng(count)
    middle = rng.normal(0, size, (7, 6))
    vectors = (middle[rng.integers(0, 7, count)] + rng.normal(0, size / 4, (count, 6))).round(1).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (None, vectors[-1])]
    odd = [(-1, None), (-2, [1.0, None] * 3), (-3, [float("nan")] * 6), (-4, [float("-inf")] * 6), (-5, [1.0]), (-6, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").select("*", F.lit(1).alias("cluster"), F.lit(2).alias("moved"))
    got = cluster_vectors(table.repartition(3), clusters=8, rounds=3, dimensions=6, scale=4)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, 8, 3, 6, 4)


def test_only_expired_vectors_are_scanned_again(monkeypatch):
    rng = np.random.default_rng(3)
    centroids = rng.integers(-50, 50, (4, 5))
    vectors = centroids[rng.integers(0, 4, 500)] + rng.integers(-8, 8, (500, 5))
    order, gaps, sizes, moved = rescan(vectors, np.full(500, -np.inf), [500], centroids, [0.0] * 4)
    assert sum(sizes) == 500 and sorted(order) == list(range(500)) and sum(moved[5::6]) == 500
    scanned = []
    real = heap_clusters.squared_distances
    monkeypatch.setattr(heap_clusters, "squared_distances", lambda x, c: scanned.append(len(x)) or real(x, c))
    drift = float(np.median(gaps))
    again = rescan(vectors[order], gaps, sizes, centroids, [drift] * 4)
    assert scanned == [int((gaps <= drift).sum())]
    assert again[2] == sizes and not any(again[3])


def test_components_that_are_too_large_are_refused(spark):
    with pytest.raises(Exception, match="too large to cluster"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 1.0])], "vec_id long, vector array<double>"), dimensions=2).collect()


def test_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, vector array<double>")).collect() == []
