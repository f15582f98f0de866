"""Exact search against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import mtree
from rillet.llm.mtree import nearest_vectors


@pytest.fixture(params=["true", "false"])
def coalesced(spark, request):
    """Small shuffles merged into one partition, as by default, or left apart as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, request.param)
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("rows", [3, 700])
def test_matches_all_products(spark, monkeypatch, rows, coalesced):
    monkeypatch.setattr(mtree, "PAGE_ROWS", 40)
    monkeypatch.setattr(mtree, "NODE_PAGES", 4)
    monkeypatch.setattr(mtree, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(rows)
    middle = rng.integers(-200, 200, (6, 8))
    vectors = middle[rng.integers(0, 6, rows)] + rng.integers(-9, 9, (rows, 8))
    vectors[rows // 3 :: 3] = vectors[0]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table += [(0, table[0][1]), (7, table[1][1])]
    odd = [(20, None), (30, [1.0, None] + [0.0] * 6), (40, [float("nan")] * 8), (50, [float("inf")] * 8), (None, [1.0] * 8)]
    docs = spark.createDataFrame(table + odd, "vec_id long, vector array<double>").selectExpr("*", "1 AS page", "2 AS score")
    got = [tuple(r) for r in nearest_vectors(docs, F.col("vec_id") % 10 == 0).collect()]
    expected = []
    for a, (query, x) in enumerate(table):
        if query % 10 == 0:
            scores = sorted((-int(np.dot(x, y)), i) for b, (i, y) in enumerate(table) if a != b)[:5]
            expected += [(query, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(got) == sorted(expected)


def test_products_that_floating_point_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = [[int(x) for x in v] for v in rng.integers(-(1 << 29), 1 << 29, (60, 8))]
    vectors += [[x + (k == 3) for k, x in enumerate(v)] for v in vectors[:20]]
    docs = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    expected = []
    for query in range(0, len(vectors), 10):
        products = [(-sum(a * b for a, b in zip(vectors[query], v, strict=True)), i) for i, v in enumerate(vectors) if i != query]
        expected += [(query, k + 1, i, -s) for k, (s, i) in enumerate(sorted(products)[:5])]
    assert sorted(tuple(r) for r in nearest_vectors(docs, F.col("vec_id") % 10 == 0).collect()) == expected


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, vector array<double>"), F.col("vec_id") % 10 == 0).collect() == []
