"""Components of random graphs, finished in one task or in rounds of the whole graph."""

import random

import pytest

from rillet.llm import components


@pytest.mark.parametrize("task_edges", [0, 300, 1 << 20])
def test_matches_search(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(8)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(250)]
    edges += [(k, k + 1) for k in range(1000, 1200)] + [(5000, k) for k in range(4000, 4100)] + [(7, 7), edges[0]]
    lowest = {v: v for edge in edges for v in edge}
    while any(lowest[a] != lowest[b] for a, b in edges):
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    loops = {v for v in lowest if all(a == b for a, b in edges if v in (a, b))}
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(tuple(r) for r in got) == sorted((v, low) for v, low in lowest.items() if v not in loops)


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
