"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.store import stored

#: Edges that one task may hold; a graph with no more of them left is finished there.
TASK_EDGES = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex that has an edge: (id, component), both long.

    ``edges`` has the long columns ``a`` and ``b``. The component is its smallest vertex. Each
    round hangs the neighbours of a vertex below the smallest of them, first the larger
    ones and then the smaller ones; edges never grow in number and end as stars. Once ``TASK_EDGES`` or fewer
    are left, one task finishes them. Edges from a vertex to itself and repeated edges do no harm."""
    edges = stored(_downwards(edges), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if mark[0] <= TASK_EDGES:
            edges = stored(edges.coalesce(1).mapInArrow(_stars, "a long, b long"), "stars")
            break
        if mark == before:
            break
        before = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = _downwards(hung)
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        below = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_downwards(below.unionByName(lowest.select("a", F.col("low").alias("b")))), "edges")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _downwards(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller vertex."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An edge from each vertex to the smallest one of its component."""
    table = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    vertices, places = np.unique(np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]), return_inverse=True)
    lowest = merged(np.arange(len(vertices)), *np.split(places, 2))
    rest = np.flatnonzero(lowest != np.arange(len(vertices)))
    yield pa.RecordBatch.from_arrays([pa.array(vertices[rest]), pa.array(vertices[lowest[rest]])], ["a", "b"])


def merged(lowest: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``lowest``, the smallest row of each row's component, after linking the rows ``a`` with the rows ``b``."""
    lowest = lowest.copy()
    while True:
        x, y = lowest[a], lowest[b]
        apart = x != y
        if not apart.any():
            return lowest
        np.minimum.at(lowest, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
