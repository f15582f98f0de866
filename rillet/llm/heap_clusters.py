"""Centroid clustering that rescans only vectors whose bound has run out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.store import stored, table

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
#: Vectors that share their heaps.
BLOCK_ROWS = 1 << 12
#: Share of a distance by which rounding may shift a bound.
MARGIN = 1e-9

_BLOCK = "vec_ids array<long>, vectors binary, gaps binary, sizes array<int>, moved array<long>"


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """Cluster vectors by ``rounds`` rounds of exact k-means on integer components floor(scale * x).

    ``vectors`` has vec_id (long) and vector (an array of numbers); other columns are ignored. The first centroids
    are the vectors with the smallest SHA-256 of ``1:<vec_id>``. Vectors go to the nearest centroid, ties to the
    smaller number; a new centroid is the floor of its vectors' mean, and an empty one stays.

    Returns vec_id, cluster (int), distance (squared, to the last centroid), cluster_inertia and inertia (the
    distances summed over the cluster and over all) and centroid_sha256 (of the centroid's components, joined by commas).

    Vectors lie in blocks with a heap for each cluster. A vector's key is by how much its second centroid was
    farther than its own when last scanned, plus how far centroids had drifted until then. Only
    vectors whose key the drift has reached are popped and scanned again, and only those that change
    their cluster alter the sums. Blocks are written after each round and never shuffled.

    Vectors that are null, have another length, or hold a null or non-finite component are left out. Repeated rows
    count each time; a null vec_id comes last among first centroids. With fewer vectors than ``clusters`` each
    begins a cluster. An empty table gives an empty result. Components of over 2^21 are refused with an error:
    their squared distances may not fit into a long."""
    kept = _whole_numbers(vectors, dimensions, scale)
    first = kept.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id")), 256).asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return kept.sparkSession.createDataFrame([], _result_schema())
    centroids = [list(r.vector) for r in first]
    sums = [[0] * (dimensions + 1) for _ in centroids]
    drift = [0.0] * len(centroids)
    blocks = _blocks(kept)
    for passed in range(rounds + 1):
        blocks = stored(_rescanned(blocks, centroids, drift), "clusters")
        if passed < rounds:
            for place, moved in blocks.select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col")).collect():
                sums[place // (dimensions + 1)][place % (dimensions + 1)] += moved
            means = [[s // total[-1] for s in total[:-1]] if total[-1] else old for total, old in zip(sums, centroids, strict=True)]
            drift = _drifted(drift, centroids, means)
            centroids = means
    return _assigned(blocks, centroids)


def _result_schema() -> str:
    return "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    doubles = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = doubles.where((F.size("vector") == dimensions) & finite)
    refused = F.raise_error(F.lit("a vector has a component that is too large to cluster")).cast("long")
    numbers = F.transform("vector", lambda x: F.when(F.abs(x) * scale <= 1 << 27, F.floor(x * scale)).otherwise(refused))
    return kept.select("vec_id", numbers.alias("vector"))


def _drifted(drift: list[float], old: list[list[int]], new: list[list[int]]) -> list[float]:
    """How far each gap may have shrunk: by its own centroid's way and the longest way of another one."""
    ways = [sum((x - y) ** 2 for x, y in zip(a, b, strict=True)) ** 0.5 * (1 + MARGIN) for a, b in zip(old, new, strict=True)]
    return [d + ways[i] + max([*ways[:i], *ways[i + 1 :]], default=0.0) for i, d in enumerate(drift)]


def _blocks(kept: DataFrame) -> DataFrame:
    """Vectors in blocks, all of them in one further heap of vectors that were never scanned."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
                yield _row(part["vec_id"].to_pylist(), vectors, np.full(part.num_rows, -np.inf), [part.num_rows], [])

    return kept.mapInArrow(pack, _BLOCK)


def _row(vec_ids: list, vectors: np.ndarray, gaps: np.ndarray, sizes: list[int], moved: list[int]) -> pa.RecordBatch:
    small = next(t for t in (np.int8, np.int16, np.int32) if (vectors.astype(t) == vectors).all())
    types = [pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    values = [vec_ids, vectors.astype(small).tobytes(), gaps.tobytes(), sizes, moved]
    names = ["vec_ids", "vectors", "gaps", "sizes", "moved"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)


def _vectors(block: dict, dimensions: int) -> np.ndarray:
    width = len(block["vectors"]) // (len(block["vec_ids"]) * dimensions)
    return np.frombuffer(block["vectors"], f"i{width}").reshape(-1, dimensions).astype(np.int64)


def _rescanned(blocks: DataFrame, centroids: list[list[int]], drift: list[float]) -> DataFrame:
    """Blocks after scanning the vectors whose keys the drift has reached."""
    points = np.array(centroids, np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                vectors = _vectors(block, points.shape[1])
                order, gaps, sizes, moved = rescan(vectors, np.frombuffer(block["gaps"]), block["sizes"], points, drift)
                yield _row([block["vec_ids"][i] for i in order], vectors[order], gaps, sizes, moved)

    return blocks.mapInArrow(scan, _BLOCK)


def rescan(vectors: np.ndarray, gaps: np.ndarray, sizes: list[int], centroids: np.ndarray, drift: list[float]):
    """Pop the vectors whose keys ``drift`` has reached, and push them with new keys.

    The rows of each heap follow each other in heap order; ``sizes`` has the heaps' lengths. With a single
    heap, its vectors belong to no cluster yet. Returns the new order of the rows, their keys, the heaps'
    lengths, and for each cluster the sum and number of vectors that it gained."""
    new = bool(np.isneginf(gaps).any())
    ends = np.cumsum(sizes).tolist()
    heaps = [list(zip(gaps[end - size : end].tolist(), range(end - size, end), strict=True)) for end, size in zip(ends, sizes, strict=True)]
    popped, left = [], []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[cluster]:
            popped.append(heappop(heap)[1])
            left.append(-1 if new else cluster)
    heaps += [[] for _ in range(len(centroids) - len(heaps))]
    moved = np.zeros((len(centroids), vectors.shape[1] + 1), np.int64)
    if popped:
        far = squared_distances(vectors[popped], centroids)
        nearest = far.argmin(axis=1)
        own = np.sqrt(far.min(axis=1))
        second = np.sqrt(np.partition(far, 1, axis=1)[:, 1]) if len(centroids) > 1 else np.inf
        keys = (1 - MARGIN) * (second + np.array(drift)[nearest]) - (1 + MARGIN) * own
        for key, cluster, row in zip(keys.tolist(), nearest.tolist(), popped, strict=True):
            heappush(heaps[cluster], (key, row))
        rows, left = np.array(popped), np.array(left)
        for cluster in range(len(centroids)):
            for members, sign in ((rows[nearest == cluster], 1), (rows[left == cluster], -1)):
                moved[cluster, :-1] += sign * vectors[members].sum(axis=0)
                moved[cluster, -1] += sign * len(members)
    order = [row for heap in heaps for _, row in heap]
    return order, np.array([key for heap in heaps for key, _ in heap]), [len(heap) for heap in heaps], moved.ravel().tolist()


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    if max(np.abs(vectors).max(), np.abs(centroids).max()) < 1 << 20 and vectors.shape[1] <= 1 << 10:
        # All sums stay below 2^53, so floating-point numbers hold them exactly.
        x, y = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _assigned(blocks: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """A row for each vector, with the sums over clusters."""
    points = np.array(centroids, np.int64)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                vectors = _vectors(block, points.shape[1])
                cluster = np.repeat(np.arange(len(points), dtype=np.int32), block["sizes"])
                distance = ((vectors - points[cluster]) ** 2).sum(axis=1)
                columns = [pa.array(block["vec_ids"], pa.int64()), pa.array(cluster), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    rows = blocks.select("vec_ids", "vectors", "sizes").mapInArrow(unpack, "vec_id long, cluster int, distance long")
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    summary = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    clusters = blocks.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = [c.split()[0] for c in _result_schema().split(", ")]
    return rows.join(F.broadcast(clusters), "cluster").select(*columns)


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(table(spark, base, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
