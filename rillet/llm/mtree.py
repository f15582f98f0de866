"""Exact nearest vectors by inner product, through pages of a metric tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.set_links import runs
from rillet.llm.store import stored, table

#: Vectors of a page, pages of a node and queries that are searched together, on average.
PAGE_ROWS = 512
NODE_PAGES = 16
BLOCK_QUERIES = 512
#: Pages form around at most so many routing vectors; a crowded one has several pages.
MOST_ROUTES = 1024
#: Bounds are loosened by this share, so that rounding never hides a vector.
ROUNDING = 1e-9

_PAGE = "page long, center binary, radius double, ids binary, places binary, distances binary, vectors binary"


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds.

    ``rows`` has vec_id (long) and vector (array of numbers, all of one length); ``is_query`` may use vec_id.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.

    Vectors are dealt to pages around routing vectors. A page knows its centre and covering
    radius, and each vector's distance from the centre, its parent. A query visits the pages of
    a node from the highest bound down: no product with a vector can exceed that with the
    centre plus the query's length times the distance. Pages and vectors whose bound lies below
    the k-th score so far are never compared. The result is exact for whole numbers whose products fit into
    a long; from 2**53 on, where floating point would round them, products are worked out in integers.

    Rows without a vec_id, and vectors that are null or hold null, NaN or infinite numbers, take no part. A row isn't
    its own neighbour, but a repeated row is. With fewer than ``k`` others all are returned. An
    empty table gives an empty result."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    pages = stored(_pages(rows), "pages")
    total, queries = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, nodes = -(-queries // BLOCK_QUERIES) or 1, -(-total // (PAGE_ROWS * NODE_PAGES)) or 1
    asked = rows.where("asked").select("vec_id").distinct()
    asked = _members(pages).join(asked, "vec_id").withColumn("block", F.pmod(F.xxhash64("place"), F.lit(blocks)))
    asked = asked.withColumn("node", F.explode(F.sequence(F.lit(0), F.lit(nodes - 1))))
    held = pages.withColumn("node", F.col("page") % nodes).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return _search(own, queries, k)

    # Keys of different types would be dealt to different partitions and never meet.
    held, asked = (side.withColumns({c: F.col(c).cast("long") for c in ("node", "block")}) for side in (held, asked))
    found = held.groupBy("node", "block").cogroup(asked.groupBy("node", "block"))
    found = found.applyInPandas(search, "place long, query_id long, vec_id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))), 1, k)
    best = found.groupBy("place", "query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
    return best.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.down")).alias("score"))


def _pages(rows: DataFrame) -> DataFrame:
    """Vectors in pages, the farthest from the centre first."""
    total = rows.count()
    routes = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(min(MOST_ROUTES, total // PAGE_ROWS + 1)).toArrow()
    centers = np.array(routes["vector"].to_pylist() or [[]], float)
    lengths = (centers * centers).sum(axis=1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                vectors = part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
                near = (lengths - 2 * vectors @ centers.T).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(near, pa.int64())], ["vec_id", "vector", "route"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["page"]):
            vectors = np.array(group["vector"].to_pylist(), float)
            center = vectors.mean(axis=0)
            distance = np.sqrt(((vectors - center) ** 2).sum(axis=1))
            order = np.argsort(-distance, kind="stable")
            page = group["page"][0].as_py()
            places = (page << 24) + np.arange(len(order))
            arrays = (group["vec_id"].to_numpy()[order], places, distance[order], vectors[order])
            row = {"page": page, "center": center.tobytes(), "radius": float(distance.max())}
            row |= {n: a.tobytes() for n, a in zip(("ids", "places", "distances", "vectors"), arrays, strict=True)}
            yield pa.RecordBatch.from_pylist([row])

    routed = rows.select("vec_id", "vector").mapInArrow(route, "vec_id long, vector array<double>, route long")
    crowds = routed.groupBy("route").agg(F.ceil(F.count("*") / PAGE_ROWS).alias("parts"))
    dealt = routed.join(crowds, "route").withColumn("page", F.col("route") * (1 << 24) + F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    return dealt.select("page", "vec_id", "vector").repartition("page").sortWithinPartitions("page").mapInArrow(build, _PAGE)


def _members(pages: DataFrame) -> DataFrame:
    """The vectors of the pages, a row each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, places = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["places"], np.int64)
                vectors = [x.tobytes() for x in np.frombuffer(row["vectors"]).reshape(len(ids), -1)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(places), pa.array(vectors, pa.binary())], ["vec_id", "place", "vector"])

    return pages.mapInArrow(read, "vec_id long, place long, vector binary")


def _search(pages: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best-first search of a node's pages, for all queries of a block side by side."""
    empty = pd.DataFrame({c: np.empty(0, np.int64) for c in ("place", "query_id", "vec_id", "score")})
    if pages.empty or queries.empty:
        return empty
    asked = np.stack([np.frombuffer(x) for x in queries["vector"]])
    own = queries["place"].to_numpy()
    size = np.sqrt((asked * asked).sum(axis=1))
    to_center = asked @ np.stack([np.frombuffer(x) for x in pages["center"]]).T
    center_size = np.array([np.linalg.norm(np.frombuffer(x)) for x in pages["center"]])
    largest = size[:, None] * (center_size + pages["radius"].to_numpy())
    slack = ROUNDING * (largest + 1)
    bounds = to_center + size[:, None] * pages["radius"].to_numpy() + slack
    order = np.argsort(-bounds, axis=1)
    kind, none = (float, -np.inf) if largest.max() < 2**53 else (np.int64, -np.iinfo(np.int64).max)
    asked = asked.astype(kind)
    scores = np.full((len(asked), k), none, kind)
    ids = np.full((len(asked), k), np.iinfo(np.int64).max)
    read = [[np.frombuffer(p[c], t) for c, t in (("ids", np.int64), ("places", np.int64), ("distances", float), ("vectors", float))] for p in pages.to_dict("records")]
    for step in range(len(pages)):
        for page in np.unique(order[:, step]):
            here = np.flatnonzero((order[:, step] == page) & (bounds[np.arange(len(asked)), page] >= scores[:, -1]))
            if not len(here):
                continue
            members, places, distances, vectors = read[page]
            least = (scores[here, -1] - to_center[here, page] - slack[here, page]) / np.maximum(size[here], 1e-300)
            reach = int(np.searchsorted(-distances, -least.min(), "right"))
            products = asked[here] @ vectors.reshape(len(members), -1)[:reach].astype(kind, copy=False).T
            products[own[here][:, None] == places[None, :reach]] = none
            for row, found in zip(here, products, strict=True):
                hits = np.flatnonzero((found >= scores[row, -1]) & (found > none))
                if len(hits):
                    s, i = np.append(scores[row], found[hits]), np.append(ids[row], members[hits])
                    best = np.lexsort((i, -s))[:k]
                    scores[row], ids[row] = s[best], i[best]
    row, rank = np.nonzero(scores > none)
    return pd.DataFrame(
        {"place": own[row], "query_id": queries["vec_id"].to_numpy()[row], "vec_id": ids[row, rank], "score": scores[row, rank].astype(np.int64)}
    )


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, with components in steps of 1/256."""
    rows = table(spark, base, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(F.coalesce(sound, F.lit(False))).select("vec_id", steps.alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
