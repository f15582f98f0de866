"""Exact Jaccard links inside groups of candidate sets, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import merged

#: Members and elements that one block holds, counted together.
BLOCK_WEIGHT = 1 << 19
MEMBER_WEIGHT = 256
#: Cells of the incidence matrix that are filled at once.
CELLS = 1 << 22
#: Groups of at most FEW sets are compared together, about TOGETHER sets at once.
FEW = 8
TOGETHER = 1 << 12


def verified_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links between sets of one group whose Jaccard similarity is at least ``similarity``.

    ``sets`` has id (long, unique), grp (long), copies (long) and elements (binary of sorted
    distinct 32-bit numbers). Returns a row per set and pair of blocks that links it: id, links
    (copies of the sets it is linked to) and low (the smallest id it
    reaches over links there, or its own). A large
    group is dealt into blocks, and each pair of blocks is one unit of work, so no task holds a
    whole group; pairs are counted where they are found and never become rows. Within a block, only
    sets that share one of their rarest elements, directly or through others, are compared."""
    weight = F.lit(MEMBER_WEIGHT) + F.octet_length("elements") / 4
    blocks = sets.groupBy("grp").agg(F.ceil(F.sum(weight) / BLOCK_WEIGHT).cast("int").alias("blocks"))
    dealt = sets.join(blocks, "grp").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "grp", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "id", "copies", "elements"
    )
    ordered = dealt.repartition("grp", "left", "right").sortWithinPartitions("grp", "left", "right")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small: list[pa.Table] = []
        rows = 0
        for group in runs(batches, ["grp", "left", "right"]):
            if group.num_rows > FEW or group["left"][0] != group["right"][0]:
                yield _links(group, similarity)
                continue
            small.append(group)
            rows += group.num_rows
            if rows >= TOGETHER:
                yield _links_of_few(pa.concat_tables(small), similarity)
                small, rows = [], 0
        if small:
            yield _links_of_few(pa.concat_tables(small), similarity)

    return ordered.mapInArrow(link, "id long, links long, low long")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key as a table, from batches sorted by it; holds one key at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        edges = [0, *change.tolist(), batch.num_rows]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _links_of_few(groups: pa.Table, similarity: float) -> pa.RecordBatch:
    """Links within each of many small groups or blocks, whose rows stand together."""
    grp, block, ids, copies = (groups[c].to_numpy() for c in ("grp", "block", "id", "copies"))
    sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in groups["elements"]]
    sizes = np.array([len(x) for x in sets], np.int64)
    near = [np.flatnonzero((grp[k:] == grp[:-k]) & (block[k:] == block[:-k])) for k in range(1, min(FEW, len(grp)))]
    a = np.concatenate([np.empty(0, np.int64), *near])
    b = a + np.repeat(np.arange(1, len(near) + 1), np.array([len(x) for x in near], np.int64))
    elements, start = np.concatenate(sets), np.cumsum(sizes) - sizes
    common = np.zeros(len(a), np.int64)
    for k in range(0, len(a), TOGETHER):
        both = np.stack([a[k : k + TOGETHER], b[k : k + TOGETHER]], axis=1).ravel()
        ends = np.cumsum(sizes[both])
        at = np.arange(ends[-1]) + np.repeat(start[both] - ends + sizes[both], sizes[both])
        pair = np.repeat(np.arange(len(both)) // 2, sizes[both]).astype(np.uint64)
        keys = np.sort(pair << np.uint64(32) | elements[at])
        twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)
        common[k : k + TOGETHER] = np.bincount(twice.astype(np.int64), minlength=len(both) // 2)
    linked = _alike(common, sizes[a] + sizes[b] - common, similarity)
    a, b = a[linked], b[linked]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    order = np.argsort(ids)
    rank = np.argsort(order)
    low = ids[order][merged(np.arange(len(ids)), rank[a], rank[b])][rank]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, links, low)], ["id", "links", "low"])


def _alike(common: np.ndarray, union: np.ndarray, similarity: float) -> np.ndarray:
    return common + 1e-9 * union >= similarity * union


def _links(group: pa.Table, similarity: float) -> pa.RecordBatch:
    ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
    sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in group["elements"]]
    left, right = group["left"][0].as_py(), group["right"][0].as_py()
    links, low = np.zeros(len(ids), np.int64), ids.copy()
    for family in _families(sets, similarity):
        held = [sets[k] for k in family]
        sizes = np.array([len(x) for x in held], np.int64)
        rows, columns = np.flatnonzero(block[family] == left), np.flatnonzero(block[family] == right)
        if not len(rows) or not len(columns):
            continue
        common = _common(held, rows, columns)
        linked = _alike(common, sizes[rows][:, None] + sizes[columns][None, :] - common, similarity)
        rows, columns = family[rows], family[columns]
        linked &= ids[rows][:, None] != ids[columns][None, :]
        low[rows], other = _lowest(linked, ids[rows], ids[columns])
        links[rows] = linked @ copies[columns]
        if left != right:
            low[columns], links[columns] = other, linked.T @ copies[rows]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, links, low)], ["id", "links", "low"])


def _families(sets: list[np.ndarray], similarity: float) -> list[np.ndarray]:
    """The rows of two or more sets that may be linked, directly or through others.

    Linked sets share so many elements that they also share one of their rarest: of a set's
    elements in a fixed order, those that can be missing from a linked set, and one more."""
    sizes = np.array([len(x) for x in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = number[np.lexsort((number, count[number], owner))]
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = (place <= sizes[owner] - np.ceil((similarity - 1e-6) * sizes[owner])) & (count[number] > 1)
    number, owner = number[rare], owner[rare]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    same = number[1:] == number[:-1]
    family = merged(np.arange(len(sets)), owner[1:][same], owner[:-1][same])
    order = np.argsort(family, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(family[order])) + 1)
    return [x for x in parts if len(x) > 1]


def _lowest(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches over links."""
    none = np.iinfo(np.int64).max
    while True:
        reached = np.minimum(rows, np.where(linked, columns[None, :], none).min(axis=1, initial=none))
        back = np.minimum(columns, np.where(linked, reached[:, None], none).min(axis=0, initial=none))
        if (reached == rows).all() and (back == columns).all():
            return rows, columns
        rows, columns = reached, back


def _common(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many elements each set of ``rows`` shares with each of ``columns``."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    new = np.concatenate([[True], elements[1:] != elements[:-1]])[: len(elements)]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    number, owner = number[shared], owner[shared]
    number = np.cumsum(np.concatenate([[True], number[1:] != number[:-1]])[: len(number)]) - 1
    common = np.zeros((len(rows), len(columns)), np.float32)
    width = max(1, CELLS // len(sets))
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [start, start + width])
        held = np.zeros((len(sets), min(width, int(number[-1]) + 1 - start)), np.float32)
        held[owner[a:b], number[a:b] - start] = 1
        common += held[rows] @ held[columns].T
    return common.astype(np.int64)
