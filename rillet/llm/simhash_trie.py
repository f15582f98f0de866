"""SimHash near-duplicates: fingerprints of word shingles, joined by walking binary tries in pairs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import connected_components, merged
from rillet.llm.store import stored, table

SHINGLE_WORDS = 4
#: Differing bits at which two fingerprints are still linked.
ERRORS = 4
SEED = 42
#: Bytes of a text that are split into words at once.
PIECE_BYTES = 1 << 20
#: Fingerprints that a subtree holds on average; more of them are split over more bits.
SUBTREE_ROWS = 1 << 12
#: Fingerprints of one subtree that one task may hold; larger subtrees are dealt out.
TASK_ROWS = 1 << 15
#: Node pairs that are walked at once.
PAIRS = 1 << 18

_SPACE = re.compile(rb"[ \t-\r]")


def simhash_components(docs: DataFrame) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``ERRORS`` bits.

    ``docs`` has doc_id (long) and text; other columns are ignored. Returns one row per input
    row: doc_id, fingerprint (16 lower-case hex digits) and component_id (the smallest doc_id
    that it reaches over linked fingerprints, its own included).

    Linked fingerprints agree in all but ``ERRORS`` of any ``ERRORS`` + n blocks of bits. For every choice
    of n blocks, the fingerprints that agree there form a binary trie, which is joined with
    itself: pairs of nodes are walked down together, counting the bits in which they differ, and
    dropped once there are too many.

    Null and empty texts have the fingerprint 0 and are linked like any other. Rows with a null
    doc_id take part, and name a component only if it has no other id. Repeated rows are
    copies of each other. An empty table gives an empty result."""
    prints = stored(_fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct")
    groups = connected_components(stored(linked_fingerprints(distinct), "links"))
    members = distinct.join(groups, distinct.fingerprint == groups.id).select("fingerprint", "first_doc", "component")
    names = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    single = distinct.join(groups, distinct.fingerprint == groups.id, "left_anti").withColumnRenamed("first_doc", "component_id")
    named = members.join(names, "component").select("fingerprint", "component_id").unionByName(single)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return prints.join(named, "fingerprint").select("doc_id", digits, "component_id")


def fingerprint(text: bytes | memoryview) -> int:
    """The SimHash of a UTF-8 text as a signed number: a bit is set if it is set in the hashes of over half
    of the word shingles. Long texts are read in pieces."""
    ones, shingles = np.zeros(64, np.int64), 0
    words: list[bytes] = []
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE_BYTES)
        stop = space.start() if space else len(text)
        words = words[-SHINGLE_WORDS + 1 :] + bytes(text[start:stop]).lower().split()
        start = stop
        if len(words) >= SHINGLE_WORDS:
            shingles += len(words) - SHINGLE_WORDS + 1
            ones += _ones(words, SHINGLE_WORDS)
    if words and not shingles:
        shingles, ones = 1, _ones(words, len(words))
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def _ones(words: list[bytes], size: int) -> np.ndarray:
    """In how many hashes of shingles each bit is set, the highest bit first."""
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(stops[:-1] + 1).tolist()]
    hashes = [xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, stops[size - 1 :].tolist())]
    return np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def _fingerprints(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_buffer() for x in batch["text"])
            found = [fingerprint(memoryview(x)) if x else 0 for x in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.mapInArrow(sign, "doc_id long, fingerprint long")


def agreeing_bits(rows: int, errors: int = ERRORS, subtree_rows: int = SUBTREE_ROWS) -> list[int]:
    """Masks of bits such that two fingerprints with at most ``errors`` differing bits agree in
    all bits of some mask. More rows get longer masks, so that fewer of them agree by chance."""
    for blocks in range(errors + 1, errors + 5):
        bits = [set(b.tolist()) for b in np.array_split(np.arange(64), blocks)]
        chosen = list(combinations(bits, blocks - errors))
        if rows <= subtree_rows << min(sum(map(len, c)) for c in chosen):
            break
    return [sum(1 << bit for bit in set().union(*c)) for c in chosen]


def linked_fingerprints(distinct: DataFrame, masks: list[int] | None = None) -> DataFrame:
    """Links (a, b) that connect all values of the long column ``fingerprint`` that differ in at most
    ``ERRORS`` bits, directly or through others. ``distinct`` is a written table."""
    masks = masks or agreeing_bits(distinct.count())
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shared = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)])
    rows = distinct.select("fingerprint", F.inline(shared))
    sizes = rows.groupBy("mask", "shared").count().where(F.col("count") > TASK_ROWS)
    crowded = stored(sizes.select("mask", "shared", F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("parts")), "crowded")
    dealt = rows.join(crowded, ["mask", "shared"], "left").withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
    # Every two parts of a large subtree meet in some task.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    dealt = dealt.withColumn("other", F.explode(F.when(F.col("parts") > 1, others).otherwise(F.array(F.lit(-1)))))
    dealt = dealt.select("mask", "shared", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "fingerprint")
    keys = ["mask", "shared", "left", "right"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtree, prints in _whole_subtrees(batches, keys):
            lowest = join_tries(subtree, prints)
            linked = np.flatnonzero(lowest != np.arange(len(lowest)))
            found = [pa.array(prints[rows].view(np.int64)) for rows in (linked, lowest[linked])]
            yield pa.RecordBatch.from_arrays(found, ["a", "b"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, "a long, b long")


def _whole_subtrees(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbered subtrees and their fingerprints in ascending order, about ``TASK_ROWS`` rows at a time."""
    held = [np.zeros((0, len(keys) + 1), np.int64)]
    for batch in batches:
        columns = [batch[k].fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) for k in [*keys, "fingerprint"]]
        held.append(np.column_stack(columns))
        if sum(map(len, held)) > TASK_ROWS:
            rows = np.concatenate(held)
            last = np.flatnonzero((rows[:, :-1] != rows[-1, :-1]).any(axis=1))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield _numbered(rows[:cut])
            held = [rows[cut:]]
    rows = np.concatenate(held)
    if len(rows):
        yield _numbered(rows)


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)
    subtree = np.concatenate([[0], np.cumsum(new)])
    prints = rows[:, -1].astype(np.uint64)
    order = np.lexsort((prints, subtree))
    return subtree, prints[order]


def join_tries(subtree: np.ndarray, prints: np.ndarray, errors: int = ERRORS) -> np.ndarray:
    """For each fingerprint, the first row that it reaches over links within its subtree.

    A node is named by its first row and its depth. Rows are in order of subtree and fingerprint, so
    the rows of a node follow each other."""
    count = len(prints)
    nodes: dict[int, np.ndarray] = {}

    def ends(depth: int, first: np.ndarray) -> np.ndarray:
        """Where the nodes at ``depth`` that begin with the given rows end."""
        if depth not in nodes:
            high = prints >> np.uint64(64 - depth) if depth else np.zeros(count, np.uint64)
            new = (subtree[1:] != subtree[:-1]) | (high[1:] != high[:-1])
            nodes[depth] = np.concatenate([[0], np.flatnonzero(new) + 1, [count]])
        return nodes[depth][np.searchsorted(nodes[depth], first, side="right")]

    lowest = np.arange(count)
    changes = np.arange(count)
    ends(0, lowest[:0])
    roots = nodes[0][:-1]
    waiting = [(0, roots, roots, np.zeros(len(roots), np.int8))]
    while waiting:
        depth, left, right, differ = waiting.pop()
        if len(left) > PAIRS:
            half = len(left) // 2
            waiting += [(depth, left[part], right[part], differ[part]) for part in (slice(half, None), slice(half))]
            continue
        left_end, right_end = ends(depth, left), ends(depth, right)
        # What is linked already needs no further look.
        known = (changes[left_end - 1] == changes[left]) & (changes[right_end - 1] == changes[right]) & (lowest[left] == lowest[right])
        leaves = ~known & (left_end - left == 1) & (right_end - right == 1)
        near = leaves & (np.bitwise_count(prints[left] ^ prints[right]) <= errors)
        if near.any():
            lowest = merged(lowest, left[near], right[near])
            changes = np.concatenate([[0], np.cumsum(lowest[1:] != lowest[:-1])])
        inner = ~known & ~leaves
        if inner.any():
            pairs = _children(left[inner], right[inner], left_end[inner], right_end[inner], lambda first: ends(depth + 1, first))
            first, second = pairs[0], pairs[1]
            bit = np.uint64(63 - depth)
            differ = np.tile(differ[inner], 4)[pairs[2]] + (((prints[first] ^ prints[second]) >> bit) & np.uint64(1)).astype(np.int8)
            near = differ <= errors
            waiting.append((depth + 1, first[near], second[near], differ[near]))
    return lowest


def _children(left, right, left_end, right_end, ends) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of children of the paired nodes, and the place of each in four rounds of pairs."""
    left_second, right_second = ends(left), ends(right)
    split = [left_second < left_end, right_second < right_end]
    first = np.concatenate([left, left, left_second, left_second])
    second = np.concatenate([right, right_second, right, right_second])
    # A node that is paired with itself meets its other child once.
    there = np.concatenate([np.ones(len(left), bool), split[1], split[0] & (left != right), split[0] & split[1]])
    kept = np.flatnonzero(there)
    return first[kept], second[kept], kept


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash_components(table(spark, base, "documents"))
