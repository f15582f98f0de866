"""Passages that several documents share, found paragraph by paragraph with banded MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.llm.components import connected_components
from rillet.llm.set_links import verified_links
from rillet.llm.store import stored, table

SIMILARITY = 0.8
RECALL = 0.995
#: A shorter line is not compared.
PARAGRAPH_WORDS = 12
#: Every run of STRIDE words holds the start of a stretch of STRETCH words, so a passage of 48
#: words or more holds a whole stretch wherever it stands in a paragraph.
STRETCH = 24
STRIDE = 24
#: A passage can go on for at most this many words beyond the last stretch or line found in it;
#: otherwise it would hold another stretch.
BEYOND = STRETCH + STRIDE - 2

_UNITS = "doc_id long, owner long, digest long, begin int, finish int, bands array<long>"


def tuned_bands(similarity: float, recall: float, rows: int = 2) -> int:
    """The fewest bands of ``rows`` labels at which similar paragraphs collide with the recall."""
    bands = 1
    while 1 - (1 - similarity**rows) ** bands < recall:
        bands += 1
    return bands


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Passages that occur in more than one document, exactly or nearly.

    ``docs`` has doc_id (long) and text; other columns are ignored. Returns doc_id, begin and
    finish (the passage's words, counted from 0, end exclusive), passage_id, removed (false where
    the first document, by doc_id, has it) and passage_ids. All occurrences of a passage have
    its id in passage_ids, which lists, in order, all that were joined into the row; passage_id
    is the first of them.

    Paragraphs are lines of at least ``PARAGRAPH_WORDS`` words. Those that collide in a MinHash
    band are compared by exact Jaccard similarity of their five-word shingles, and linked ones
    form classes. A passage within longer paragraphs is found by stretches of ``STRETCH`` words
    that begin where the words themselves decide, and so at the same place in each copy.
    Neighbouring finds of one document are joined and followed word by word, in both directions,
    to where the text parts from the first document that has the same words. Finds with a
    single other word between them are one passage with an edited word.

    Null and empty texts hold nothing. Rows with equal doc_id and text are one document; rows
    without a doc_id take part. An empty table gives an empty result."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("owner", F.xxhash64("doc_id", "text"))
    units = stored(rows.mapInArrow(_units(tuned_bands(similarity, recall)), _UNITS), "units")
    lines = units.where("size(bands) > 0").groupBy("digest").agg(F.min("owner").alias("owner"), F.any_value("bands").alias("bands"))
    groups = connected_components(_collisions(lines)).withColumnRenamed("component", "grp")
    groups = stored(groups.join(lines.select(F.col("digest").alias("id"), "owner"), "id"), "groups")
    held = rows.join(groups.select("owner").distinct(), "owner", "left_semi")
    sets = held.mapInArrow(_line_sets, "id long, elements binary").join(groups.select("id", "grp"), "id")
    links = stored(verified_links(sets.dropDuplicates(["id"]).withColumn("copies", F.lit(1).cast("long")), similarity), "links")
    linked = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("id", "digest")
    # Most units stand in one document only: they are left out before anything else is worked out for them.
    ends = [F.min("owner").alias("low"), F.max("owner").alias("high")]
    wanted = units.groupBy("digest").agg(*ends).where("low < high").select("digest").unionByName(linked.select("digest"))
    picked = stored(units.drop("bands").join(wanted, "digest", "left_semi"), "picked")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "owner", "begin")
    known = picked.groupBy("digest").agg(F.min(first).alias("first"), *ends).join(linked, "digest", "left")
    known = known.withColumn("passage_id", F.coalesce("component", "digest"))
    classes = known.groupBy("passage_id").agg(F.min("first").alias("first"), F.min("low").alias("low"), F.max("high").alias("high"))
    classes = classes.where("low < high").select("passage_id", F.col("first.owner").alias("keeper"))
    repeated = stored(known.select("digest", "passage_id", F.col("first").alias("home")).join(classes, "passage_id"), "repeated")
    found = picked.join(repeated, "digest").withColumn("removed", F.col("owner") != F.col("keeper"))
    find = F.struct("begin", "finish", "passage_id", "home", "keeper")
    span = [F.min("begin").alias("begin"), F.max("finish").alias("finish")]
    ids = F.sort_array(F.collect_set("passage_id")).alias("passage_ids")
    spans = _runs(found).agg(*span, ids, F.min_by(find, "begin").alias("left"), F.max_by(find, "finish").alias("right"))
    spans = stored(spans, "spans")
    parts = spans.select(_PART).unionByName(_continued(rows, spans))
    ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("passage_ids")))).alias("passage_ids")
    whole = _inner_joined(_runs(parts, between=1).agg(*span, ids)).agg(F.max("finish").alias("finish"), ids)
    return whole.select("doc_id", "begin", "finish", F.col("passage_ids")[0].alias("passage_id"), "removed", "passage_ids")


_PART = ["doc_id", "owner", "removed", "begin", "finish", "passage_ids"]


def _runs(found: DataFrame, between: int = 0) -> GroupedData:
    """Finds of one document grouped by runs that overlap, touch or have up to ``between`` words
    between them."""
    before = Window.partitionBy("doc_id", "owner", "removed").orderBy("begin", "finish")
    reach = F.max("finish").over(before.rowsBetween(Window.unboundedPreceding, -1))
    marked = found.withColumn("opens", F.coalesce(reach + between < F.col("begin"), F.lit(True)).cast("int"))
    marked = marked.withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return marked.groupBy("doc_id", "owner", "removed", "run")


def _inner_joined(spans: DataFrame) -> GroupedData:
    """Spans grouped so that one kept here but inside a removed one belongs to that: an earlier
    document has all of it, though not cut into the same stretches."""
    before = Window.partitionBy("doc_id", "owner").orderBy("begin", F.col("removed").desc())
    around = F.last(F.when(F.col("removed"), F.struct("begin", "finish")), ignorenulls=True)
    around = around.over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = spans.withColumn("around", around)
    inner = F.coalesce(F.col("around.finish") >= F.col("finish"), F.lit(False))
    begin = F.when(inner, F.col("around.begin")).otherwise(F.col("begin"))
    marked = marked.select("doc_id", "owner", (F.col("removed") | inner).alias("removed"), begin.alias("begin"), "finish", "passage_ids")
    return marked.groupBy("doc_id", "owner", "removed", "begin")


def _continued(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """What follows and precedes each span for as long as it equals the first document that
    has the span's last or first find; the same words of that document are listed as well."""
    ends = []
    for side, onward in (("left", False), ("right", True)):
        find = F.col(side)
        at, home_at = find["begin"], find["home"]["begin"]
        if onward:
            at, home_at = find["finish"], home_at + find["finish"] - find["begin"]
        ends.append(
            spans.where(find["home"]["owner"] != F.col("owner")).select(
                "doc_id",
                "owner",
                "removed",
                F.lit(onward).alias("onward"),
                at.alias("at"),
                find["home"]["doc_id"].alias("home_doc"),
                find["home"]["owner"].alias("home"),
                (find["home"]["owner"] != find["keeper"]).alias("home_removed"),
                home_at.alias("home_at"),
                F.array(find["passage_id"]).alias("passage_ids"),
            )
        )
    ends = ends[0].unionByName(ends[1])
    places = ends.select("owner", "at", "onward").unionByName(ends.select(F.col("home").alias("owner"), F.col("home_at").alias("at"), "onward"))
    places = places.distinct().groupBy("owner").agg(F.collect_list("at").alias("at"), F.collect_list("onward").alias("onward"))
    nearby = rows.join(places, "owner").select("owner", "text", "at", "onward").mapInArrow(_words_nearby, "owner long, at int, onward boolean, nearby array<int>")
    nearby = stored(nearby.dropDuplicates(["owner", "at", "onward"]), "nearby")
    there = nearby.select(F.col("owner").alias("home"), F.col("at").alias("home_at"), "onward", F.col("nearby").alias("there"))
    same = F.zip_with("nearby", "there", lambda a, b: a.eqNullSafe(b))
    parted = F.array_position(same, False)
    met = ends.join(nearby, ["owner", "at", "onward"]).join(there, ["home", "home_at", "onward"])
    met = met.withColumn("more", F.when(parted == 0, F.size(same)).otherwise(parted - 1).cast("int")).where("more > 0")
    shared = met.groupBy(F.col("home_doc").alias("doc_id"), F.col("home").alias("owner"), F.col("home_removed").alias("removed"), "onward", F.col("home_at").alias("at"), "passage_ids")
    both = met.select("doc_id", "owner", "removed", "onward", "at", "passage_ids", "more").unionByName(shared.agg(F.max("more").alias("more")))
    begin = F.when(F.col("onward"), F.col("at")).otherwise(F.col("at") - F.col("more"))
    return both.withColumn("begin", begin).withColumn("finish", F.col("begin") + F.col("more")).select(_PART)


def _words_nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of up to ``BEYOND`` words from each place on, or backwards from it."""
    for batch in batches:
        for part in words.text_slices(batch["text"]):
            found = words.split_words(part)
            held = [batch[c].slice(part.first_row, len(part.offsets) - 1) for c in ("owner", "at", "onward")]
            row = held[1].value_parent_indices().to_numpy()
            at, onward = (c.flatten().to_numpy(zero_copy_only=False) for c in held[1:])
            start = found.first[row] + at
            count = np.minimum(np.where(onward, found.first[row + 1] - start, at), BEYOND)
            ends = np.concatenate([[0], np.cumsum(count)])
            step = np.arange(ends[-1]) - np.repeat(ends[:-1], count)
            index = np.repeat(start, count) + np.where(np.repeat(onward, count), step, -1 - step)
            small = (found.hashes[index] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            nearby = pa.ListArray.from_arrays(ends.astype(np.int32), small)
            yield pa.RecordBatch.from_arrays([held[0].take(pa.array(row)), pa.array(at), pa.array(onward), nearby], ["owner", "at", "onward", "nearby"])


def _collisions(lines: DataFrame) -> DataFrame:
    """An edge from each paragraph to the first one that shares a band."""
    bucket = Window.partitionBy("band").orderBy("digest").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = lines.select("digest", F.explode("bands").alias("band"))
    return held.select(F.col("digest").alias("a"), F.first("digest").over(bucket).alias("b")).where("a > b")


def _digests(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from start to end, for many spans."""
    base, inverse = words.powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * base[: len(hashes)], out=total[1:])
    return words.mix((total[end] - total[start]) * inverse[start]).view(np.int64)


def _lines(part: words.Text, found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each line that is long enough."""
    breaks = np.searchsorted(found.start, np.flatnonzero(part.data == 10))
    edges = np.unique(np.concatenate([found.first, breaks]))
    start, end = edges[:-1], edges[1:]
    held = end - start >= PARAGRAPH_WORDS
    return start[held], end[held]


def _line_shingles(found: words.Words, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, where each group of them begins, and the groups of the given lines. The words
    between those lines form groups of their own."""
    edges = np.unique(np.concatenate([[0, len(found.hashes)], start, end]))
    hashes, begin = words.shingles(found.hashes, edges)
    return hashes, begin, np.searchsorted(edges, start)


def _sliding(x: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        x = choose(x[:-reach], x[reach:])
        reach *= 2
    return choose(x[: len(x) - (width - reach)], x[width - reach :]) if reach < width else x


def _stretches(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that start at the lowest word pair of some run of ``STRIDE`` words."""
    hashes = found.hashes
    if len(hashes) < STRETCH:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    after = np.append(hashes[1:], np.uint64(0))
    after[found.first[1:][np.diff(found.first) > 0] - 1] = 0
    order = words.mix(hashes + np.uint64(3) * after)
    # Room between texts, so that no text has a say in where another's stretches begin.
    place = np.arange(len(hashes)) + (STRIDE - 1) * np.repeat(np.arange(1, len(found.first)), np.diff(found.first))
    around = np.full(len(hashes) + (STRIDE - 1) * len(found.first), np.iinfo(np.uint64).max)
    around[place] = order
    lowest = _sliding(_sliding(around, STRIDE, np.minimum), STRIDE, np.maximum)
    start = np.flatnonzero(lowest[place - (STRIDE - 1)] == order)
    row_end = found.first[np.searchsorted(found.first, start, "right")]
    start = start[start + STRETCH <= row_end]
    return start, start + STRETCH


def _units(bands: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch["text"]):
                found = words.split_words(part)
                start, end = _lines(part, found)
                hashes, begin, at = _line_shingles(found, start, end)
                keys = words.minhash_keys(hashes, begin, bands, 2).view(np.int64)[at]
                more, stop = _stretches(found)
                start, end = np.concatenate([start, more]), np.concatenate([end, stop])
                row = np.searchsorted(found.first, start, "right") - 1
                offsets = np.minimum(np.arange(len(start) + 1) * bands, keys.size).astype(np.int32)
                own = [batch[c].slice(part.first_row).take(pa.array(row)) for c in ("doc_id", "owner")]
                yield pa.RecordBatch.from_arrays(
                    [
                        *own,
                        pa.array(_digests(found.hashes, start, end)),
                        pa.array((start - found.first[row]).astype(np.int32)),
                        pa.array((end - found.first[row]).astype(np.int32)),
                        pa.ListArray.from_arrays(offsets, keys.ravel()),
                    ],
                    ["doc_id", "owner", "digest", "begin", "finish", "bands"],
                )

    return read


def _line_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch["text"]):
            found = words.split_words(part)
            start, end = _lines(part, found)
            hashes, begin, at = _line_shingles(found, start, end)
            small = (hashes >> np.uint64(32)).astype(np.uint32)
            sets = [np.unique(small[begin[k] : begin[k + 1]]).tobytes() for k in at]
            yield pa.RecordBatch.from_arrays([pa.array(_digests(found.hashes, start, end)), pa.array(sets, pa.binary())], ["id", "elements"])


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every passage that documents share."""
    return repeated_passages(table(spark, base, "documents"))
