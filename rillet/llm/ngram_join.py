"""Near-duplicate documents: a self-join on word shingles through a MinHash LSH forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.llm.components import connected_components
from rillet.llm.set_links import verified_links
from rillet.llm.store import stored, table

SIMILARITY = 0.8
RECALL = 0.999
TREES = 24
LONGEST_PREFIX = 12


def prefix_length(similarity: float, recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix at which a pair of the given similarity meets in some trie with at
    least the wanted probability. Shortened label by label from ``longest``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def ngram_join(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Join documents whose sets of five-word shingles have a Jaccard similarity of ``similarity``.

    ``docs`` has doc_id (long) and text; other columns are ignored. Returns one row per input row:
    doc_id, class_id (the smallest doc_id among the documents it is linked to, directly or
    through others), links (how many other documents it is linked to directly) and copy (MD5
    of the text).

    Every text is signed with MinHash labels for ``TREES`` prefix tries. Texts that share a
    trie's prefix are sorted together; the prefix is shortened until similar texts meet with
    the wanted recall. The exact similarity then decides, within each group that met.
    Exact copies are joined as one text and counted as many.

    Null texts are empty. A text without words is linked only to its exact copies. Rows with a
    null doc_id take part; they name a class only if it has no other id. Repeated rows are
    copies of each other. An empty table gives an empty result."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("copy", _digest(F.col("text")))
    signed = stored(_signed(rows, prefix_length(similarity, recall)), "signatures")
    texts = signed.groupBy("copy").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.any_value("prefixes").alias("prefixes")
    )
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "texts")
    groups = connected_components(_meetings(texts)).withColumnRenamed("component", "grp")
    members = texts.drop("prefixes").join(groups, "id")
    sets = rows.join(members.select("copy", "id", "grp", "copies"), "copy")
    links = stored(verified_links(_shingle_sets(sets).dropDuplicates(["id"]), similarity), "links")
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    named = texts.select("id", "first_doc").join(classes, "id").groupBy("component").agg(F.min("first_doc").alias("class_id"))
    joined = (
        texts.select("copy", "id", "copies", "first_doc")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(classes.join(named, "component").select("id", "class_id"), "id", "left")
    )
    joined = joined.select(
        "copy",
        F.coalesce("class_id", "first_doc").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return signed.select("doc_id", "copy").join(joined, "copy").select("doc_id", "class_id", "links", F.hex("copy").alias("copy"))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _signed(rows: DataFrame, length: int) -> DataFrame:
    """doc_id, copy and the prefix key of each trie; none for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch["text"]):
                found = words.split_words(part)
                hashes, begin = words.shingles(found.hashes, found.first)
                keys = words.minhash_keys(hashes, begin, TREES, length).view(np.int64)
                held = np.diff(begin) > 0
                ends = np.concatenate([[0], np.cumsum(held * TREES)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(part.first_row, len(held)),
                        batch["copy"].slice(part.first_row, len(held)),
                        pa.ListArray.from_arrays(ends, keys[held].ravel()),
                    ],
                    ["doc_id", "copy", "prefixes"],
                )

    return rows.select("doc_id", "copy", "text").mapInArrow(sign, "doc_id long, copy binary, prefixes array<long>")


def _meetings(texts: DataFrame) -> DataFrame:
    """An edge from each text to the first one in every trie node that it shares."""
    node = Window.partitionBy("prefix").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = texts.select("id", F.explode("prefixes").alias("prefix"))
    return held.select(F.col("id").alias("a"), F.first("id").over(node).alias("b")).where("a > b")


def _shingle_sets(rows: DataFrame) -> DataFrame:
    """The sorted distinct shingles of each text, 32 bits each."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch["text"]):
                found = words.split_words(part)
                hashes, begin = words.shingles(found.hashes, found.first)
                small = (hashes >> np.uint64(32)).astype(np.uint32)
                sets = [np.unique(small[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
                own = [batch[c].slice(part.first_row, len(sets)) for c in ("id", "grp", "copies")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(sets, pa.binary())], ["id", "grp", "copies", "elements"])

    return rows.select("id", "grp", "copies", "text").mapInArrow(collect, "id long, grp long, copies long, elements binary")


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of links of every document."""
    return ngram_join(table(spark, base, "documents"))
