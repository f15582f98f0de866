"""Documents packed into training sequences of one size with hardly any padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.cutting_stock import cutting_plan
from rillet.llm.store import stored, table
from rillet.llm.tokens import encoder

CAPACITY = 2048
END_ID = 1
#: Pieces of one length that are numbered in one task, on average.
RANK_ROWS = 200_000


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Deal every token of every document into sequences of at most ``capacity`` tokens.

    A document is the ids of its whole text and ``end_id``. It is cut into full sequences and a
    last piece. The histogram of piece lengths, at most ``capacity`` numbers, gives the patterns in which
    pieces share a sequence; pieces are then ranked within their length, and the rank names
    the sequence and the place in it.

    Returns per piece: doc_id, start and length (in the document's tokens), ids_crc32 (of the
    piece's ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset (in the
    sequence). Pieces of a sequence follow each other without gaps, from 0.

    ``docs`` needs doc_id and text. Null and empty texts are a single ``end_id``. Rows with the
    same or no doc_id are documents of their own. An empty table gives an empty result."""
    pieces = stored(_pieces(docs, capacity, tokenizer, end_id), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan, sequence = [], 0
    for pattern, times in cutting_plan(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            plan.append((length, copies, times, sequence, offset))
            offset += length * copies
        sequence += times
    places = _ranges(docs.sparkSession, plan)
    ranked = _ranked(pieces, max(1, sum(counts.values()) // RANK_ROWS))
    own = (F.col("place_length") == F.col("length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past"))
    at = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(places), own).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("sequence") + F.floor(at / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("offset") + at % F.col("copies") * F.col("length")).cast("long").alias("offset"),
    )


def _pieces(docs: DataFrame, capacity: int, tokenizer: str | None, end_id: int) -> DataFrame:
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = own.encode(text.as_py() or "") + end
                total = len(ids) // 4
                rows += [
                    (doc_id, k, min(capacity, total - k), zlib.crc32(ids[4 * k : 4 * (k + capacity)]), total) for k in range(0, total, capacity)
                ]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5, names)

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _ranges(spark: SparkSession, plan: list[tuple]) -> DataFrame:
    """The ranks of each length that each pattern takes."""
    taken: dict[int, int] = {}
    rows = []
    for length, copies, times, sequence, offset in plan:
        first = taken.get(length, 0)
        taken[length] = first + copies * times
        rows.append((length, first, taken[length], copies, sequence, offset))
    return spark.createDataFrame(rows, "place_length long, first long, past long, copies long, sequence long, offset long")


def _ranked(pieces: DataFrame, parts: int) -> DataFrame:
    """Pieces numbered from 0 within their length; a frequent length is numbered in parts."""
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    numbered = dealt.withColumn("number", F.row_number().over(order))
    return numbered.join(sizes, ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("number") - 1)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packed_sequences(table(spark, base, "documents"))
