"""Benchmark items inside documents: MinHash containment search by item size, then exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.store import stored, table

CONTAINMENT = 0.8
SHINGLE_WORDS = 5
#: Labels for the largest items. One that a document holds to 80 % is missed with 0.2**16.
MOST_LABELS = 16
#: Bytes of benchmark data that are sent to every executor at once; a larger benchmark takes
#: several passes.
BROADCAST_BYTES = 32 << 20


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Benchmark items of whose five-word shingles a document holds the share ``containment``.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored.
    Returns doc_id, item_id and containment, once for each pair that reaches it.

    A short item is a tiny part of a long document, so labels are drawn from the item alone:
    its lowest shingle hashes. Items are partitioned by size, which sets their number of
    labels: up to 75 shingles, just enough that a document which holds the wanted share must hold one
    of them; for larger items ``MOST_LABELS``. A document that holds a label is compared exactly.

    An item of one to four words is a single shingle of them all: a document holds it where they follow each
    other. Null texts are empty, and an item without words is in no document. Repeated rows give one result. An empty table on either side gives an empty result."""
    words = _words(items.select("item_id", "text"), "item_id")
    sizes = [r[0] for r in words.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    short = sorted(n for n in sizes if 0 < n < SHINGLE_WORDS)
    own = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    shingles = F.array().cast("array<long>")
    for size in {*short, SHINGLE_WORDS}:
        shingles = F.when(own == size, _shingles(size)).otherwise(shingles)
    wanted = words.select("item_id", shingles.alias("shingles")).distinct()
    missing = F.floor(F.size("shingles") * (1 - containment) + 1e-9).cast("int")
    wanted = stored(wanted.withColumn("labels", F.slice(F.array_sort("shingles"), 1, F.least(missing + 1, F.lit(MOST_LABELS)))), "items")
    wanted = wanted.where("size(shingles) > 0")
    size = wanted.agg(F.sum((F.size("shingles") + 4) * F.size("labels") * 8)).first()[0] or 0
    passes = int(size // BROADCAST_BYTES) + 1
    # Documents give shorter shingles only where some item is that short.
    held = _words(docs.select("doc_id", "text"), "doc_id").select("doc_id", F.concat(*[_shingles(n) for n in (*short, SHINGLE_WORDS)]).alias("shingles"))
    found = None
    for k in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(passes)) == k)
        labels = part.select("item_id", F.col("shingles").alias("item"), F.explode("labels").alias("label"))
        # An outer explode gets no filter on the array's size, which would build the array again.
        met = held.withColumn("label", F.explode_outer("shingles")).join(F.broadcast(labels), "label")
        share = F.size(F.array_intersect("item", "shingles")) / F.size("item")
        pairs = met.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment - 1e-9)
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()


def _words(rows: DataFrame, key: str) -> DataFrame:
    """The words of each text, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return rows.select(key, words.alias("words"))


def _shingles(size: int) -> Column:
    """The distinct shingles of so many words."""

    def shingle(at: Column) -> Column:
        return F.xxhash64(*[F.get("words", at + k) for k in range(size)])

    last = F.size("words") - size
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, shingle))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(table(spark, base, "documents"), table(spark, base, "benchmark"))
