"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base) and returns a DataFrame. All but the last return the
columns of documents. ``run`` writes what each stage returns as Parquet in the cluster's
shared folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm import decontaminate, ngram_join, packing, quality_net, secrets
from rillet.llm.store import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality network, trained on a sample of all labels, doesn't reject."""
    network = quality_net.quality_network(table(spark, base, "documents"), table(spark, base, "labels"))
    return quality_net.score_quality(docs, network).where(F.col("score") >= quality_net.THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates. Texts without
    words, which have no near-duplicates, stay once for each different text."""
    classes = stored(ngram_join.ngram_join(docs), "classes")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "copy")
    kept = classes.groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("copy"))).agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.copy")
    times = classes.groupBy("doc_id", "copy").agg(F.count("*").alias("times"))
    kept = kept.alias("k").join(times.alias("t"), F.col("k.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("k.copy") == F.col("t.copy")))
    kept = kept.select(F.col("k.doc_id").alias("kept_id"), F.col("k.copy").alias("kept_copy"), "times")
    copy = F.upper(F.md5(F.coalesce("text", F.lit(""))))
    found = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (copy == F.col("kept_copy")))
    once = found.where("times = 1").select(docs.columns)
    first = Window.partitionBy("kept_id", "kept_copy").orderBy(*docs.columns)
    repeated = found.where("times > 1").withColumn("turn", F.row_number().over(first)).where("turn = 1")
    return once.unionByName(repeated.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = decontaminate.contained_items(docs.withColumn("doc_id", _identity()), table(spark, base, "benchmark"))
    leaks = stored(leaks.select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, _identity() == F.col("leak"), "left_anti")


def _identity() -> Column:
    """Tells documents apart that share a doc_id or have none."""
    return F.xxhash64("doc_id", "text")


def redact(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with credentials replaced by a mark."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
