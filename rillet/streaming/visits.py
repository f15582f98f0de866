"""Page views and distinct users per app bucket over a stream of visits.

Streams reject distinct aggregates, so the stream carries two kinds of rows: every visit
(counted as a page view) and the first visit of each (bucket, user) pair, kept by a
streaming de-duplication (counted as a user). One streaming sum of both flags per bucket
then gives the same result as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.aggregates import bucket_key
from rillet.plans.visits import SMALL_APP_BUCKET, SMALL_APP_THRESHOLD
from rillet.session import stream_table, use_utc, work_dir
from rillet.streaming.common import drain, state_partitions


def pv_uv_stream(visits: DataFrame) -> DataFrame:
    """Page views and distinct users per app bucket as a streaming aggregate."""
    v = visits.withColumn("app_bucket", bucket_key("app", SMALL_APP_THRESHOLD, SMALL_APP_BUCKET).cast("int"))
    views = v.select("app_bucket", F.lit(1).alias("pv"), F.lit(0).alias("uv"))
    users = v.where(F.col("user_id").isNotNull()).dropDuplicates(["app_bucket", "user_id"]).select(
        "app_bucket", F.lit(0).alias("pv"), F.lit(1).alias("uv")
    )
    return views.unionByName(users).groupBy("app_bucket").agg(F.sum("pv").cast("bigint").alias("pv"), F.sum("uv").cast("bigint").alias("uv"))


def run_pv_uv(visits: DataFrame, out: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Keep the latest counts of every updated bucket in ``out`` (one folder per batch id,
    rewritten on replay); the current result is the newest row per bucket."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = pv_uv_stream(visits).writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def current_pv_uv(spark: SparkSession, out: str) -> DataFrame:
    """The latest counts of every bucket from the per-batch log."""
    log = spark.read.parquet(out)
    last = log.groupBy("app_bucket").agg(F.max_by(F.struct("pv", "uv"), "batch_id").alias("_l"))
    return last.select("app_bucket", "_l.pv", "_l.uv")


def app_pv_uv_stream(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct users per app bucket computed by the stream over the visits."""
    use_utc(spark)
    root = work_dir(spark, "pv_uv_stream")
    with state_partitions(spark):
        run_pv_uv(stream_table(spark, base, "app_visits"), f"{root}/out", f"{root}/checkpoint")
    return current_pv_uv(spark, f"{root}/out")
