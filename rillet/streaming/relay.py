"""Topic-to-topic relay: every message copied once, resumable from saved offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.shop_changes import ORDER_EVENTS_TOPIC
from rillet.session import stream_table, work_dir
from rillet.streaming.common import drain


def relay_records(feed: DataFrame, topic: str = ORDER_EVENTS_TOPIC) -> DataFrame:
    """Records of ``topic`` with a value, as (value, no key) plus their source position."""
    return feed.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
    )


def run_relay(feed: DataFrame, target: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Publish to the target topic folder. The folder sink commits each micro-batch once
    (its log is keyed by batch id), so a restart from the checkpoint repeats nothing. A Kafka
    target takes the same ``key``/``value`` columns (see ``rillet.sources.topics.write_kafka``)."""
    q = (relay_records(feed).writeStream.format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(q, timeout_seconds)


def topic_relay(spark: SparkSession, base: str) -> DataFrame:
    """Copy the order message topic to another topic; returns the published records."""
    root = work_dir(spark, "relay")
    run_relay(stream_table(spark, base, "change_feed"), f"{root}/topic", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/topic").select("source_partition", "source_offset", "value")
