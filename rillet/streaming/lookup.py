"""Processing-time lookup join on a stream: every micro-batch of order messages is joined to
the product table as it stands when the batch runs (the dimension is re-read each batch), and
rows already written are never revised. Output is appended per batch id, so a replayed batch
rewrites only its own rows."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.shop_changes import ORDER_EVENTS_TOPIC, ORDER_MESSAGE
from rillet.sources.topics import decode_json_messages
from rillet.session import use_utc
from rillet.streaming.common import drain


def enrich_batch(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows joined to a product table snapshot."""
    p = products.select(F.col("id").alias("p_id"), F.col("name").alias("product_name"), F.col("price").alias("product_price"))
    joined = orders.join(p, orders.product_id == p.p_id, "left")
    return joined.select(
        "partition", "offset", "order_number", "order_date", "quantity",
        F.col("p_id").alias("product_id"), "product_name", "product_price",
    )


def run_lookup_enrich(feed: DataFrame, load_products: Callable[[SparkSession], DataFrame], out: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Enrich the order messages of a feed stream with ``load_products(spark)`` read at the
    time each micro-batch runs."""
    use_utc(feed.sparkSession)
    orders, _ = decode_json_messages(feed.where(F.col("topic") == ORDER_EVENTS_TOPIC), ORDER_MESSAGE, keep=("partition", "offset"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        products = load_products(batch.sparkSession)
        enrich_batch(batch, products).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = orders.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)
