"""Current orders enriched with current products and customers, kept by a stream.

Orders, products and customers are kept by key (deleted keys stay as tombstones, so older
changes arriving late are ignored). Each micro-batch re-joins only the affected orders (those
that changed, or that point at a product or customer that changed) and adds their new rows to
the enriched ones; a deleted order leaves them. A replayed batch finds everything as it was
before it and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.operators import changelog as cl
from rillet.operators.tables import _exists
from rillet.plans.shop_changes import (
    CUSTOMER_IMAGE, CUSTOMERS_TOPIC, ORDER_EVENTS_TOPIC, ORDER_IMAGE, ORDER_MESSAGE, ORDERS_TOPIC, PRODUCT_IMAGE, PRODUCTS_TOPIC,
)
from rillet.sources.topics import decode_json_messages
from rillet.session import pin, stream_table, use_utc, work_dir
from rillet.streaming.common import drain, state_partitions
from rillet.streaming.gmv import apply_newest, newest_per_key
from rillet.streaming.state import KeyedState

ENRICHED_SCHEMA = (
    "order_number bigint, order_date timestamp_ntz, quantity int, product_id bigint, product_name string, "
    "product_price decimal(10,2), customer_id bigint, customer_name string"
)
ENRICHED = ["order_number", "order_date", "quantity", "product_id", "product_name", "product_price", "customer_id", "customer_name"]


def enrich_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    o_ch, _ = cl.decode_envelopes(batch.where(F.col("topic") == ORDERS_TOPIC), ORDER_IMAGE)
    p_ch, _ = cl.decode_envelopes(batch.where(F.col("topic") == PRODUCTS_TOPIC), PRODUCT_IMAGE)
    c_ch, _ = cl.decode_envelopes(batch.where(F.col("topic") == CUSTOMERS_TOPIC), CUSTOMER_IMAGE)
    o_new = newest_per_key(o_ch, "order_number", ["order_date", "quantity", "product_id", "purchaser"])
    p_new = newest_per_key(p_ch, "id", ["name", "price"])
    c_new = newest_per_key(c_ch, "id", ["first_name"])
    o_applied, orders, o_state = apply_newest(spark, f"{root}/orders", o_new, "order_number", batch_id)
    p_applied, products, p_state = apply_newest(spark, f"{root}/products", p_new, "id", batch_id)
    c_applied, customers, c_state = apply_newest(spark, f"{root}/customers", c_new, "id", batch_id)

    live = orders.where("present")
    affected = pin(
        o_applied.select("order_number")
        .unionByName(live.join(p_applied.select(F.col("id").alias("product_id")), "product_id", "left_semi").select("order_number"))
        .unionByName(live.join(c_applied.select(F.col("id").alias("purchaser")), "purchaser", "left_semi").select("order_number"))
        .distinct()
    )
    fresh = live.join(affected, "order_number", "left_semi")
    joined = _joined(fresh, products, customers).withColumn("present", F.lit(True))
    rows = affected.join(joined, "order_number", "left").withColumn("present", F.coalesce("present", F.lit(False)))
    enriched_orders(root).save(rows, batch_id)
    o_state.save(o_applied, batch_id)
    p_state.save(p_applied, batch_id)
    c_state.save(c_applied, batch_id)


def _joined(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders or messages with the product and customer that they point at."""
    p = products.where("present").select(F.col("id").alias("p_id"), F.col("name").alias("product_name"), F.col("price").alias("product_price"))
    c = customers.where("present").select(F.col("id").alias("customer_id"), F.col("first_name").alias("customer_name"))
    joined = orders.join(p, orders.product_id == p.p_id, "left").join(c, orders.purchaser == c.customer_id, "left")
    return joined.drop("product_id", "purchaser").withColumnRenamed("p_id", "product_id")


def enriched_orders(root: str) -> KeyedState:
    """The enriched orders, deleted ones marked as not present."""
    return KeyedState(f"{root}/enriched", ("order_number",), StructType.fromDDL(f"{ENRICHED_SCHEMA}, present boolean"))


def run_enrich(feed: DataFrame, root: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Keep the enriched orders table under ``root`` up to date from a feed stream."""
    use_utc(feed.sparkSession)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        enrich_batch(batch.sparkSession, batch, batch_id, root)

    q = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched orders table."""
    return enriched_orders(root).now(spark).where("present").select(*ENRICHED)


def enrich_orders_stream(spark: SparkSession, base: str) -> DataFrame:
    """Current orders enriched with current products and customers, kept by the stream over
    the change feed; equals the batch enrichment."""
    root = work_dir(spark, "enrich_stream")
    with state_partitions(spark):
        run_enrich(stream_table(spark, base, "change_feed"), root, f"{root}/checkpoint")
    return read_enriched(spark, root)


def enriched_messages(root: str) -> KeyedState:
    """The enriched order messages."""
    return KeyedState(f"{root}/enriched", ("partition", "offset"), StructType.fromDDL(f"partition int, offset bigint, {ENRICHED_SCHEMA}"))


def append_enrich_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """One micro-batch of the append-only join: every order message (kept by partition and
    offset, repeats included) joined to the current products and customers. New messages are
    joined as they come; stored messages pointing at a product or customer that changed in
    this batch are joined again, so earlier output is revised. A replayed batch reads what
    earlier batches wrote and gives the same rows."""
    msgs, _ = decode_json_messages(batch.where(F.col("topic") == ORDER_EVENTS_TOPIC), ORDER_MESSAGE, keep=("partition", "offset"))
    msgs = pin(msgs)
    p_ch, _ = cl.decode_envelopes(batch.where(F.col("topic") == PRODUCTS_TOPIC), PRODUCT_IMAGE)
    c_ch, _ = cl.decode_envelopes(batch.where(F.col("topic") == CUSTOMERS_TOPIC), CUSTOMER_IMAGE)
    p_new, c_new = newest_per_key(p_ch, "id", ["name", "price"]), newest_per_key(c_ch, "id", ["first_name"])
    p_applied, products, p_state = apply_newest(spark, f"{root}/products", p_new, "id", batch_id)
    c_applied, customers, c_state = apply_newest(spark, f"{root}/customers", c_new, "id", batch_id)

    facts_path = f"{root}/messages"
    earlier = (spark.read.parquet(facts_path).where(F.col("batch_id") < batch_id).drop("batch_id")
               if _exists(spark, facts_path) else msgs.limit(0))
    revised = earlier.join(p_applied.select(F.col("id").alias("product_id")), "product_id", "left_semi").unionByName(
        earlier.join(c_applied.select(F.col("id").alias("purchaser")), "purchaser", "left_semi")
    ).dropDuplicates(["partition", "offset"])
    enriched_messages(root).save(_joined(msgs.unionByName(revised), products, customers), batch_id)
    msgs.write.mode("overwrite").parquet(f"{facts_path}/batch_id={batch_id}")
    p_state.save(p_applied, batch_id)
    c_state.save(c_applied, batch_id)


def run_append_enrich(feed: DataFrame, root: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Keep the enriched order messages under ``root`` up to date from a feed stream."""
    use_utc(feed.sparkSession)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        append_enrich_batch(batch.sparkSession, batch, batch_id, root)

    q = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def read_append_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched order messages (without their partition and offset)."""
    return enriched_messages(root).now(spark).select(*ENRICHED)


def append_order_enrich_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every order message enriched with the current product and customer, kept by the stream
    over the change feed; equals the batch append-only join."""
    root = work_dir(spark, "append_enrich_stream")
    with state_partitions(spark):
        run_append_enrich(stream_table(spark, base, "change_feed"), root, f"{root}/checkpoint")
    return read_append_enriched(spark, root)
