"""Daily GMV as a continuous query over the order change feed.

Spark's streaming aggregation keeps, per order, its newest change by log position
(``max_by`` in the state store, update mode), so every micro-batch hands over the new
current image of each order it touched, whatever the arrival order and however often a
change is redelivered. ``foreachBatch`` then looks up the previous image of those orders,
writes the retract/add deltas per day to a folder of the batch, and keeps the new images. The
result is the sum of the deltas per day.

A batch that is replayed after a failure finds the images as they were before it and writes
the same deltas to the same folder, so no change is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, StructField, StructType

from rillet.operators import changelog as cl
from rillet.plans.shop_changes import ORDER_IMAGE, ORDERS_TOPIC, PRODUCT_IMAGE, PRODUCTS_TOPIC, day_text
from rillet.session import pin, stream_table, use_utc, work_dir
from rillet.streaming.common import drain, state_partitions
from rillet.streaming.state import KeyedState



def newest_changes(feed: DataFrame) -> DataFrame:
    """Per order, its newest change so far (a streaming aggregate kept in the state store)."""
    changes, _ = cl.decode_envelopes(feed.where(F.col("topic") == ORDERS_TOPIC), ORDER_IMAGE)
    decisive = changes.where(F.col("change_op") != "-U")
    positive = F.col("change_op").isin(*cl.POSITIVE)
    image = F.struct(
        day_text().alias("day_str"), F.col("price"),
        (positive & (F.col("order_status") == 1)).alias("paid"), positive.alias("present"),
    )
    rank = F.struct(cl.position(), F.when(positive, 1).otherwise(0))
    return decisive.groupBy("order_number").agg(F.max_by(image, rank).alias("_c")).select(
        "order_number", "_c.day_str", "_c.price", F.coalesce("_c.paid", F.lit(False)).alias("paid"), "_c.present"
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the day deltas of one micro-batch and keep the new image of its orders."""
    new = pin(batch)
    current = KeyedState(f"{root}/current", ("order_number",), new.schema)
    old = current.before(spark, batch_id).join(new.select("order_number"), "order_number", "left_semi")
    minus = old.where("paid AND present").select("day_str", (-F.col("price")).alias("p"), F.lit(-1).alias("o"))
    plus = new.where("paid AND present").select("day_str", F.col("price").alias("p"), F.lit(1).alias("o"))
    deltas = minus.unionByName(plus).groupBy("day_str").agg(
        F.sum("p").cast(DecimalType(20, 2)).alias("d_gmv"), F.sum("o").alias("d_orders"),
        F.sum(F.when(F.col("p").isNotNull(), F.col("o"))).alias("d_priced"),
    )
    deltas.write.mode("overwrite").parquet(f"{root}/deltas/batch_id={batch_id}")
    current.save(new, batch_id)


def run_gmv_stream(feed: DataFrame, root: str, checkpoint: str, available_now: bool = True, timeout_seconds: int | None = None) -> None:
    """Run the GMV stream: delta log and current-orders table under ``root``, offsets and
    per-order state in ``checkpoint``."""
    use_utc(feed.sparkSession)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, batch_id, root)

    w = newest_changes(feed).writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    drain(w.start(), timeout_seconds)


def gmv_from_log(spark: SparkSession, delta_log: str) -> DataFrame:
    """Current GMV per day from the delta log: days whose orders all retracted are gone, days
    whose prices all retracted sum to null."""
    log = spark.read.parquet(delta_log)
    s = log.groupBy("day_str").agg(F.sum("d_gmv").alias("g"), F.sum("d_orders").alias("o"), F.sum("d_priced").alias("p"))
    return s.where(F.col("o") > 0).select("day_str", F.when(F.col("p") > 0, F.col("g")).cast(DecimalType(20, 2)).alias("gmv"))


def streaming_daily_gmv(spark: SparkSession, base: str) -> DataFrame:
    """Daily GMV of paid orders computed by the stream over the change feed."""
    use_utc(spark)
    root = work_dir(spark, "gmv_stream")
    with state_partitions(spark):
        run_gmv_stream(stream_table(spark, base, "change_feed"), root, f"{root}/checkpoint")
    return gmv_from_log(spark, f"{root}/deltas")


def newest_per_key(changes: DataFrame, key: str, payload: list) -> DataFrame:
    """Newest change per key in one batch: payload columns, position, and whether the key is
    present after it (false for a delete)."""
    decisive = changes.where(F.col("change_op") != "-U")
    positive = F.col("change_op").isin(*cl.POSITIVE)
    img = F.struct(*payload, positive.alias("present"), F.col("source_file").alias("_n"), F.col("source_pos").alias("_p"))
    rank = F.struct(cl.position(), F.when(positive, 1).otherwise(0))
    return decisive.groupBy(key).agg(F.max_by(img, rank).alias("_l")).select(key, "_l.*")


def apply_newest(spark: SparkSession, path: str, new: DataFrame, key: str, batch_id: int) -> tuple[DataFrame, DataFrame, KeyedState]:
    """Compare a batch's newest changes with what is known of their keys (deleted ones stay as
    tombstones). Returns the changes that are newer, with the known row's columns as ``o_*``; all
    rows after the batch, lazily; and the state, in which the caller saves the newer changes."""
    state = KeyedState(path, (key,), new.schema)
    known = state.before(spark, batch_id)
    old = known.select(*[F.col(c).alias(f"o_{c}") if c != key else F.col(c) for c in new.columns])
    newer = F.col("o__n").isNull() | (
        F.struct(cl.file_sequence("_n"), F.col("_n"), F.col("_p")) > F.struct(cl.file_sequence("o__n"), F.col("o__n"), F.col("o__p"))
    )
    applied = pin(new.join(old, key, "left").where(newer))
    after = known.join(applied.select(key), key, "left_anti").unionByName(applied.select(*new.columns))
    return applied, after, state


def publish_gmv_changes(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """One micro-batch of the joined daily GMV changelog.

    The orders and products are kept by key. The batch's newest changes that are newer than the stored ones are applied; the days they affect are the old
    and new days of changed paid orders and the days of paid orders pointing at changed
    products. Only those days are recomputed and compared with the stored GMV; a changed day
    is published as a retraction (op d) of its old value and a re-addition (op c) of its new
    one. All that a batch writes lies in folders of its own, and a replayed batch finds everything
    as it was before it.
    """
    o_ch, _ = cl.decode_envelopes(batch.where(F.col("topic") == ORDERS_TOPIC), ORDER_IMAGE)
    p_ch, _ = cl.decode_envelopes(batch.where(F.col("topic") == PRODUCTS_TOPIC), PRODUCT_IMAGE)
    o_new = newest_per_key(o_ch, "order_number", [day_text().alias("day_str"), "quantity", "product_id",
                                           F.coalesce(F.col("order_status") == 1, F.lit(False)).alias("paid")])
    p_new = newest_per_key(p_ch, "id", ["price"])
    o_applied, orders_after, orders = apply_newest(spark, f"{root}/orders", o_new, "order_number", batch_id)
    p_applied, products_after, products = apply_newest(spark, f"{root}/products", p_new, "id", batch_id)

    live_orders = orders_after.where("present AND paid")
    by_orders = o_applied.where("o_present AND o_paid").select(F.col("o_day_str").alias("day_str")).unionByName(
        o_applied.where("present AND paid").select("day_str")
    )
    by_products = live_orders.join(p_applied.select(F.col("id").alias("product_id")), "product_id", "left_semi").select("day_str")
    affected = pin(by_orders.unionByName(by_products).distinct())

    prices = products_after.where("present").select(F.col("id").alias("product_id"), F.col("price").alias("p_price"))
    new_gmv = (
        live_orders.join(affected, live_orders.day_str.eqNullSafe(affected.day_str), "left_semi")
        .join(prices, "product_id", "left")
        .groupBy("day_str").agg(F.sum(F.col("p_price") * F.col("quantity")).cast(DecimalType(28, 2)).alias("gmv"))
    )
    new_gmv = pin(new_gmv)
    days = KeyedState(f"{root}/gmv", ("day_str",), StructType([*new_gmv.schema, StructField("present", BooleanType())]))
    stored_gmv = days.before(spark, batch_id).where("present")
    old_gmv = stored_gmv.join(affected, stored_gmv.day_str.eqNullSafe(affected.day_str), "left_semi")
    diff = pin(cl.diff_tables(old_gmv, new_gmv, ["day_str"], ["gmv"]))
    diff.select(
        F.lit(batch_id).alias("batch_id"), "day_str", "change_op",
        cl.encode_envelope([F.col("day_str"), F.col("gmv")]).alias("value"),
    ).write.mode("overwrite").parquet(f"{root}/topic/batch_id={batch_id}")
    days.save(diff.where("change_op <> '-U'").withColumn("present", F.col("change_op") != "-D"), batch_id)
    orders.save(o_applied, batch_id)
    products.save(p_applied, batch_id)


def gmv_changelog_topic(spark: SparkSession, base: str) -> DataFrame:
    """The joined daily GMV published as change envelopes by a stream over the feed; returns
    the published envelopes with their batch id, day and change kind."""
    use_utc(spark)
    root = work_dir(spark, "gmv_changelog")
    with state_partitions(spark):
        run_gmv_changelog(stream_table(spark, base, "change_feed"), root, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/topic")


def run_gmv_changelog(feed: DataFrame, root: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Run the joined GMV changelog stream; envelopes and states under ``root``."""
    use_utc(feed.sparkSession)
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        publish_gmv_changes(batch.sparkSession, batch, batch_id, root)

    q = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def gmv_from_envelopes(spark: SparkSession, topic: str) -> DataFrame:
    """Replays published envelopes: per day, the value of the last re-addition unless a later
    retraction removed it."""
    schema = "before struct<day_str:string,gmv:decimal(28,2)>, after struct<day_str:string,gmv:decimal(28,2)>, op string"
    env = spark.read.parquet(topic).select("batch_id", "day_str", "change_op", F.from_json("value", schema).alias("e"))
    order = F.struct("batch_id", F.when(F.col("change_op").isin(*cl.POSITIVE), 1).otherwise(0))
    last = env.groupBy("day_str").agg(F.max_by(F.struct("change_op", "e"), order).alias("_l"))
    return last.where(F.col("_l.change_op").isin(*cl.POSITIVE)).select("day_str", F.col("_l.e.after.gmv").alias("gmv"))
