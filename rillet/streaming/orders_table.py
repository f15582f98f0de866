"""A day-partitioned table of current orders kept equal to the order change feed.

Each micro-batch takes the newest change of every order it touches; changes newer than the
stored row's position are applied (upsert of the new image, or delete), older and repeated
ones are ignored, so replaying a batch or reading the feed in any number of runs gives the
same table. An order whose day changes moves to its new partition. The table stores each
row's log position (``_file``, ``_pos``) for this comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.operators import changelog as cl
from rillet.operators import tables as kt
from rillet.plans.shop_changes import ORDER_FIELDS, ORDER_IMAGE, ORDERS_TOPIC, day_text
from rillet.session import pin, stream_table, use_utc, work_dir
from rillet.streaming.common import drain, state_partitions
from rillet.streaming.gmv import newest_per_key
from rillet.streaming.state import KeyedState

TABLE_COLUMNS = [*ORDER_FIELDS, "_file", "_pos"]
TABLE_SCHEMA = StructType(list(ORDER_IMAGE.fields)).add("_file", "string").add("_pos", "long").add("dt", "string")
POSITIONS_SCHEMA = StructType().add("order_number", "long").add("_n", "string").add("_p", "long").add("dt", "string").add("present", "boolean")


def apply_order_changes(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Apply one batch of feed records to the table at ``path``.

    ``<path>/_positions`` keeps, per order, the position of the last applied change (deletes
    included) and the day partition holding its row. A change that arrives after a newer one, even
    after a delete, is ignored. Only the day partitions that the batch touches are rewritten. A
    replayed batch finds the positions as they were before it and applies the same images again.
    """
    changes, _ = cl.decode_envelopes(batch.where(F.col("topic") == ORDERS_TOPIC), ORDER_IMAGE)
    latest = newest_per_key(changes, "order_number", [c for c in ORDER_FIELDS if c != "order_number"]).withColumn("dt", day_text())
    positions = KeyedState(f"{path}/_positions", ("order_number",), POSITIONS_SCHEMA)
    known = positions.before(spark, batch_id)
    old = known.select("order_number", *[F.col(c).alias(f"o_{c}") for c in ("_n", "_p", "dt", "present")])
    newer = F.col("o__n").isNull() | (
        F.struct(cl.file_sequence("_n"), F.col("_n"), F.col("_p")) > F.struct(cl.file_sequence("o__n"), F.col("o__n"), F.col("o__p"))
    )
    applied = pin(latest.join(old, "order_number", "left").where(newer))
    added = applied.where("present").select(*ORDER_FIELDS, F.col("_n").alias("_file"), F.col("_p").alias("_pos"), "dt")
    if not kt._exists(spark, f"{path}/_SUCCESS"):
        added.write.mode("overwrite").partitionBy("dt").parquet(path)
    else:
        touched = sorted(
            {r[0] for r in applied.where("o_present").select("o_dt").distinct().collect()}
            | {r[0] for r in added.select("dt").distinct().collect()},
            key=lambda v: (v is None, v or ""),
        )
        if touched:
            kept = kt.read_keyed(spark, path, touched, partition_col="dt", schema=TABLE_SCHEMA).join(
                applied.select("order_number"), "order_number", "left_anti"
            )
            kt.commit(spark, path, kept.select(*TABLE_COLUMNS, "dt").unionByName(added), touched, TABLE_COLUMNS, partition_col="dt")
    positions.save(applied, batch_id)


def run_orders_table(feed: DataFrame, path: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Keep the table at ``path`` up to date from a feed stream; progress is saved in
    ``checkpoint`` so a restart resumes after the last applied batch."""
    use_utc(feed.sparkSession)
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_order_changes(batch.sparkSession, batch, batch_id, path)

    q = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def read_orders_table(spark: SparkSession, path: str) -> DataFrame:
    """The current orders table without its position columns."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path).select(*ORDER_FIELDS, "dt")


def cdc_orders_to_table(spark: SparkSession, base: str) -> DataFrame:
    """The order feed streamed into a day-partitioned table of current orders."""
    use_utc(spark)
    root = work_dir(spark, "orders_table")
    with state_partitions(spark):
        run_orders_table(stream_table(spark, base, "change_feed"), f"{root}/table", f"{root}/checkpoint")
    return read_orders_table(spark, f"{root}/table")
