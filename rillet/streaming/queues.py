"""Queue routing and tagged batches on a stream of order-step messages.

Spark's streaming de-duplication drops redelivered messages (same msg_id) across batches.
Each micro-batch then numbers its messages per queue (order id modulo the queue count) in
send order, continuing from the per-queue counts of earlier batches (a table of one row per
queue, saved per batch id), and publishes them as tagged JSON messages in batches of
``batch_size``. Messages must arrive in send order across micro-batches, as an ordered
producer sends them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.running import running_count
from rillet.operators.tables import _exists
from rillet.plans.messaging import BATCH_SIZE, QUEUES
from rillet.session import pin
from rillet.streaming.common import drain


def route_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, queues: int = QUEUES, batch_size: int = BATCH_SIZE) -> None:
    counts_path = f"{root}/_queue_counts"
    q = batch.where(F.col("order_id").isNotNull()).withColumn("queue", F.pmod(F.col("order_id"), F.lit(queues)).cast("int"))
    numbered = running_count(q, ["queue"], ["send_seq", "msg_id"], out="_n")
    if _exists(spark, counts_path):
        before = spark.read.parquet(counts_path).where(F.col("batch_id") < batch_id).groupBy("queue").agg(F.sum("n").alias("_off"))
        numbered = numbered.join(F.broadcast(before), "queue", "left")
    else:
        numbered = numbered.withColumn("_off", F.lit(None).cast("bigint"))
    routed = pin(numbered.withColumn("queue_seq", F.coalesce(F.col("_off"), F.lit(0)) + F.col("_n")).drop("_n", "_off"))
    out = routed.withColumn("batch_no", F.floor((F.col("queue_seq") - 1) / batch_size).cast("bigint"))
    body = F.to_json(F.struct("msg_id", "order_id", "step", "send_seq"))
    (out.select(body.alias("value"), "tag", "queue", "batch_no", "queue_seq", "msg_id", "send_seq")
     .repartition("queue", "batch_no").sortWithinPartitions("queue", "batch_no", "queue_seq")
     .write.mode("overwrite").partitionBy("queue").parquet(f"{root}/topic/batch_id={batch_id}"))
    (routed.groupBy("queue").agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}"))


def run_tagged_batches(messages: DataFrame, root: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Route and publish a message stream; progress and queue counts survive a restart."""
    unique = messages.dropDuplicates(["msg_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        route_batch(batch.sparkSession, batch, batch_id, root)

    q = unique.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def published(spark: SparkSession, root: str) -> DataFrame:
    """The published messages with queue, batch number and tag."""
    return spark.read.parquet(f"{root}/topic").select("send_seq", "msg_id", "queue", "batch_no", "tag")
