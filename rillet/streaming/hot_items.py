"""Hot items on the behaviour stream: each one-hour window (sliding by five minutes) is
emitted once, when the watermark closes it, with its three most viewed items.

The watermark trails the largest event time seen with no slack (the log's times mostly
rise). A view is not counted in a window that the watermark had already closed; with chained
stateful operators Spark filters late rows by the watermark of the previous micro-batch.
Counting is Spark's windowed streaming aggregation; ranking is a second aggregation per
window (streams reject ``row_number``), chained in append mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.running import max_before
from rillet.plans.behavior import HOUR, hot_items_from, open_slots, open_window_counts
from rillet.session import stream_table, use_utc, work_dir
from rillet.streaming.common import drain

TOP = 3


def hot_items_stream(log: DataFrame, top: int = TOP) -> DataFrame:
    """The top items of every closed window, as a stream."""
    views = log.where(F.lower(F.col("behavior")) == "pv").select("item_id", F.timestamp_seconds("ts").alias("event_time"))
    counts = (
        views.withWatermark("event_time", "0 seconds")
        .groupBy(F.window("event_time", "1 hour", "5 minutes").alias("w"), "item_id")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )
    ranked = counts.groupBy("w").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("view_count")).alias("neg"), "item_id", "view_count"))), 1, top).alias("top")
    )
    return ranked.select(F.col("w.end").alias("window_end"), F.posexplode("top").alias("pos", "t")).select(
        "window_end", (F.col("pos") + 1).cast("int").alias("item_rank"), F.col("t.item_id").alias("item_id"),
        F.col("t.view_count").alias("view_count"),
    )


def run_hot_items(log: DataFrame, out: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Run the hot-items stream into a Parquet folder, resumable from ``checkpoint``."""
    q = (hot_items_stream(log).writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(q, timeout_seconds)


def read_hot_items(spark: SparkSession, out: str) -> DataFrame:
    """The windows emitted so far."""
    return spark.read.parquet(out)


def run_ordered_hot_items(log: DataFrame, path: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Hot items under a watermark that moves with every row in ``ingest_seq`` order, so that the
    result doesn't depend on how the log is cut into micro-batches.

    A micro-batch writes its own view counts by five-minute slot, its largest time and the top items of the windows
    that it closes, each to a folder of its own under ``path`` that a replay replaces."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _latest(spark, path, batch_id)
        needed = batch.select("ingest_seq", "item_id", "behavior", "ts")
        marked = max_before(needed, "ingest_seq", "ts", "wm").withColumn("wm", F.greatest("wm", F.lit(before).cast("long")))
        slots = open_slots(marked).withColumn("hour", _hour(F.col("slot")))
        slots.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{path}/slots/batch={batch_id}")
        batch.agg(F.max("ts").alias("latest")).write.mode("overwrite").parquet(f"{path}/marks/batch={batch_id}")
        closed = _windows(spark, path, before, _latest(spark, path, batch_id + 1))
        closed.write.mode("overwrite").parquet(f"{path}/closed/batch={batch_id}")

    q = log.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def _hour(time: Column) -> Column:
    return F.floor(time / HOUR).cast("long")


def _latest(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The largest time in the micro-batches before ``batch_id``."""
    if batch_id == 0:
        return None
    return spark.read.parquet(f"{path}/marks").where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]


def _windows(spark: SparkSession, path: str, after: int | None, until: int | None) -> DataFrame:
    """The top items of the windows that end after one time and not after another. Only the
    hours that those windows cover are read."""
    end = F.col("window_start") + HOUR
    slots, closing = spark.read.parquet(f"{path}/slots"), F.lit(True)
    if after is not None:
        slots = slots.where((F.col("slot") > after - HOUR) & (F.col("hour") >= _hour(F.lit(after - HOUR))))
        closing = closing & (end > after)
    if until is not None:
        slots = slots.where((F.col("slot") < until) & (F.col("hour") <= _hour(F.lit(until))))
        closing = closing & (end <= until)
    return hot_items_from(open_window_counts(slots, slots.count()).where(closing))


def finished_hot_items(spark: SparkSession, path: str) -> DataFrame:
    """The closed windows, and those that the end of the log closes."""
    closed = spark.read.parquet(f"{path}/closed").drop("batch")
    latest = spark.read.parquet(f"{path}/marks").agg(F.max("latest")).first()[0]
    return closed if latest is None else closed.unionByName(_windows(spark, path, latest, None))


def streaming_hot_items(spark: SparkSession, base: str) -> DataFrame:
    """The three most viewed items of every sliding one-hour window, emitted by a stream over the
    behaviour log when the window closes; views behind the watermark miss closed windows."""
    use_utc(spark)
    root = work_dir(spark, "hot_items_stream")
    run_ordered_hot_items(stream_table(spark, base, "user_behavior"), f"{root}/out", f"{root}/checkpoint")
    return finished_hot_items(spark, f"{root}/out")
