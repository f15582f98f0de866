"""Early-firing sensor window counts on a stream.

Per-sensor 30-second window counts are kept in update mode under a watermark trailing the
largest reading time by five seconds: every micro-batch re-emits the windows it changed with
their cumulative count (an early firing, rows ahead of the watermark included), and a window's
last emission before the watermark passes its end is its final count. Counts of one window
never fall. Each emission carries its micro-batch id, so the log is idempotent per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to
from rillet.operators.running import max_before
from rillet.operators.tables import _exists
from rillet.plans.sensors import WINDOW_MS
from rillet.session import stream_table, use_utc, work_dir
from rillet.streaming.common import drain, state_partitions


def early_counts(readings: DataFrame, size: str = "30 seconds", delay: str = "5 seconds") -> DataFrame:
    """Per-sensor window counts as a streaming aggregate under a watermark."""
    r = readings.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
    counts = r.groupBy("sensor_id", F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "sensor_id", F.unix_millis(F.col("w.start")).alias("window_start"), F.unix_millis(F.col("w.end")).alias("window_end"), "count"
    )


def run_early_counts(readings: DataFrame, out: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Run the early-firing counts, logging every emission with its batch id."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = early_counts(readings).writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """The last emitted count of every window."""
    log = spark.read.parquet(out)
    return log.groupBy("sensor_id", "window_start", "window_end").agg(F.max_by("count", "batch_id").alias("readings"))


def sensor_early_firing_stream(spark: SparkSession, base: str) -> DataFrame:
    """All emissions (early and final) of the streaming window counts."""
    use_utc(spark)
    root = work_dir(spark, "early_firing")
    with state_partitions(spark):
        run_early_counts(stream_table(spark, base, "sensor_readings"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def _labelled(batch: DataFrame, carried: int | None, delay_ms: int, lateness_ms: int) -> DataFrame:
    """A micro-batch with each reading's window, watermark and lateness. ``carried`` is the largest
    time of earlier batches."""
    r = max_before(batch, "arrival_seq", "ts", "_before")
    wm = F.greatest(F.col("_before"), F.lit(carried).cast("bigint")) - F.lit(delay_ms)
    start = floor_to("ts", WINDOW_MS)
    last_ms = start + F.lit(WINDOW_MS - 1)
    cls = (
        F.when(wm.isNotNull() & (last_ms + F.lit(lateness_ms) <= wm), F.lit("dropped"))
        .when(wm.isNotNull() & (last_ms <= wm), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    return r.withColumn("window_start", start).withColumn("lateness", cls).withColumn("watermark", wm).drop("_before")


def late_counts_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, delay_ms: int = 10_000, lateness_ms: int = 10_000) -> None:
    """One micro-batch of the lateness counts. The watermark before a reading is the largest
    time of all earlier arrivals: the maximum carried from earlier batches (``_max``) or of
    earlier readings of this batch. Per-window counts of the batch go to a delta log (one
    folder per batch id, rewritten on replay); dropped readings go to a side output."""
    carried = None
    if _exists(spark, f"{root}/_max"):
        prev = spark.read.parquet(f"{root}/_max").where(F.col("batch_id") < batch_id)
        carried = prev.agg(F.max("max_ts")).first()[0]
    labelled = _labelled(batch, carried, delay_ms, lateness_ms)
    labelled.where(F.col("lateness") == "dropped").drop("lateness").write.mode("overwrite").parquet(f"{root}/dropped/batch_id={batch_id}")
    labelled.groupBy("sensor_id", "window_start").agg(
        F.count(F.when(F.col("lateness") == "on_time", 1)).alias("on_time"),
        F.count(F.when(F.col("lateness") == "late", 1)).alias("late"),
        F.count(F.when(F.col("lateness") == "dropped", 1)).alias("dropped"),
    ).write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")
    batch.agg(F.max("ts").alias("max_ts")).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/_max/batch_id={batch_id}")


def run_late_counts(readings: DataFrame, root: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Lateness counts over a stream delivered in arrival order."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        late_counts_batch(batch.sparkSession, batch, batch_id, root)

    q = readings.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def late_counts_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Per-window on-time, late and dropped counts summed over the batch log."""
    log = spark.read.parquet(f"{root}/counts")
    s = log.groupBy("sensor_id", "window_start").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"), F.sum("dropped").alias("dropped"))
    return s.withColumn("accepted", F.col("on_time") + F.col("late"))


OPEN_WINDOWS = "sensor_id string, window_start bigint, on_time bigint, late bigint"
FIRINGS = "sensor_id string, window_start bigint, firing bigint, late_seq bigint, readings bigint"


def revise_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, delay_ms: int = 10_000, lateness_ms: int = 10_000) -> None:
    """One micro-batch of window counts that are revised for late readings.

    Windows that can still change are kept with their counts from batch to batch (``open``), with the
    largest time seen (``latest``). A window fires when the watermark reaches its end, and again for each late
    reading. Every folder belongs to one batch and is written anew if the batch is repeated."""
    carried, known = None, spark.createDataFrame([], OPEN_WINDOWS)
    if batch_id:
        carried = spark.read.parquet(f"{root}/latest/batch_id={batch_id - 1}").first()[0]
        known = spark.read.schema(OPEN_WINDOWS).parquet(f"{root}/open/batch_id={batch_id - 1}")
    latest = max((t for t in (carried, batch.agg(F.max("ts")).first()[0]) if t is not None), default=None)
    mark = None if latest is None else latest - delay_ms
    labelled = _labelled(batch, carried, delay_ms, lateness_ms).persist()
    try:
        labelled.where("lateness = 'dropped'").drop("lateness").write.mode("overwrite").parquet(f"{root}/dropped/batch_id={batch_id}")
        window = ["sensor_id", "window_start"]
        counts = labelled.where("lateness <> 'dropped'").groupBy(*window).agg(
            F.count_if(F.col("lateness") == "on_time").alias("on_time"), F.count_if(F.col("lateness") == "late").alias("late")
        )
        earlier = known.withColumn("before", F.col("late"))
        merged = earlier.unionByName(counts, allowMissingColumns=True).groupBy(*window).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("on_time", "late", "before")]
        )
        end = F.col("window_start") + WINDOW_MS - 1
        closed = merged.where((F.col("on_time") > 0) & (end <= F.lit(mark)) & (F.lit(carried).isNull() | (end > F.lit(carried) - delay_ms)))
        # All readings of a window that are on time come before its late ones.
        order = Window.partitionBy(*window).orderBy("arrival_seq")
        late = labelled.where("lateness = 'late'").select(*window, F.col("arrival_seq").alias("late_seq"), F.row_number().over(order).alias("number"))
        base = merged.select(F.col("sensor_id").alias("_sensor"), F.col("window_start").alias("_start"), "on_time", "before")
        late = late.join(base, F.col("sensor_id").eqNullSafe(F.col("_sensor")) & (F.col("window_start") == F.col("_start")))
        so_far = F.col("before") + F.col("number")
        fired = _first_firings(closed).unionByName(
            late.select(*window, (F.when(F.col("on_time") > 0, 1).otherwise(0) + so_far).alias("firing"), "late_seq", (F.col("on_time") + so_far).alias("readings"))
        )
        fired.write.mode("overwrite").parquet(f"{root}/firings/batch_id={batch_id}")
        still_open = merged.where(F.lit(mark).isNull() | (end + lateness_ms > F.lit(mark))).drop("before")
        still_open.write.mode("overwrite").parquet(f"{root}/open/batch_id={batch_id}")
        spark.createDataFrame([(latest,)], "ts bigint").write.mode("overwrite").parquet(f"{root}/latest/batch_id={batch_id}")
    finally:
        labelled.unpersist()


def _first_firings(windows: DataFrame) -> DataFrame:
    one, none = F.lit(1).cast("bigint"), F.lit(None).cast("bigint")
    return windows.select("sensor_id", "window_start", one.alias("firing"), none.alias("late_seq"), F.col("on_time").alias("readings"))


def run_revised_counts(readings: DataFrame, root: str, checkpoint: str) -> None:
    """Window counts revised for late readings, over a stream delivered in arrival order."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        revise_batch(batch.sparkSession, batch, batch_id, root)

    drain(readings.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def all_firings(spark: SparkSession, root: str, delay_ms: int = 10_000) -> DataFrame:
    """The firings so far, and those of the windows that the end of the input closes."""
    if not _exists(spark, f"{root}/firings"):
        return spark.createDataFrame([], FIRINGS)
    last = spark.read.parquet(f"{root}/latest").agg(F.max(F.struct("batch_id", "ts"))).first()[0]
    waiting = spark.read.schema(OPEN_WINDOWS).parquet(f"{root}/open/batch_id={last.batch_id}")
    waiting = waiting.where((F.col("on_time") > 0) & (F.lit(last.ts).isNull() | (F.col("window_start") + WINDOW_MS - 1 > F.lit(last.ts) - delay_ms)))
    return spark.read.schema(FIRINGS).parquet(f"{root}/firings").select(*[c.split()[0] for c in FIRINGS.split(", ")]).unionByName(_first_firings(waiting))


def revised_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's 30-second window count when the window closes, and a revised one for every
    late reading that is still allowed."""
    use_utc(spark)
    root = work_dir(spark, "revised_counts")
    run_revised_counts(stream_table(spark, base, "sensor_readings"), root, f"{root}/checkpoint")
    return all_firings(spark, root)
