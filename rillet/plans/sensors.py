"""Jobs over sensor readings (epoch-millisecond times, an arrival number per reading)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to, format_epoch_ms
from rillet.operators.running import max_before, running_count
from rillet.operators.windows import sessions_in_blocks
from rillet.session import read_table, ship_package, use_utc, work_dir

WINDOW_MS = 30_000


def readings(spark: SparkSession, base: str, table: str = "sensor_readings") -> DataFrame:
    """A table of sensor readings, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, base, table)


def sensor_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per sensor in 30 s windows whose start is ``ts - ts mod 30000``."""
    r = readings(spark, base)
    start = floor_to("ts", WINDOW_MS)
    return r.groupBy("sensor_id", start.alias("window_start")).agg(F.count(F.lit(1)).alias("readings")).select(
        "sensor_id", "window_start", (F.col("window_start") + WINDOW_MS).alias("window_end"), "readings"
    )


def tumbling_window_rows(spark: SparkSession, base: str) -> DataFrame:
    """All readings of each sensor in each 30 s tumbling window, in arrival order."""
    r = readings(spark, base)
    start = floor_to("ts", WINDOW_MS)
    return r.groupBy("sensor_id", start.alias("window_start")).agg(
        F.sort_array(F.collect_list(F.struct("arrival_seq", "ts", "temperature"))).alias("readings")
    ).select("sensor_id", "window_start", (F.col("window_start") + WINDOW_MS).alias("window_end"), "readings")


def window_all_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings of all sensors together per 30 s window, with the number of distinct sensors."""
    r = readings(spark, base)
    per_sensor = r.groupBy(floor_to("ts", WINDOW_MS).alias("window_start"), "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    return per_sensor.groupBy("window_start").agg(F.sum("n").alias("readings"), F.count("sensor_id").alias("sensors"))


def session_windows(
    spark: SparkSession, base: str, gap_ms: int = 10_000, bucket_ms: int = 3_600_000, table: str = "sensor_readings"
) -> DataFrame:
    """Sessions of each sensor's readings, split where readings are more than ``gap_ms``
    apart (readings exactly ``gap_ms`` apart share a session). Computed in hour buckets, so a
    sensor that sends most readings is not one task."""
    r = readings(spark, base, table)
    return sessions_in_blocks(r, ["sensor_id"], "ts", gap_ms, bucket_ms, ["temperature"])


def session_windows_hot_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Sessions on a log to which one sensor sends a third of all readings."""
    return session_windows(spark, base, table="hot_sensor_readings")


def global_window_rows(spark: SparkSession, base: str) -> DataFrame:
    """One unbounded window per sensor, emitted once at the end of the input."""
    r = readings(spark, base)
    return r.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max("temperature").alias("max_temperature"),
    )


def last_value_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The latest reading of each sensor (greatest arrival number)."""
    r = readings(spark, base)
    last = r.groupBy("sensor_id").agg(F.max_by(F.struct("temperature", "ts", "arrival_seq"), "arrival_seq").alias("l"))
    return last.select(
        "sensor_id", F.col("l.temperature").alias("last_temperature"), F.col("l.ts").alias("last_ts"),
        F.col("l.arrival_seq").alias("last_arrival_seq"),
    )


def with_watermark(df: DataFrame, delay_ms: int, order: str = "arrival_seq", ts: str = "ts", out: str = "watermark", rows_per_block: int | None = None) -> DataFrame:
    """Adds the watermark seen by each row before it arrives: the largest time of all earlier
    arrivals minus ``delay_ms``; null for the first arrival."""
    kw = {} if rows_per_block is None else {"rows_per_block": rows_per_block}
    m = max_before(df, order, ts, "_max_before", **kw)
    return m.withColumn(out, F.col("_max_before") - F.lit(delay_ms)).drop("_max_before")


def late_rows_side_output(spark: SparkSession, base: str, delay_ms: int = 5_000) -> DataFrame:
    """Readings that arrive at or behind a watermark trailing the largest time seen by
    ``delay_ms``, set aside as late data."""
    r = with_watermark(readings(spark, base), delay_ms)
    return r.where(F.col("ts") <= F.col("watermark")).select("arrival_seq", "sensor_id", "ts", "temperature", "watermark")


def classify_lateness(df: DataFrame, size: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    """Labels each row on_time, late or dropped for windows of ``size`` ms: a window fires
    when the watermark reaches its last millisecond; rows within ``lateness_ms`` after that
    re-fire it, later ones are dropped."""
    w = with_watermark(df, delay_ms)
    start = floor_to("ts", size)
    last_ms = start + F.lit(size - 1)
    wm = F.col("watermark")
    cls = (
        F.when(wm.isNotNull() & (last_ms + F.lit(lateness_ms) <= wm), F.lit("dropped"))
        .when(wm.isNotNull() & (last_ms <= wm), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    return w.withColumn("window_start", start).withColumn("lateness", cls)


def late_window_counts(spark: SparkSession, base: str, delay_ms: int = 10_000, lateness_ms: int = 10_000) -> DataFrame:
    """Per-sensor 30 s window counts of on-time, late and dropped readings. Dropped readings
    are also written to a side output folder."""
    labelled = classify_lateness(readings(spark, base), WINDOW_MS, delay_ms, lateness_ms).persist()
    labelled.where(F.col("lateness") == "dropped").drop("lateness").write.mode("overwrite").parquet(work_dir(spark, "dropped_readings"))
    counts = labelled.groupBy("sensor_id", "window_start").agg(
        F.count(F.when(F.col("lateness") == "on_time", 1)).alias("on_time"),
        F.count(F.when(F.col("lateness") == "late", 1)).alias("late"),
        F.count(F.when(F.col("lateness") == "dropped", 1)).alias("dropped"),
    )
    return counts.withColumn("accepted", F.col("on_time") + F.col("late"))


def sensor_early_firing(spark: SparkSession, base: str, delay_ms: int = 5_000, every_ms: int = 1_000) -> DataFrame:
    """Early and final firings of per-sensor 30 s window counts.

    Readings are taken in arrival order; each reading sees the watermark of all arrivals up to
    it (largest time minus ``delay_ms``). A window fires at most once per ``every_ms`` of
    watermark, with its cumulative count (rows ahead of the watermark included), and fires a
    last time, ``final``, when the watermark passes its end; the end of the table closes the
    rest. Readings of a closed window no longer count. Counts of one window never fall.
    """
    end = F.col("window_start") + WINDOW_MS
    r = with_watermark(readings(spark, base), delay_ms, out="wm_before").where("ts IS NOT NULL")
    r = r.withColumn("window_start", floor_to("ts", WINDOW_MS))
    r = r.where(F.col("wm_before").isNull() | (F.col("wm_before") < end - 1))
    r = r.withColumn("wm", F.greatest(F.col("wm_before"), F.col("ts") - F.lit(delay_ms)))
    r = running_count(r, ["sensor_id", "window_start"], ["arrival_seq"], out="cum")
    fired = r.groupBy("sensor_id", "window_start", F.floor(F.col("wm") / every_ms).alias("wm_tick")).agg(
        F.max("cum").alias("count"), F.max("wm").alias("watermark")
    )
    is_last = F.lead("wm_tick").over(Window.partitionBy("sensor_id", "window_start").orderBy("wm_tick")).isNull()
    early = F.struct("watermark", "count", F.lit(False).alias("final"))
    closing = F.struct((end - 1).alias("watermark"), "count", F.lit(True).alias("final"))
    fired = fired.withColumn("is_last", is_last)
    firings = F.when(F.col("is_last"), F.array(early, closing)).otherwise(F.array(early))
    return fired.select("sensor_id", end.alias("window_end"), F.inline(firings))


def metric_records(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with a temperature as a metric record in JSON: name, timestamp, a tag map
    and a field map."""
    r = readings(spark, base).where(F.col("temperature").isNotNull())
    tags = F.when(F.col("sensor_id").isNull(), F.create_map().cast("map<string,string>")).otherwise(
        F.create_map(F.lit("sensor_id"), F.col("sensor_id"))
    )
    metric = F.to_json(F.struct(
        F.lit("temperature").alias("name"), F.col("ts").alias("timestamp"), tags.alias("tags"),
        F.create_map(F.lit("value"), F.col("temperature")).alias("fields"),
    ))
    return r.select("arrival_seq", metric.alias("metric"))


def format_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Epoch-millisecond times as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    r = readings(spark, base)
    return r.select("arrival_seq", "ts", format_epoch_ms("ts").alias("ts_text"))


def window_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """A user function over one sensor window: its bounds and all its rows in, one summary out."""
    temps = pdf["temperature"].dropna()
    ordered = pdf.sort_values("arrival_seq")
    return pd.DataFrame({
        "sensor_id": [pdf["sensor_id"].iloc[0]],
        "window_start": [int(pdf["window_start"].iloc[0])],
        "window_end": [int(pdf["window_start"].iloc[0]) + WINDOW_MS],
        "readings": [len(pdf)],
        "first_temperature": [ordered["temperature"].iloc[0]],
        "spread": [float(temps.max() - temps.min()) if len(temps) else None],
    })


def apply_window(spark: SparkSession, base: str) -> DataFrame:
    """A user function over each sensor's 30 s window: key, window bounds and all the
    window's rows go to ``window_stats`` (pandas, one Arrow batch per window)."""
    ship_package(spark)
    r = readings(spark, base).withColumn("window_start", floor_to("ts", WINDOW_MS))
    schema = "sensor_id string, window_start bigint, window_end bigint, readings bigint, first_temperature double, spread double"
    return r.groupBy("sensor_id", "window_start").applyInPandas(window_stats, schema)


# Yardstick SQL (DuckDB) for sensor_window_counts.
SENSOR_WINDOW_COUNTS_SQL = """
SELECT sensor_id, ts - ((ts % 30000) + 30000) % 30000 AS window_start,
       ts - ((ts % 30000) + 30000) % 30000 + 30000 AS window_end, count(*) AS readings
FROM sensor_readings GROUP BY ALL
"""

# Yardstick SQL (DuckDB) for global_window_rows.
GLOBAL_WINDOW_ROWS_SQL = """
SELECT sensor_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts, max(temperature) AS max_temperature
FROM sensor_readings GROUP BY sensor_id
"""

# Yardstick SQL (DuckDB) for last_value_per_key.
LAST_VALUE_PER_KEY_SQL = """
SELECT sensor_id, arg_max(temperature, arrival_seq) AS last_temperature, arg_max(ts, arrival_seq) AS last_ts,
       max(arrival_seq) AS last_arrival_seq
FROM sensor_readings GROUP BY sensor_id
"""

# Yardstick SQL (DuckDB) for window_all_counts.
WINDOW_ALL_COUNTS_SQL = """
SELECT ts - ((ts % 30000) + 30000) % 30000 AS window_start, count(*) AS readings, count(DISTINCT sensor_id) AS sensors
FROM sensor_readings GROUP BY 1
"""

# Yardstick SQL (DuckDB) for late_rows_side_output.
LATE_ROWS_SIDE_OUTPUT_SQL = """
WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark
  FROM sensor_readings)
SELECT arrival_seq, sensor_id, ts, temperature, watermark FROM w WHERE ts <= watermark
"""

# Yardstick SQL (DuckDB) for late_window_counts.
LATE_WINDOW_COUNTS_SQL = """
WITH w AS (
  SELECT *, max(ts) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm,
         ts - ((ts % 30000) + 30000) % 30000 AS s
  FROM sensor_readings),
c AS (
  SELECT sensor_id, s AS window_start,
         CASE WHEN wm IS NOT NULL AND s + 29999 + 10000 <= wm THEN 'dropped'
              WHEN wm IS NOT NULL AND s + 29999 <= wm THEN 'late' ELSE 'on_time' END AS k
  FROM w)
SELECT sensor_id, window_start, count(*) FILTER (k = 'on_time') AS on_time, count(*) FILTER (k = 'late') AS late,
       count(*) FILTER (k = 'dropped') AS dropped, count(*) FILTER (k <> 'dropped') AS accepted
FROM c GROUP BY ALL
"""

# Yardstick SQL (DuckDB) for session_windows.
SESSION_WINDOWS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) <= 10000 THEN 0 ELSE 1 END AS brk
  FROM sensor_readings),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT sensor_id, min(ts) AS session_start, max(ts) + 10000 AS session_end, count(*) AS readings,
       avg(temperature) AS avg_temperature
FROM s GROUP BY sensor_id, sid
"""
HOT_SENSOR_SESSIONS_SQL = SESSION_WINDOWS_SQL.replace("sensor_readings", "hot_sensor_readings")

# Yardstick SQL (DuckDB) for format_epoch_ms.
FORMAT_EPOCH_MS_SQL = """
SELECT arrival_seq, ts, strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') AS ts_text FROM sensor_readings
"""
