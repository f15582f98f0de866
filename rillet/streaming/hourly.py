"""Hour-partitioned writes from a stream, each partition made visible once it is due.

Each micro-batch appends its rows under ``dt=.../hr=...`` (in a set time zone), then writes a
ledger: one row per partition with the rows written so far and whether the watermark, the
largest time seen, has passed its start by the delay. Partitions that are newly due get a
``_SUCCESS`` file and a catalog entry; readers of the catalog table see no others. Every step
can be repeated, so a batch that was stopped halfway is simply run again. A table belongs to
one checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.tables import _exists, insert_once, touch
from rillet.plans.visits import create_hour_table, hour_partitions, partition_start
from rillet.session import stream_table, use_utc, work_dir
from rillet.streaming.common import drain

LEDGER = "dt string, hr string, rows bigint, latest timestamp, committed boolean"


def ledger(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The partitions written so far (or before a batch): dt, hr, rows, latest time, committed."""
    if not _exists(spark, f"{path}/_ledger"):
        return spark.createDataFrame([], LEDGER)
    log = spark.read.schema(f"{LEDGER}, batch_id bigint").parquet(f"{path}/_ledger")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == last).drop("batch_id")


def _updated(known: DataFrame, parts: DataFrame, ts: str, zone: str, delay_seconds: int) -> DataFrame:
    """The ledger after a batch. It holds one row per hour, so one task can find the watermark."""
    new = parts.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("rows"), F.max(ts).cast("timestamp").alias("latest"))
    merged = known.drop("committed").unionByName(new).groupBy("dt", "hr").agg(F.sum("rows").alias("rows"), F.max("latest").alias("latest"))
    watermark = F.max("latest").over(Window.partitionBy(F.lit(0)))
    due = watermark > partition_start(zone) + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return merged.withColumn("committed", F.coalesce(due, F.lit(False)))


def _make_visible(spark: SparkSession, path: str, table: str | None, partitions: DataFrame) -> None:
    """Mark partitions as complete and add them to the catalog table; repeating it changes nothing."""
    found = partitions.select("dt", "hr").collect()
    for dt, hr in found:
        touch(spark, f"{path}/dt={dt}/hr={hr}/_SUCCESS")
    if table and found:
        added = " ".join(f"PARTITION (dt = '{dt}', hr = '{hr}')" for dt, hr in found)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")


def run_hourly(visits: DataFrame, path: str, checkpoint: str, ts: str = "ts", zone: str = "Asia/Shanghai", delay_seconds: int = 60, table: str | None = None, timeout_seconds: int | None = None) -> None:
    """Write a visits stream into hour partitions and commit those that the watermark has
    passed by the delay. Rows without a time go to a partition that is never committed, and late
    rows to theirs, committed or not. The end of the input commits nothing by itself."""
    use_utc(visits.sparkSession)
    if table:
        create_hour_table(visits.sparkSession, table, path, visits.schema)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = hour_partitions(batch, ts, zone)
        insert_once(spark, parts, path, f"batch-{batch_id}", ("dt", "hr"))
        known = ledger(spark, path, before=batch_id)
        written = f"{path}/_ledger/batch_id={batch_id}"
        _updated(known, parts, ts, zone, delay_seconds).coalesce(1).write.mode("overwrite").parquet(written)
        committed = spark.read.schema(LEDGER).parquet(written).where("committed")
        _make_visible(spark, path, table, committed.join(known.where("committed"), ["dt", "hr"], "left_anti"))

    q = visits.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)
    if table:
        # Late rows may have come to partitions whose files this session has listed.
        visits.sparkSession.catalog.refreshTable(table)


def finish(spark: SparkSession, path: str, table: str | None = None) -> None:
    """Make every partition visible that is still open, when no more rows will come."""
    _make_visible(spark, path, table, ledger(spark, path).where("NOT committed"))


def stream_visits_to_partitions(spark: SparkSession, base: str) -> DataFrame:
    """App visits streamed into a table partitioned by day and hour: one row per partition with
    the rows written and whether it is committed."""
    path = work_dir(spark, "visits_by_hour")
    table = "visits_" + os.path.basename(path).replace("-", "_")
    run_hourly(stream_table(spark, base, "app_visits"), f"{path}/table", f"{path}/checkpoint", table=table)
    return ledger(spark, f"{path}/table").select("dt", "hr", "rows", "committed")


# The same partitions by a DuckDB statement.
STREAM_VISITS_TO_PARTITIONS_SQL = """
WITH v AS (SELECT ts::TIMESTAMPTZ AT TIME ZONE 'Asia/Shanghai' AS local FROM app_visits),
h AS (SELECT date_trunc('hour', local) AS start, count(*) AS n FROM v GROUP BY ALL)
SELECT coalesce(strftime(start, '%Y-%m-%d'), 'default') AS dt, coalesce(strftime(start, '%H'), 'default') AS hr, n AS "rows",
       coalesce((SELECT max(local) FROM v) > start + INTERVAL 1 MINUTE, false) AS committed
FROM h
"""
