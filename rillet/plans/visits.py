"""Jobs over app visits: page views and distinct users, hour-partitioned writes, catalog
registration of partitioned folders."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.aggregates import bucket_key, pv_uv
from rillet.session import read_table, use_utc, work_dir

# Apps numbered under this threshold fold into one bucket.
SMALL_APP_THRESHOLD = 50
SMALL_APP_BUCKET = 1


def visits(spark: SparkSession, base: str) -> DataFrame:
    """The app visits table, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, base, "app_visits")


def app_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Page views and exact distinct users per app bucket (apps under 50 fold into app 1,
    which makes that bucket hot; the two-phase count spreads it by user)."""
    v = visits(spark, base).withColumn("app_bucket", bucket_key("app", SMALL_APP_THRESHOLD, SMALL_APP_BUCKET).cast("int"))
    return pv_uv(v, ["app_bucket"], "user_id")


def hour_partitions(df: DataFrame, ts: str, zone: str) -> DataFrame:
    """``dt`` (yyyy-MM-dd) and ``hr`` (HH) of ``ts`` in ``zone``; null times go to
    ``default``/``default``."""
    local = F.from_utc_timestamp(F.col(ts), zone)
    dt = F.coalesce(F.date_format(local, "yyyy-MM-dd"), F.lit("default"))
    hr = F.coalesce(F.date_format(local, "HH"), F.lit("default"))
    return df.withColumn("dt", dt).withColumn("hr", hr)


def partition_start(zone: str) -> Column:
    """When the hour of a partition begins; null for the default partition."""
    return F.to_utc_timestamp(F.try_to_timestamp(F.concat_ws(" ", "dt", F.concat("hr", F.lit(":00:00")))), zone)


def write_hour_partitioned(spark: SparkSession, df: DataFrame, path: str, ts: str, zone: str, delay_seconds: int = 60, table: str | None = None) -> DataFrame:
    """Write rows partitioned by day and hour in ``zone``, then commit each partition: a
    partition is complete once the watermark (the largest time seen) passes its start plus
    the delay, and at the end of the input all are. A committed partition gets a
    ``_SUCCESS`` file and is registered in the catalog when ``table`` is given.

    Returns one row per partition with its row count and whether it was complete before the
    end of the input.
    """
    parts = hour_partitions(df, ts, zone)
    parts.write.mode("append").partitionBy("dt", "hr").parquet(path)
    written = spark.read.schema(parts.schema).parquet(path)
    watermark = df.agg(F.max(ts)).first()[0]
    counts = written.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("complete_before_end", F.coalesce(F.lit(watermark).cast("timestamp") > partition_start(zone) + F.expr(f"INTERVAL {delay_seconds} SECONDS"), F.lit(False)))
    result = counts.persist()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for r in result.select("dt", "hr").collect():
        p = jvm.org.apache.hadoop.fs.Path(f"{path}/dt={r['dt']}/hr={r['hr']}/_SUCCESS")
        p.getFileSystem(conf).create(p, True).close()
    if table:
        register_hour_table(spark, table, path, parts.schema)
    return result


def create_hour_table(spark: SparkSession, table: str, path: str, schema) -> None:
    """Catalog table over a dt/hr-partitioned folder (partition values kept as text), without
    any partition yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in ("dt", "hr"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, dt string, hr string) USING parquet PARTITIONED BY (dt, hr) LOCATION '{path}'"
    )


def register_hour_table(spark: SparkSession, table: str, path: str, schema) -> None:
    """The catalog table with every partition folder registered."""
    create_hour_table(spark, table, path, schema)
    spark.catalog.recoverPartitions(table)


def hourly_partitioned_write(spark: SparkSession, base: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """App visits written into a day/hour-partitioned table in ``zone``; one row per
    partition with the rows written."""
    path = work_dir(spark, "hourly")
    table = "hourly_" + os.path.basename(path).replace("-", "_")
    v = visits(spark, base).select("app", "channel", "user_id", "ts")
    out = write_hour_partitioned(spark, v, path, "ts", zone, table=table)
    return out.select("dt", "hr", "rows")


def registered_partition_counts(spark: SparkSession, path: str, table: str, schema) -> DataFrame:
    """Register a folder partitioned by dt and hr (one folder level each) as a catalog table,
    sync all its partitions, and count rows per partition through the catalog. Running it
    twice changes nothing."""
    register_hour_table(spark, table, path, schema)
    return spark.table(table).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("rows"))


# Yardstick SQL (DuckDB) for app_pv_uv.
APP_PV_UV_SQL = """
SELECT (CASE WHEN app < 50 THEN 1 ELSE app END)::INT AS app_bucket, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM app_visits GROUP BY 1
"""
