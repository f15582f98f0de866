"""Hour partitions written from a stream: what is committed when, also across stops."""

import datetime as dt
import os
import zoneinfo
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.plans import visits
from rillet.session import read_table, work_dir
from rillet.streaming import hourly
from tests.compare import assert_same, duck, rows_of_spark

ZONE = zoneinfo.ZoneInfo("Asia/Shanghai")


def expected(rows):
    """Partitions and whether the largest time lies over a minute after their start."""
    times = [r.ts.replace(tzinfo=dt.timezone.utc) if r.ts else None for r in rows]
    mark = max((t for t in times if t), default=None)
    out = {}
    for t in times:
        local = t.astimezone(ZONE) if t else None
        key = (local.strftime("%Y-%m-%d"), local.strftime("%H")) if t else ("default", "default")
        start = local.replace(minute=0, second=0, microsecond=0) if t else None
        out[key] = (out.get(key, (0,))[0] + 1, bool(t) and mark > start + dt.timedelta(minutes=1))
    return Counter((*k, *v) for k, v in out.items())


def visible(spark, table):
    return {tuple(p.split("=")[1] for p in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def test_partitions_are_committed_when_due(spark, data_root, scratch):
    """In three runs, with late rows, rows without a time, and a stop between the steps of a batch."""
    src = read_table(spark, f"{data_root}/odd", "app_visits").where("app < 20")
    odd = src.limit(3).withColumn("ts", F.lit(None).cast(src.schema["ts"].dataType))
    src = src.unionByName(odd).withColumn("part", F.when(F.col("ts") < "2025-11-05", 0).when(F.rand(3) < 0.3, 0).otherwise(F.when(F.col("ts") < "2025-11-08", 1).otherwise(2)))
    src.write.parquet(f"{scratch}/source")
    src = spark.read.parquet(f"{scratch}/source")
    path, table = f"{scratch}/table", "visits_" + os.path.basename(scratch).replace("-", "_")
    schema = src.drop("part").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed/*")
        hourly.run_hourly(stream, path, f"{scratch}/checkpoint", table=table)

    for part in range(3):
        src.where(F.col("part") == part).drop("part").repartition(2).write.parquet(f"{scratch}/feed/p{part}")
        if part == 1:
            with pytest.MonkeyPatch.context() as broken, pytest.raises(Exception, match="stopped"):
                broken.setattr(hourly, "_make_visible", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                run()
        run()
        so_far = expected(src.where(F.col("part") <= part).collect())
        assert rows_of_spark(hourly.ledger(spark, path).select("dt", "hr", "rows", "committed")) == so_far
        due = {(k[0], k[1]) for k in so_far if k[3]}
        assert visible(spark, table) == due
        assert {(d, h) for d, h, *_ in so_far if os.path.exists(f"{path}/dt={d}/hr={h}/_SUCCESS")} == due
        assert spark.table(table).count() == sum(k[2] for k in so_far if k[3])
    run()
    assert spark.read.schema(src.drop("part").schema).parquet(path).count() == src.count()
    hourly.finish(spark, path, table)
    assert spark.table(table).count() == src.count()


def test_query_matches_sql_and_the_batch_write(spark, sf001):
    got = hourly.stream_visits_to_partitions(spark, sf001)
    assert_same(got, duck(sf001, ["app_visits"]), hourly.STREAM_VISITS_TO_PARTITIONS_SQL)
    assert rows_of_spark(got.drop("committed")) == rows_of_spark(visits.hourly_partitioned_write(spark, sf001))


def test_empty_stream(spark):
    path = work_dir(spark, "no_visits")
    spark.createDataFrame([], "app int, ts timestamp").write.parquet(f"{path}/feed")
    hourly.run_hourly(spark.readStream.schema("app int, ts timestamp").parquet(f"{path}/feed"), f"{path}/table", f"{path}/checkpoint")
    assert hourly.ledger(spark, f"{path}/table").collect() == []
