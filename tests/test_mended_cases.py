"""Cases in which a job must not lose, double or invent rows. All values are made up."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from rillet.functions.jsonrows import is_object, parse_json
from rillet.operators import changelog as cl
from rillet.operators import tables as kt
from rillet.operators.aggregates import IncrementalAggregate, sliding_aggregate
from rillet.plans import behavior, sensors
from rillet.plans.visits import write_hour_partitioned
from rillet.session import read_table
from rillet.streaming import hot_items
from rillet.streaming.common import drain

BROKEN = ['{"a":1} x', '{"a":1}]', '{"a":1}}', "{'a':1}", '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1', "", None]


def test_a_limit_on_a_stream_is_an_error_and_not_a_partial_result(spark, scratch):
    for k in range(4):
        spark.range(k, k + 1).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")

    def start(name, seconds):
        def slow(batch, n):
            time.sleep(seconds)
            batch.write.mode("append").parquet(f"{scratch}/{name}")

        return stream.writeStream.foreachBatch(slow).option("checkpointLocation", f"{scratch}/{name}-mark").trigger(availableNow=True).start()

    with pytest.raises(TimeoutError):
        drain(start("cut", 3), 1)
    drain(start("whole", 0.1))
    assert spark.read.parquet(f"{scratch}/whole").count() == 4


def test_only_whole_json_is_json(spark):
    rows = spark.createDataFrame([(x,) for x in ['{"a":1}', ' {"a": 1} ', *BROKEN]], "value string")
    assert [r[0] for r in rows.select(is_object(parse_json("value"))).collect()] == [True, True] + [False] * len(BROKEN)


def test_only_whole_envelopes_are_decoded(spark):
    image = spark.createDataFrame([], "id long, name string").schema
    good = '{"op":"c","before":null,"after":{"id":1,"name":"n"},"source":{"file":"f.1","pos":4,"ts_ms":5}}'
    bad = [good + " x", good + "]", good + "}", good + good, good.replace('"', "'"), good[:-1]]
    records = spark.createDataFrame([(x,) for x in [good, *bad, None]], "value string")
    changes, rejects = cl.decode_envelopes(records, image)
    assert [(r.id, r.name, r.source_pos) for r in changes.collect()] == [(1, "n", 4)]
    assert sorted(r.raw_value for r in rejects.collect()) == sorted(bad)


def test_an_update_of_the_key_leaves_the_old_key(spark):
    changes = [(1, "a", "+I", "f.1", 1), (1, "a", "-U", "f.1", 2), (2, "b", "+U", "f.1", 2)]
    frame = spark.createDataFrame(changes, "id long, name string, change_op string, source_file string, source_pos long")
    assert sorted(tuple(r) for r in cl.materialize(frame, ["id"], ["id", "name"]).collect()) == [(1, "a"), (2, "b")]


def test_rows_without_a_time_go_to_the_default_partition(spark, scratch):
    visits = [(1, dt.datetime(2025, 11, 3, 5)), (2, None)]
    got = write_hour_partitioned(spark, spark.createDataFrame(visits, "app int, ts timestamp"), f"{scratch}/t", "ts", "UTC").collect()
    assert sorted((r.dt, r.hr, r.rows, r.complete_before_end) for r in got) == [("2025-11-03", "05", 1, False), ("default", "default", 1, False)]


def keyed(spark, ids, part):
    return spark.createDataFrame([(k, f"n{k}", part) for k in ids], f"id long, name string, {kt.PARTITION_COLUMN} string")


def test_emptied_partitions_go(spark, scratch):
    path, name = f"{scratch}/t", "emptied_" + os.path.basename(scratch).replace("-", "_")
    kt.create(keyed(spark, [1, 2], "dt=a").unionByName(keyed(spark, [3], "dt=b")), path)
    kt.register(spark, name, path)
    kt.delete(spark, path, keyed(spark, [3], "dt=b"), ["id", kt.PARTITION_COLUMN], ["id", "name"])
    kt.register(spark, name, path)
    assert len([d for d in os.listdir(path) if d.startswith(kt.PARTITION_COLUMN)]) == 1
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 1 and spark.table(name).count() == 2
    spark.sql(f"DROP TABLE {name}")


def test_a_repeated_insert_adds_nothing(spark, scratch):
    path, rows = f"{scratch}/t", keyed(spark, range(50), "dt=a").unionByName(keyed(spark, range(9), "dt=b"))
    for _ in range(2):
        kt.insert_once(spark, rows, path, "batch-0")
    assert kt.read_keyed(spark, path).count() == 59
    kt.insert_once(spark, rows, path, "batch-1")
    assert kt.read_keyed(spark, path).count() == 118


def test_compaction_leaves_one_small_file_at_most(spark, scratch):
    path, small, most = f"{scratch}/t", 25_000, 32_000
    for part, rows in (("dt=a", 1200), ("dt=b", 2500), ("dt=c", 6500), ("dt=d", 33000)):
        text = F.concat(*[F.md5(F.concat("id", F.lit(k)).cast("string")) for k in range(1)])
        frame = spark.range(rows).select("id", text.alias("name"), F.lit(part).alias(kt.PARTITION_COLUMN))
        frame.repartition(rows // 600 + 2).write.mode("append").partitionBy(kt.PARTITION_COLUMN).parquet(path)
    before = kt.read_keyed(spark, path).count()
    kt.compact(spark, path, ["id", "name"], small, most)
    assert kt.read_keyed(spark, path).count() == before
    for folder in (d for d in os.listdir(path) if d.startswith(kt.PARTITION_COLUMN)):
        sizes = [os.path.getsize(f"{path}/{folder}/{f}") for f in os.listdir(f"{path}/{folder}") if f.endswith(".parquet")]
        assert sum(s < small for s in sizes) <= 1 and max(sizes) <= most, (folder, sizes)


def test_partition_paths_take_any_number_of_fields(spark):
    rows = spark.createDataFrame([("a", 1), ("", None)], "dt string, hr int")
    paths = rows.select(kt.partition_path(), kt.partition_path("dt"), kt.partition_path("dt", "hr")).collect()
    assert [tuple(r) for r in paths] == [("", "dt=a", "dt=a/hr=1"), ("", "dt=default", "dt=default/hr=default")]


def test_every_sensor_window_closes_once(spark, scratch):
    times = [1_000, 2_000, 29_000, 40_000, 5_000, 61_000, 29_999, 100_000, None]
    rows = [("s", t, 1.0, k) for k, t in enumerate(times)] + [("quiet", 3_000, 1.0, -1)]
    spark.createDataFrame(rows, "sensor_id string, ts long, temperature double, arrival_seq long").write.parquet(f"{scratch}/sensor_readings.parquet")
    fired = sensors.sensor_early_firing(spark, scratch).collect()
    closing = sorted((r.sensor_id, r.window_end, r.watermark, r["count"]) for r in fired if r.final)
    assert closing == [("quiet", 30_000, 29_999, 1), ("s", 30_000, 29_999, 3), ("s", 60_000, 59_999, 1), ("s", 90_000, 89_999, 1), ("s", 120_000, 119_999, 1)]
    seconds = [(r.sensor_id, r.window_end, r.watermark // 1000) for r in fired if not r.final]
    assert len(seconds) == len(set(seconds)) > 0


@pytest.mark.parametrize("cuts", [1, 5])
def test_hot_items_do_not_depend_on_the_batches(spark, sf001, scratch, cuts):
    log = read_table(spark, sf001, "user_behavior")
    total = log.count()
    for k in range(cuts):
        part = log.where((F.col("ingest_seq") * cuts / (total + 1)).cast("int") == k) if k < cuts - 1 else log.where(F.col("ingest_seq") * cuts / (total + 1) >= k)
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        time.sleep(0.05)
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/log")
    hot_items.run_ordered_hot_items(stream, f"{scratch}/out", f"{scratch}/mark")
    got = hot_items.finished_hot_items(spark, f"{scratch}/out").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, behavior.streaming_hot_items(spark, sf001).collect()))
    assert len({(r.window_end, r.item_rank) for r in got}) == len(got)


def test_a_user_aggregate_merges_its_slots(spark):
    """The largest amount per item and window, against a plain loop."""
    largest = IncrementalAggregate(create=lambda: F.lit(0), add=lambda: F.col("amount"), merge=F.max, result=lambda x: x * 10)
    rows = [(k % 3, k * 7 % 50, k * 13 % 31) for k in range(60)]
    got = sliding_aggregate(spark.createDataFrame(rows, "item int, ts long, amount int"), ["item"], "ts", 20, 5, largest, "top").collect()
    wanted = {}
    for item, ts, amount in rows:
        for start in range(ts - ts % 5 - 15, ts + 1, 5):
            wanted[item, start] = max(wanted.get((item, start), 0), amount * 10)
    assert {(r.item, r.window_start): r.top for r in got} == wanted


def test_an_hour_written_twice_counts_once(spark, scratch):
    visits = spark.createDataFrame([("2025-11-03", "05", 1), ("2025-11-03", "06", 2)], "dt string, hr string, app int")
    for _ in range(2):
        kt.insert_once(spark, visits, f"{scratch}/t", "batch-0", ("dt", "hr"))
    assert sorted(r.app for r in spark.read.parquet(f"{scratch}/t").collect()) == [1, 2]
