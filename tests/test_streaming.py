"""Streams equal their batch forms, also when the input arrives in several files and the
query stops and restarts from its checkpoint in between."""

import os

from pyspark.sql import functions as F

from rillet.plans import shop_changes, text
from rillet.session import read_table
from rillet.streaming import counts, gmv, orders_table, relay
from tests.compare import rows_of_spark


def _split(spark, base, name, folder, parts):
    """Write a table as ``parts`` files, in a shuffled arrival order."""
    df = read_table(spark, base, name)
    os.makedirs(folder, exist_ok=True)
    pieces = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).persist()
    for i in range(parts):
        pieces.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return df.schema


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_streaming_gmv_equals_batch_across_restart(spark, sf001, scratch):
    feed_dir = f"{scratch}/feed"
    df = read_table(spark, sf001, "change_feed")
    pieces = df.withColumn("_part", F.pmod(F.xxhash64("offset", "topic", "partition"), F.lit(4)))
    for i in range(2):
        pieces.where(F.col("_part") == i).drop("_part").write.parquet(f"{feed_dir}/p{i}")
    gmv.run_gmv_stream(_stream(spark, feed_dir, df.schema), f"{scratch}/out", f"{scratch}/cp")
    for i in range(2, 4):
        pieces.where(F.col("_part") == i).drop("_part").write.parquet(f"{feed_dir}/p{i}")
    # A repeated delivery of an earlier file counts once.
    pieces.where(F.col("_part") == 0).drop("_part").write.parquet(f"{feed_dir}/p9")
    gmv.run_gmv_stream(_stream(spark, feed_dir, df.schema), f"{scratch}/out", f"{scratch}/cp")
    # A replayed batch changes nothing.
    import glob

    last = max(int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{scratch}/out/deltas/batch_id=*"))
    gmv.apply_batch(spark, spark.read.parquet(f"{scratch}/out/current/changes/batch={last}").drop("batch_id"), last, f"{scratch}/out")
    got = gmv.gmv_from_log(spark, f"{scratch}/out/deltas")
    assert rows_of_spark(got) == rows_of_spark(shop_changes.daily_gmv(spark, sf001))


def test_message_counts_survive_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "word_lines")
    bounds = [0, 1000, 2000, None]
    folder = f"{scratch}/lines"
    for i in range(3):
        lo, hi = bounds[i], bounds[i + 1]
        part = lines.where(F.col("line_id") >= lo) if hi is None else lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi))
        part.write.parquet(f"{folder}/p{i}")
        counts.run_counts(_stream(spark, folder, lines.schema), f"{scratch}/out", f"{scratch}/cp")
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == got.select("line_id").distinct().count()
    assert rows_of_spark(got.select("line_id", "value", "seen_count")) == rows_of_spark(text.message_running_count(spark, sf001))


def test_relay_publishes_each_record_once(spark, sf001, scratch):
    schema = _split(spark, sf001, "change_feed", f"{scratch}/feed", 3)
    for _ in range(2):
        relay.run_relay(_stream(spark, f"{scratch}/feed", schema), f"{scratch}/topic", f"{scratch}/cp")
    got = spark.read.parquet(f"{scratch}/topic")
    want = read_table(spark, sf001, "change_feed").where((F.col("topic") == "shop.order_events") & F.col("value").isNotNull())
    assert got.count() == want.count()
    assert got.select("source_partition", "source_offset").distinct().count() == want.select("partition", "offset").distinct().count()


def test_orders_table_equals_current_orders(spark, sf001, scratch):
    schema = _split(spark, sf001, "change_feed", f"{scratch}/feed", 4)
    orders_table.run_orders_table(_stream(spark, f"{scratch}/feed", schema), f"{scratch}/table", f"{scratch}/cp")
    got = orders_table.read_orders_table(spark, f"{scratch}/table")
    want = shop_changes.current_orders(spark, sf001).select(*shop_changes.ORDER_FIELDS, F.date_format("order_date", "yyyy-MM-dd").alias("dt"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_pv_uv_stream_equals_batch(spark, sf001, scratch):
    from rillet.plans import visits
    from rillet.streaming import visits as visit_stream

    schema = _split(spark, sf001, "app_visits", f"{scratch}/visits", 3)
    visit_stream.run_pv_uv(_stream(spark, f"{scratch}/visits", schema), f"{scratch}/out", f"{scratch}/cp")
    assert rows_of_spark(visit_stream.current_pv_uv(spark, f"{scratch}/out")) == rows_of_spark(visits.app_pv_uv(spark, sf001))


def test_hot_items_stream_emits_closed_windows_once(spark, sf001, scratch):
    import datetime as dt
    from collections import Counter

    from rillet.streaming import hot_items

    log = read_table(spark, sf001, "user_behavior")
    folder = f"{scratch}/log"
    cuts = [0, 10000, 20000, 30000, None]
    for i in range(4):
        lo, hi = cuts[i], cuts[i + 1]
        part = log.where(F.col("ingest_seq") >= lo) if hi is None else log.where((F.col("ingest_seq") >= lo) & (F.col("ingest_seq") < hi))
        part.coalesce(1).write.parquet(f"{folder}/p{i}")
    # A far-future row made up for the test closes every window of the real rows.
    spark.createDataFrame([(10**9, 1, 1, 1, "pv", 4102444800)], log.schema).write.parquet(f"{folder}/p4")
    hot_items.run_hot_items(_stream(spark, folder, log.schema), f"{scratch}/out", f"{scratch}/cp")
    got = hot_items.read_hot_items(spark, f"{scratch}/out").where(F.col("window_end") < F.lit("2100-01-01").cast("timestamp"))

    # Expected: a micro-batch drops the views of windows closed by the watermark Spark uses for
    # late rows, which is that of the batch before: the largest time of all micro-batches but
    # the last two.
    rows = log.collect()
    parts = []
    for i in range(4):
        lo, hi = cuts[i], cuts[i + 1]
        parts.append([r for r in rows if r["ingest_seq"] >= lo and (hi is None or r["ingest_seq"] < hi)])
    maxima, cnt = [], Counter()
    for part in parts:
        mark = max(maxima[:-1]) if len(maxima) >= 2 else None
        for r in part:
            if r["behavior"] is not None and r["behavior"].lower() == "pv":
                last = r["ts"] - r["ts"] % 300
                for k in range(12):
                    s = last - 300 * k
                    if mark is None or s + 3600 > mark:
                        cnt[(s, r["item_id"])] += 1
        maxima.append(max(r["ts"] for r in part))
    byw = {}
    for (s, i), c in cnt.items():
        byw.setdefault(s, []).append((-c, i))
    want = Counter()
    for s, lst in byw.items():
        for rank, (nc, i) in enumerate(sorted(lst)[:3], 1):
            want[(dt.datetime.fromtimestamp(s + 3600, dt.timezone.utc).replace(tzinfo=None).isoformat(), rank, i, -nc)] += 1
    g = rows_of_spark(got)
    assert g == want, (len(g), len(want), sorted(g - want)[:4], sorted(want - g)[:4])


def test_gmv_changelog_replays_to_the_joined_gmv(spark, sf001, scratch):
    schema = _split(spark, sf001, "change_feed", f"{scratch}/feed", 4)
    gmv.run_gmv_changelog(_stream(spark, f"{scratch}/feed", schema), f"{scratch}/out", f"{scratch}/cp")
    replayed = gmv.gmv_from_envelopes(spark, f"{scratch}/out/topic")
    assert rows_of_spark(replayed) == rows_of_spark(shop_changes.daily_gmv_joined_frame(spark, sf001))
    env = spark.read.parquet(f"{scratch}/out/topic")
    # Every day changes at most once per batch: one retraction and one re-addition at most.
    assert env.groupBy("batch_id", "day_str", "change_op").count().where("count > 1").count() == 0


def test_early_window_counts_never_fall_and_end_at_the_batch_counts(spark, sf001, scratch):
    from rillet.plans import sensors as sensor_jobs
    from rillet.streaming import sensors as sensor_stream

    readings = read_table(spark, sf001, "sensor_readings")
    folder = f"{scratch}/readings"
    for i, (lo, hi) in enumerate([(0, 400000), (400000, None)]):
        part = readings.where(F.col("arrival_seq") >= lo) if hi is None else readings.where((F.col("arrival_seq") >= lo) & (F.col("arrival_seq") < hi))
        part.write.parquet(f"{folder}/p{i}")
    sensor_stream.run_early_counts(_stream(spark, folder, readings.schema), f"{scratch}/out", f"{scratch}/cp")
    log = spark.read.parquet(f"{scratch}/out")
    emitted = {}
    for r in log.orderBy("batch_id").collect():
        key = (r["sensor_id"], r["window_start"])
        assert r["count"] >= emitted.get(key, 0)
        emitted[key] = r["count"]
    final = {(r["sensor_id"], r["window_start"]): r["readings"] for r in sensor_stream.final_counts(spark, f"{scratch}/out").collect()}
    batch = {(r["sensor_id"], r["window_start"]): r["readings"] for r in sensor_jobs.sensor_window_counts(spark, sf001).collect()}
    # Late readings behind the watermark are dropped by the stream, never added.
    assert set(final) <= set(batch) and all(final[k] <= batch[k] for k in final)
    assert sum(final.values()) >= 0.9 * sum(batch.values())


def test_lookup_join_sees_the_dimension_at_processing_time(spark, sf001, scratch):
    from rillet.streaming import lookup

    feed = read_table(spark, sf001, "change_feed").where(F.col("topic") == "shop.order_events")
    folder = f"{scratch}/feed"
    feed.where(F.col("offset") % 2 == 0).write.parquet(f"{folder}/p0")
    products = shop_changes.materialize_products(spark, sf001)
    products.write.parquet(f"{scratch}/products/v1")
    # The second version of the dimension is made up for the test: every price doubled.
    products.withColumn("price", (F.col("price") * 2).cast("decimal(10,2)")).write.parquet(f"{scratch}/products/v2")
    version = {"path": f"{scratch}/products/v1"}

    def load(s):
        return s.read.parquet(version["path"])

    lookup.run_lookup_enrich(_stream(spark, folder, feed.schema), load, f"{scratch}/out", f"{scratch}/cp")
    version["path"] = f"{scratch}/products/v2"
    feed.where(F.col("offset") % 2 == 1).write.parquet(f"{folder}/p1")
    lookup.run_lookup_enrich(_stream(spark, folder, feed.schema), load, f"{scratch}/out", f"{scratch}/cp")

    out = spark.read.parquet(f"{scratch}/out")
    prices = {r["id"]: r["price"] for r in products.collect()}
    rows = out.where(F.col("product_price").isNotNull()).collect()
    assert rows and out.count() == feed.where(F.col("value").isNotNull()).count()
    for r in rows:
        factor = 1 if r["offset"] % 2 == 0 else 2
        assert r["product_price"] == prices[r["product_id"]] * factor


def test_late_counts_stream_equals_batch(spark, sf001, scratch):
    from rillet.plans import sensors as sensor_jobs
    from rillet.streaming import sensors as sensor_stream

    readings = read_table(spark, sf001, "sensor_readings")
    folder = f"{scratch}/readings"
    cuts = [0, 300000, 700000, None]
    for i in range(3):
        lo, hi = cuts[i], cuts[i + 1]
        part = readings.where(F.col("arrival_seq") >= lo) if hi is None else readings.where((F.col("arrival_seq") >= lo) & (F.col("arrival_seq") < hi))
        part.write.parquet(f"{folder}/p{i}")
        sensor_stream.run_late_counts(_stream(spark, folder, readings.schema), f"{scratch}/out", f"{scratch}/cp")
    got = sensor_stream.late_counts_from_log(spark, f"{scratch}/out")
    assert rows_of_spark(got) == rows_of_spark(sensor_jobs.late_window_counts(spark, sf001))


def test_tagged_batches_stream_equals_batch(spark, sf001, scratch):
    from rillet.plans import messaging
    from rillet.streaming import queues

    steps = read_table(spark, sf001, "order_steps")
    folder = f"{scratch}/steps"
    cuts = [0, 40000, 70000, None]
    for i in range(3):
        lo, hi = cuts[i], cuts[i + 1]
        part = steps.where(F.col("send_seq") >= lo) if hi is None else steps.where((F.col("send_seq") >= lo) & (F.col("send_seq") < hi))
        part.write.parquet(f"{folder}/p{i}")
        queues.run_tagged_batches(_stream(spark, folder, steps.schema), f"{scratch}/out", f"{scratch}/cp")
    got = queues.published(spark, f"{scratch}/out")
    assert rows_of_spark(got) == rows_of_spark(messaging.tagged_batches(spark, sf001))


def test_enriched_orders_stream_equals_batch(spark, sf001, scratch):
    from rillet.streaming import enrich

    schema = _split(spark, sf001, "change_feed", f"{scratch}/feed", 4)
    enrich.run_enrich(_stream(spark, f"{scratch}/feed", schema), f"{scratch}/out", f"{scratch}/cp")
    assert rows_of_spark(enrich.read_enriched(spark, f"{scratch}/out")) == rows_of_spark(shop_changes.enrich_orders(spark, sf001))


def test_jvm_message_counts_survive_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "word_lines")
    bounds = [0, 1000, 2000, None]
    folder = f"{scratch}/lines"
    for i in range(3):
        lo, hi = bounds[i], bounds[i + 1]
        part = lines.where(F.col("line_id") >= lo) if hi is None else lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi))
        part.write.parquet(f"{folder}/p{i}")
        counts.run_count_batches(_stream(spark, folder, lines.schema), f"{scratch}/root", f"{scratch}/cp")
    got = spark.read.parquet(f"{scratch}/root/out").select("line_id", "value", "seen_count")
    assert rows_of_spark(got) == rows_of_spark(text.message_running_count(spark, sf001))
    # Replaying the last batch gives the same rows.
    last = max(r[0] for r in spark.read.parquet(f"{scratch}/root/out").select("batch_id").distinct().collect())
    replay = lines.where(F.col("line_id") >= 2000)
    counts.count_batch(spark, replay, last, f"{scratch}/root")
    again = spark.read.parquet(f"{scratch}/root/out").select("line_id", "value", "seen_count")
    assert rows_of_spark(again) == rows_of_spark(text.message_running_count(spark, sf001))


def test_append_join_stream_equals_batch(spark, sf001, scratch):
    from rillet.streaming import enrich

    schema = _split(spark, sf001, "change_feed", f"{scratch}/feed", 4)
    enrich.run_append_enrich(_stream(spark, f"{scratch}/feed", schema), f"{scratch}/out", f"{scratch}/cp")
    got = enrich.read_append_enriched(spark, f"{scratch}/out")
    assert rows_of_spark(got) == rows_of_spark(shop_changes.append_order_enrich(spark, sf001))
