"""File and topic readers on small files written by the tests, odd lines included."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.sources.files import BEHAVIOR_CSV_SCHEMA, read_csv, read_lines, write_csv
from rillet.sources.topics import decode_json_messages, keyed_text
from rillet.plans.shop_changes import ORDER_MESSAGE

LINES = ["first line", "", "   ", "\t", "  padded  ", "中文 é", "first line", "x"]


def _write_text(folder):
    os.makedirs(folder)
    for i, chunk in enumerate([LINES[:3], LINES[3:6], LINES[6:]]):
        with open(os.path.join(folder, f"part{i}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(chunk) + "\n")


def test_text_lines_batch_and_stream(spark, scratch):
    folder = f"{scratch}/text"
    _write_text(folder)
    want = sorted(line for line in LINES if line.strip())
    assert sorted(r[0] for r in read_lines(spark, folder).collect()) == want
    q = (read_lines(spark, folder, stream=True, max_files_per_trigger=1).writeStream.format("parquet")
         .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    q.awaitTermination(120)
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/out").collect()) == want


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    rows = [(1, 10, 3, " pv", 100), (None, 11, None, "Buy", 101), (3, 12, 5, None, 102), (4, 13, 6, "a,b", 103)]
    df = spark.createDataFrame(rows, BEHAVIOR_CSV_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", BEHAVIOR_CSV_SCHEMA)
    assert sorted(back.collect(), key=lambda r: r["ts"]) == sorted(df.collect(), key=lambda r: r["ts"])


def test_csv_bad_line_stops_the_read(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/x.csv", "w") as f:
        f.write("1,10,3,pv,100\nnot_a_number,10,3,pv,100\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/bad", BEHAVIOR_CSV_SCHEMA).collect()


def test_topic_text_and_json_messages(spark):
    # Made-up topic records for the test: a good message, a mistyped field, bad JSON,
    # a JSON array and a tombstone.
    values = [b'{"order_number": 5, "quantity": 2, "extra": true}', b'{"order_number": "5"}', b"{bad", b"[1]", None]
    rows = [(b"k" if i == 0 else None, v, "t", 0, i) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    text = keyed_text(records.withColumn("timestamp", F.current_timestamp())).orderBy("offset").collect()
    assert [r["key_text"] for r in text] == ["k", None, None, None, None]
    assert text[4]["value_text"] is None
    good, bad = decode_json_messages(records, ORDER_MESSAGE)
    assert sorted((r["offset"], r["order_number"], r["quantity"]) for r in good.collect()) == [(0, 5, 2), (1, None, None)]
    assert sorted(r["offset"] for r in bad.collect()) == [2, 3]
