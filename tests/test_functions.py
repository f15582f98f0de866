"""Scalar helpers on small hand-made rows, odd values included."""

import datetime as dt
from rillet.functions.hashing import hash_code, md5_hex, md5_rounds
from rillet.functions.jsonrows import json_to_rows
from rillet.functions.timefmt import add_time, build_date, day_interval, format_epoch_ms, format_time, parse_time
from pyspark.sql.types import LongType, StringType, StructType


def test_hash_code_matches_known_values(spark):
    df = spark.createDataFrame([("",), ("a",), ("hello",), ("hello world",), ("\U0001F600",), (None,)], "s string")
    got = [r[0] for r in df.select(hash_code("s")).collect()]
    assert got == ["0", "1164", "1189947864", "54436144", "21274788", None]


def test_hash_code_equals_python_brute_force(spark):
    def java_hash(s):
        data = s.encode("utf-16-be")
        h = 0
        for i in range(0, len(data), 2):
            h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        h = (h * 12) & 0xFFFFFFFF
        return str(h - (1 << 32) if h >= (1 << 31) else h)

    words = ["Zx", "ünïcødé", "中文字", "a" * 300, "AC110000000000009E3779B1"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(hash_code("s")).collect()]
    assert got == [java_hash(w) for w in words]


def test_md5_without_leading_zeros(spark):
    import hashlib

    df = spark.createDataFrame([("a",), ("",), ("中",)], "s string")
    rows = df.select(md5_hex("s").alias("one"), md5_rounds("s", 3).alias("three")).collect()
    assert rows[0]["one"] == "cc175b9c0f1b6a831c399e269772661"

    def rounds(s, n):
        for _ in range(n):
            s = hashlib.md5(s.encode()).hexdigest().lstrip("0") or "0"
        return s

    assert [r["three"] for r in rows] == [rounds(s, 3) for s in ["a", "", "中"]]
    assert [r["one"] for r in rows] == [rounds(s, 1) for s in ["a", "", "中"]]


def test_time_helpers(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 31, 10, 0), dt.datetime(2024, 2, 1, 23, 0), dt.datetime(2024, 2, 2, 1, 0)), (None, None, None)],
        "ts timestamp, a timestamp, b timestamp",
    )
    r = df.select(
        add_time("ts", "month", 1).alias("m"), add_time("ts", "minute", 90).alias("mi"), add_time("ts", "year", 1).alias("y"),
        day_interval("a", "b").alias("d"), format_time("ts").alias("f"),
    ).collect()
    assert r[0]["m"] == dt.datetime(2024, 2, 29, 10, 0)
    assert r[0]["mi"] == dt.datetime(2024, 1, 31, 11, 30)
    assert r[0]["y"] == dt.datetime(2025, 1, 31, 10, 0)
    assert r[0]["d"] == 0
    assert r[0]["f"] == "2024/01/31 10:00:00"
    assert r[1]["m"] is None and r[1]["d"] is None and r[1]["f"] == ""


def test_build_date_rolls_over(spark):
    df = spark.createDataFrame([(2021, 13, 32), (2025, 0, 1), (2025, 3, 0), (2024, 2, 30)], "y int, m int, d int")
    got = [r[0] for r in df.select(build_date("y", "m", "d")).collect()]
    assert got == [dt.date(2022, 2, 1), dt.date(2024, 12, 1), dt.date(2025, 2, 28), dt.date(2024, 3, 1)]


def test_parse_and_format_epoch(spark):
    df = spark.createDataFrame([("2025-11-03 00:02:48.012",), ("junk",), ("2025-02-30 00:00:00.000",), ("2025-11-03 00:02:48.012x",)], "t string")
    got = [r[0] for r in df.select(parse_time("t", "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == [dt.datetime(2025, 11, 3, 0, 2, 48, 12000), None, None, None]
    e = spark.createDataFrame([(1762134532639,), (-1,)], "ms long").select(format_epoch_ms("ms")).collect()
    assert [r[0] for r in e] == ["2025-11-03 01:48:52", "1969-12-31 23:59:59"]


def test_json_to_rows_types_strictly(spark):
    # Made-up payloads for the test.
    df = spark.createDataFrame(
        [('{"event": "open", "time": 5, "extra": 1}',), ('{"event": 7, "time": "5"}',), ("{bad",), ("[1]",), (None,)], "payload string"
    )
    schema = StructType().add("event", StringType()).add("time", LongType())
    got = [tuple(r) for r in json_to_rows(df, "payload", schema).select("parsed", "event", "time").collect()]
    assert got == [(True, "open", 5), (True, None, None), (False, None, None), (False, None, None), (False, None, None)]


def test_each_md5_round_hashes_once(spark):
    df = spark.createDataFrame([("a",)], "s string")
    for column, calls in ((md5_hex("s"), 1), (md5_rounds("s", 1000), 2)):
        plan = df.select(column.alias("x"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("md5(") == calls
    assert df.select(md5_hex("s").alias("x")).first().x == "cc175b9c0f1b6a831c399e269772661"
