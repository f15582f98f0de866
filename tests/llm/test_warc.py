"""Archives by an exact round trip."""

from collections import defaultdict
from hashlib import sha1

from pyspark.sql import functions as F

from rillet.llm.warc import read_archives, with_revisits, write_archives


def test_round_trip(spark, scratch):
    large, small = "é\r\n\r\nWARC/1.1\r\n" * 100, "<p>short</p>"
    rows = [(1, "u", large), (2, "u\r\nX: y", large), (5, None, large), (3, "u", small), (4, "u", small), (6, "u", None), (7, "u", ""), (8, "u", "x" * 5000)]
    rows += [(9, "u", "y" * 1000), (9, "u", "y" * 1000), (None, "u", large)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS path")
    chunks = defaultdict(list)
    for r in read_archives(write_archives(with_revisits(pages), f"file://{scratch}/out", 900), chunk_bytes=700).collect():
        chunks[r.record_id].append(r)
    assert {k: (r[0].record_type, r[0].refers_to) for k, r in chunks.items() if r[0].record_type == "revisit"} == {1: ("revisit", 5), 2: ("revisit", 5)}
    for page_id, _, html in rows:
        data = (html or "").encode()
        own = sorted(chunks[page_id], key=lambda r: r.chunk)
        assert {(r.payload_bytes, r.payload_digest) for r in own if r.last} == {(len(data), sha1(data).hexdigest())}
        if page_id not in (1, 2, 9):
            assert b"".join(r.data for r in own) == data and all(len(r.data) <= 700 for r in own)
    assert len([r for r in chunks[9] if r.last]) == 2


def test_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(md5(CAST(id AS string)), 9) AS html")
    archives = write_archives(with_revisits(pages), f"file://{scratch}/out", 2000)
    tasks = read_archives(archives).groupBy(F.spark_partition_id()).count().collect()
    assert archives.count() > 20 and len(tasks) > 8 and sum(r["count"] for r in tasks) == 400


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(with_revisits(pages), f"file://{scratch}/out")).collect() == []
