"""Jobs over landed binary-log events and tab-separated change messages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rillet.operators.changelog import file_sequence
from rillet.session import read_table, use_utc, work_dir

EVENT_KEY = ["server_id", "log_file", "log_pos"]
EVENT_COLUMNS = ["server_id", "log_file", "log_pos", "event_type", "gtid", "db_name", "table_name"]
# Event types per change class.
WRITE_TYPES = ["WRITE_ROWS", "EXT_WRITE_ROWS"]
UPDATE_TYPES = ["UPDATE_ROWS", "EXT_UPDATE_ROWS"]
DELETE_TYPES = ["DELETE_ROWS", "EXT_DELETE_ROWS"]
# Transactions already executed, in uuid:ranges form.
EXAMPLE_EXECUTED = "3a000000-7c2e-11ee-8d41-000000000007:1-3203:3205-3205"


def events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events: rows repeating (server, file, position) are one event."""
    use_utc(spark)
    return read_table(spark, base, "binlog_events").dropDuplicates(EVENT_KEY)


def classify(df: DataFrame) -> DataFrame:
    """Adds the change class of each event: write, update, delete or other."""
    t = F.col("event_type")
    cls = (
        F.when(t.isin(WRITE_TYPES), "write").when(t.isin(UPDATE_TYPES), "update").when(t.isin(DELETE_TYPES), "delete").otherwise("other")
    )
    return df.withColumn("class", cls)


def classify_binlog_events(spark: SparkSession, base: str) -> DataFrame:
    """Events counted per server, database, table and class (write, update, delete, other)."""
    c = classify(events(spark, base))
    return c.groupBy("server_id", "db_name", "table_name", "class").agg(
        F.count(F.lit(1)).alias("events"), F.sum("rows_changed").cast("bigint").alias("rows_changed")
    )


def resume_after_position(spark: SparkSession, base: str, server_id: int = 5400, log_file: str = "mysql-bin.000003", log_pos: int = 4) -> DataFrame:
    """Events of one server strictly after a saved (file, position); files are ordered by
    the number after their last dot."""
    e = events(spark, base).where(F.col("server_id") == server_id)
    here = file_sequence(F.lit(log_file))
    seq = file_sequence("log_file")
    after = (seq > here) | ((seq == here) & (F.col("log_pos") > log_pos))
    return e.where(after).select(*EVENT_COLUMNS)


def parse_gtid_set(executed: str) -> list[tuple[str, int, int]]:
    """``uuid:a-b:c,uuid2:d`` into (lower-case uuid, low, high) ranges."""
    out = []
    for part in [p.strip() for p in executed.split(",") if p.strip()]:
        pieces = part.split(":")
        uuid = pieces[0].strip().lower()
        for rng in pieces[1:]:
            m = re.fullmatch(r"\s*(\d+)\s*(?:-\s*(\d+)\s*)?", rng)
            if not m:
                raise ValueError(f"bad transaction range {rng!r}")
            lo = int(m.group(1))
            hi = int(m.group(2)) if m.group(2) else lo
            out.append((uuid, lo, hi))
    return out


def resume_after_gtid_set(spark: SparkSession, base: str, executed: str = EXAMPLE_EXECUTED) -> DataFrame:
    """Events still to apply after a restart: those whose transaction is in no executed range
    of its server uuid. The range table comes from the parameter (its size is that of the
    parameter), so it is broadcast."""
    e = events(spark, base).where(F.col("gtid").isNotNull())
    e = e.withColumn("_uuid", F.lower(F.substring_index("gtid", ":", 1))).withColumn(
        "_txn", F.substring_index("gtid", ":", -1).try_cast("bigint")
    )
    schema = StructType([StructField("r_uuid", StringType()), StructField("r_lo", LongType()), StructField("r_hi", LongType())])
    ranges = spark.createDataFrame(parse_gtid_set(executed), schema)
    cond = (e["_uuid"] == ranges["r_uuid"]) & (e["_txn"] >= ranges["r_lo"]) & (e["_txn"] <= ranges["r_hi"])
    return e.join(F.broadcast(ranges), cond, "left_anti").select(*EVENT_COLUMNS)


def decode_delimited(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``table<TAB>op<TAB>field...`` messages to (table_name, op, data); malformed ones to
    rejects with a reason (null_value, too_few_parts, no_table, bad_op)."""
    parts = F.split(F.col("value"), "\t", -1)
    op = F.upper(F.get(parts, 1))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.size(parts) < 2, "too_few_parts")
        .when(F.get(parts, 0) == "", "no_table")
        .when(~op.isin("I", "U", "D"), "bad_op")
    )
    flagged = df.withColumn("_reason", reason).withColumn("_parts", parts)
    good = flagged.where(F.col("_reason").isNull()).select(
        "msg_offset", F.get("_parts", 0).alias("table_name"), F.upper(F.get("_parts", 1)).alias("op"),
        F.slice("_parts", 3, F.greatest(F.size("_parts") - 2, F.lit(0))).alias("data"),
    )
    bad = flagged.where(F.col("_reason").isNotNull()).select("msg_offset", F.col("value").alias("raw_value"), F.col("_reason").alias("reason"))
    return good, bad


def decode_delimited_changes(spark: SparkSession, base: str) -> DataFrame:
    """Tab-separated change messages parsed; rejects written aside with offset, raw value and
    reason."""
    good, bad = decode_delimited(read_table(spark, base, "delimited_changes"))
    bad.write.mode("overwrite").parquet(work_dir(spark, "delimited_rejects"))
    return good


def keyed_changes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tab-separated changes of rows that have an id, their first data field: table_name (in lower
    case), row_key (the id without spaces around it), deleted, fields (those after the id) and
    msg_offset. Messages without a table, a known op or an id are rejects."""
    parts = F.split("value", "\t", -1)
    op, key = F.upper(F.get(parts, 1)), F.get(parts, 2)
    valid = F.coalesce((F.get(parts, 0) != "") & op.isin("I", "U", "D") & key.rlike(r"\S"), F.lit(False))
    changes = messages.where(valid).select(
        F.lower(F.get(parts, 0)).alias("table_name"), F.trim(key).alias("row_key"), (op == "D").alias("deleted"),
        F.slice(parts, F.lit(4), F.size(parts) - 3).alias("fields"), "msg_offset",
    )
    return changes, messages.where(~valid).select("msg_offset", F.col("value").alias("raw_value"))


# Yardstick SQL (DuckDB) for classify_binlog_events.
CLASSIFY_BINLOG_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (server_id, log_file, log_pos) * FROM binlog_events)
SELECT server_id, db_name, table_name,
       CASE WHEN event_type IN ('WRITE_ROWS', 'EXT_WRITE_ROWS') THEN 'write'
            WHEN event_type IN ('UPDATE_ROWS', 'EXT_UPDATE_ROWS') THEN 'update'
            WHEN event_type IN ('DELETE_ROWS', 'EXT_DELETE_ROWS') THEN 'delete'
            ELSE 'other' END AS class,
       count(*) AS events, sum(rows_changed)::BIGINT AS rows_changed
FROM e GROUP BY ALL
"""

# Yardstick SQL (DuckDB) for resume_after_position with its default parameters.
RESUME_AFTER_POSITION_SQL = """
SELECT DISTINCT server_id, log_file, log_pos, event_type, gtid, db_name, table_name
FROM binlog_events
WHERE server_id = 5400
  AND (CAST(split_part(log_file, '.', -1) AS BIGINT) > 3
       OR (CAST(split_part(log_file, '.', -1) AS BIGINT) = 3 AND log_pos > 4))
"""
