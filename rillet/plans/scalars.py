"""Jobs that apply the Column helpers to whole tables: time arithmetic and formatting,
hashes, JSON and map edits, processing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from rillet.functions import maps
from rillet.functions.hashing import hash_code as hash_code_col
from rillet.functions.jsonrows import is_object, json_to_rows as json_to_rows_op, kind, member, parse_json
from rillet.functions.jsonrows import rows_to_json as rows_to_json_col
from rillet.functions.timefmt import add_time as add_time_col
from rillet.functions.timefmt import day_interval as day_interval_col
from rillet.functions.timefmt import format_time as format_time_col
from rillet.functions.timefmt import parse_instant, parse_time as parse_time_col
from rillet.operators.tables import partition_path
from rillet.session import read_table, use_utc

# Layout of the ``ts`` text inside client events.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def add_time(spark: SparkSession, base: str) -> DataFrame:
    """Visit times plus one month, 90 minutes and one year (clamped to month ends)."""
    v = _t(spark, base, "app_visits")
    return v.select(
        "ts", add_time_col("ts", "month", 1).alias("plus_month"), add_time_col("ts", "minute", 90).alias("plus_90_minutes"),
        add_time_col("ts", "year", 1).alias("plus_1_year"),
    )


def format_time(spark: SparkSession, base: str) -> DataFrame:
    """Visit times formatted ``yyyy/MM/dd HH:mm:ss`` in UTC; null gives the empty string."""
    v = _t(spark, base, "app_visits")
    return v.select("ts", format_time_col("ts").alias("ts_text"))


def _ts_text(payload: str = "payload"):
    v = parse_json(payload)
    m = member(v, "ts")
    return F.when(is_object(v) & (kind(m) == "STRING"), F.variant_get(m, "$", "string"))


def parse_time(spark: SparkSession, base: str) -> DataFrame:
    """The ``ts`` text of client events parsed as a time without zone; null where it does not
    fit the pattern or names an impossible date."""
    e = _t(spark, base, "map_events").select("received_at", _ts_text().alias("ts_text"))
    return e.select("received_at", "ts_text", parse_time_col("ts_text", EVENT_TIME_PATTERN).alias("parsed"))


def day_interval(spark: SparkSession, base: str) -> DataFrame:
    """Whole days between receipt and the event's own time (read in UTC)."""
    e = _t(spark, base, "map_events").select("received_at", _ts_text().alias("ts_text"))
    b = parse_instant("ts_text", EVENT_TIME_PATTERN)
    return e.select("received_at", "ts_text", day_interval_col("received_at", b).alias("days"))


def hash_code(spark: SparkSession, base: str) -> DataFrame:
    """Each visit's user id hashed (32-bit polynomial string hash times 12), as text."""
    v = _t(spark, base, "app_visits")
    return v.select("user_id", hash_code_col("user_id").alias("hash"))


EVENT_SCHEMA = (
    StructType().add("event", StringType()).add("platform", StringType()).add("module_id", StringType())
    .add("ts", StringType()).add("dt", StringType()).add("time", LongType())
)


def json_to_rows(spark: SparkSession, base: str) -> DataFrame:
    """Client event payloads parsed by a declared schema."""
    e = _t(spark, base, "map_events")
    out = json_to_rows_op(e.select("received_at", "payload"), "payload", EVENT_SCHEMA)
    return out.select("received_at", "parsed", *EVENT_SCHEMA.fieldNames())


def rows_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Load rows as JSON objects without null fields, with their partition path added."""
    r = _t(spark, base, "load_rows")
    cols = ["batch_no", "batch_op", "id", "name", "price", "dt", "ts"]
    return r.select(rows_to_json_col(r, cols, {"_partition_path": partition_path("dt")}).alias("json"))


def map_row_edits(spark: SparkSession, base: str) -> DataFrame:
    """Schemaless event maps edited: read ``event``, remove ``time``, set ``source``, merge in
    the upper-cased platform."""
    e = _t(spark, base, "map_events").select("received_at", maps.json_object_map("payload").alias("m")).where(F.col("m").isNotNull())
    edited = maps.map_merge(
        maps.map_set(maps.map_remove("m", "time"), "source", "app"),
        F.create_map(F.lit("platform"), F.upper(maps.map_get("m", "platform"))),
    )
    out = e.select("received_at", maps.map_get("m", "event").alias("event"), edited.alias("edited"))
    return out.select("received_at", "event", maps.map_size("edited").alias("keys"), "edited")


def processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Visits stamped with the processing time, one value for the whole query."""
    v = _t(spark, base, "app_visits")
    return v.select("*", F.current_timestamp().alias("processed_at"), F.localtimestamp().alias("processed_local"))


def preview(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print rows to the console with an optional label (a debugging aid)."""
    if label:
        print(f"== {label} ==")
    df.show(n, truncate=False)


def console_preview(spark: SparkSession, base: str) -> DataFrame:
    """Visit counts per app, printed with a label and returned."""
    v = _t(spark, base, "app_visits")
    out = v.groupBy("app").agg(F.count(F.lit(1)).alias("visits"))
    preview(out.orderBy("app"), "visits per app")
    return out
