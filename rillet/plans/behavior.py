"""Jobs over the behaviour log: hot items, item page views and distinct users.

``ts`` is epoch seconds. A view is a row whose behaviour equals ``pv`` ignoring case only
(surrounding white space makes it something else).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefmt import build_date as build_date_col
from rillet.functions.timefmt import floor_to
from rillet.operators.aggregates import COUNT, pv_uv, sliding_aggregate
from rillet.operators.ranking import top_n
from rillet.operators.running import max_before
from rillet.operators.windows import keyed_together, sliding_counts
from rillet.session import read_table, use_utc

HOUR = 3600
SLIDE = 300
TOP = 3


def behavior_log(spark: SparkSession, base: str) -> DataFrame:
    """The behaviour log, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, base, "user_behavior")


def is_view():
    """True for page views: behaviour ``pv`` in any case, white space counting."""
    return F.lower(F.col("behavior")) == F.lit("pv")


def views(spark: SparkSession, base: str) -> DataFrame:
    """The page-view rows of the behaviour log."""
    return behavior_log(spark, base).where(is_view())


def sliding_item_counts(spark: SparkSession, base: str) -> DataFrame:
    """View counts of every item in every one-hour window sliding by five minutes."""
    counts = sliding_counts(views(spark, base), ["item_id"], "ts", HOUR, SLIDE, out="view_count")
    return counts.select("item_id", F.timestamp_seconds(F.col("window_start") + HOUR).alias("window_end"), "view_count")


def hot_items_from(counts: DataFrame) -> DataFrame:
    """The top items of every window from per-item window counts."""
    ranked = top_n(counts, ["window_start"], [F.col("view_count").desc(), F.col("item_id").asc()], TOP, "item_rank")
    return ranked.select(
        F.timestamp_seconds(F.col("window_start") + HOUR).alias("window_end"),
        F.col("item_rank").cast("int").alias("item_rank"), "item_id", "view_count",
    )


def hot_items(spark: SparkSession, base: str) -> DataFrame:
    """The three most viewed items of every sliding one-hour window (ties by smaller item)."""
    counts = sliding_counts(views(spark, base), ["item_id"], "ts", HOUR, SLIDE, out="view_count")
    return hot_items_from(counts)


def report_from(top: DataFrame) -> DataFrame:
    """One text block per window from its ranked items."""
    lines = F.transform(
        F.sort_array(F.collect_list(F.struct("item_rank", "item_id", "view_count"))),
        lambda r: F.format_string("No%d: item=%d views=%d", r["item_rank"] - 1, r["item_id"], r["view_count"]),
    )
    header = F.concat(F.lit("time: "), F.date_format(F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND"), "yyyy-MM-dd HH:mm:ss.SSS"))
    return top.groupBy("window_end").agg(F.array_join(F.concat(F.array(F.first(header)), lines), "\n").alias("report"))


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    """One printable text block per window: its end time, then its top items best first."""
    return report_from(hot_items(spark, base))


def streaming_hot_items(spark: SparkSession, base: str) -> DataFrame:
    """Hot items as a stream with an ascending watermark produces them: rows arrive in
    ``ingest_seq`` order, the watermark before a row is the largest time of all earlier rows,
    and a view misses every window already closed by that watermark."""
    log = behavior_log(spark, base).select("ingest_seq", "item_id", "behavior", "ts")
    return hot_items_from(open_window_counts(open_slots(max_before(log, "ingest_seq", "ts", "wm")), log.count()))


def open_slots(marked: DataFrame) -> DataFrame:
    """Views ``n`` per item, five-minute slot and first window that the watermark ``wm`` before a
    row had not closed; without the views that had no open window."""
    slot = floor_to("ts", SLIDE)
    first = F.greatest(slot - (HOUR - SLIDE), floor_to(F.col("wm") - HOUR, SLIDE) + SLIDE)
    counted = marked.where(is_view()).groupBy("item_id", slot.alias("slot"), first.alias("first")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where("first <= slot")


def open_window_counts(slots: DataFrame, rows: int) -> DataFrame:
    """Views per item and window from ``open_slots``, of which there are at most ``rows``."""
    starts = F.explode(F.sequence("first", "slot", F.lit(SLIDE).cast("long"))).alias("window_start")
    opened = keyed_together(slots, ["item_id"], rows).select("item_id", "n", starts)
    return opened.groupBy("item_id", "window_start").agg(F.sum("n").alias("view_count"))


def item_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Page views and exact distinct viewing users per item, safe for a hot item."""
    return pv_uv(views(spark, base), ["item_id"], "user_id")


def approx_item_uv(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Exact views and approximately distinct viewing users per item and UTC day.

    Users go into a HyperLogLog sketch per group (Apache DataSketches, ``2^lg_config_k``
    buckets: about 0.8% relative standard error at 14). A sketch stays a short exact list
    while its group is small, so the many small groups cost little memory, and sketches merge
    across tasks, so a hot item aggregates partially before the shuffle.
    """
    v = views(spark, base).withColumn("day", F.to_date(F.timestamp_seconds("ts")))
    return v.groupBy("item_id", "day").agg(
        F.count(F.lit(1)).alias("pv"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("uv_estimate")
    )


def custom_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """A user-supplied incremental aggregate (the counting aggregate) per item and sliding
    one-hour window."""
    out = sliding_aggregate(views(spark, base), ["item_id"], "ts", HOUR, SLIDE, COUNT, "view_count")
    return out.select("item_id", F.timestamp_seconds(F.col("window_start") + HOUR).alias("window_end"), "view_count")


def build_date(spark: SparkSession, base: str) -> DataFrame:
    """Dates built from stand-in parts (year 2025, month = ingest_seq mod 14, day = ts mod 33)
    so that zero and overflowing months and days roll over."""
    log = behavior_log(spark, base)
    month = F.pmod(F.col("ingest_seq"), F.lit(14)).cast("int")
    day = F.pmod(F.col("ts"), F.lit(33)).cast("int")
    return log.select("ingest_seq", month.alias("month"), day.alias("day")).withColumn(
        "built", build_date_col(F.lit(2025), F.col("month"), F.col("day"))
    )


def rebalance_rows(spark: SparkSession, base: str, n: int = 64) -> DataFrame:
    """All rows spread round-robin over ``n`` partitions, values unchanged."""
    return behavior_log(spark, base).repartition(n)


# Yardstick SQL (DuckDB) for item_pv_uv.
ITEM_PV_UV_SQL = """
SELECT item_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE lower(behavior) = 'pv' GROUP BY item_id
"""

# Yardstick SQL (DuckDB) for sliding_item_counts.
SLIDING_ITEM_COUNTS_SQL = """
WITH v AS (SELECT item_id, ts - ((ts % 300) + 300) % 300 AS slot FROM user_behavior WHERE lower(behavior) = 'pv'),
w AS (SELECT item_id, slot - k * 300 AS window_start FROM v, range(0, 12) t(k))
SELECT item_id, make_timestamp((window_start + 3600) * 1000000) AS window_end, count(*) AS view_count
FROM w GROUP BY item_id, window_start
"""

# Yardstick SQL (DuckDB) for hot_items.
HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts - ((ts % 300) + 300) % 300 AS slot FROM user_behavior WHERE lower(behavior) = 'pv'),
w AS (SELECT item_id, slot - k * 300 AS window_start FROM v, range(0, 12) t(k)),
c AS (SELECT item_id, window_start, count(*) AS view_count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, item_id) AS item_rank FROM c)
SELECT make_timestamp((window_start + 3600) * 1000000) AS window_end, item_rank::INT AS item_rank, item_id, view_count
FROM r WHERE item_rank <= 3
"""
