"""Jobs over text lines: word counts, running counts, item counts with expiry, hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.hashing import md5_rounds as md5_rounds_col
from rillet.operators.ranking import first_n
from rillet.operators.running import expiring_running_count, running_count
from rillet.operators.text import split_items, tokenize_words, words
from rillet.session import read_table, spread, use_utc


def lines(spark: SparkSession, base: str, table: str = "word_lines") -> DataFrame:
    """A table of text lines, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, base, table)


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs over all lines (map-side combined before the shuffle)."""
    w = lines(spark, base).where(F.col("value").isNotNull()).select(F.explode(words("value")).alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """For every word occurrence in arrival order, how often that word has been seen so far."""
    tokens = tokenize_words(lines(spark, base), "value", keep=["line_id"])
    out = running_count(tokens, ["word"], ["line_id", "token_pos"], out="running_count")
    return out.select("line_id", "token_pos", "word", "running_count")


def message_running_count(spark: SparkSession, base: str) -> DataFrame:
    """For each message (non-null line) in arrival order, how often its exact value has been
    seen so far. The streaming form with saved state is ``rillet.streaming.counts``."""
    msgs = lines(spark, base).where(F.col("value").isNotNull())
    out = running_count(msgs, ["value"], ["line_id"], out="seen_count")
    return out.select("line_id", "value", "seen_count")


def ttl_item_count(spark: SparkSession, base: str, ttl_seconds: int = 180, table: str = "word_lines") -> DataFrame:
    """Running count of comma-separated items that restarts after ``ttl_seconds`` without an
    occurrence, on the arrival clock. Each occurrence renews the expiry; a gap of exactly the
    time-to-live counts as expired."""
    items = split_items(lines(spark, base, table), "value", keep=["line_id", "arrival_ts"]).withColumn("_t", F.unix_micros("arrival_ts"))
    out = expiring_running_count(items, "item", ["line_id", "item_pos"], "_t", ttl_seconds * 1_000_000, out="item_count")
    return out.select("line_id", "item_pos", "item", F.col("item_count").cast("bigint").alias("item_count"))


def ttl_item_count_hot_item(spark: SparkSession, base: str) -> DataFrame:
    """The expiring item count on lines where one item makes up half of all occurrences."""
    return ttl_item_count(spark, base, table="hot_item_lines")


def md5_rounds(spark: SparkSession, base: str, rounds: int = 1000) -> DataFrame:
    """Each line hashed with MD5 ``rounds`` times over (hex without leading zeros)."""
    msgs = spread(lines(spark, base).where(F.col("value").isNotNull()))
    return msgs.select("line_id", md5_rounds_col("value", 1).alias("one_round"), md5_rounds_col("value", rounds).alias("digest"))


def first_n_lines(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """The first ``n`` lines in arrival order, for publishing."""
    return first_n(lines(spark, base).select("line_id", "value"), ["line_id"], n)


def line_items(value: str) -> Column:
    """Example user function from one line to many rows: its comma items, trimmed and
    lower-cased, with their lengths."""
    items = F.split(F.col(value), ",")
    return F.transform(
        F.filter(items, lambda s: F.trim(s) != F.lit("")),
        lambda s: F.struct(F.lower(F.trim(s)).alias("item"), F.length(F.trim(s)).alias("length")),
    )


def flat_map(spark: SparkSession, base: str) -> DataFrame:
    """A user function from one row to zero, one or many rows with a declared schema,
    expressed as a Column function and exploded."""
    from rillet.operators.transforms import flat_map as run_flat_map

    return run_flat_map(lines(spark, base), line_items("value"), keep=["line_id"])


# Yardstick SQL (DuckDB) for word_count.
WORD_COUNT_SQL = """
WITH w AS (
  SELECT unnest(regexp_split_to_array(
           translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^A-Za-z0-9_]+')) AS word
  FROM word_lines WHERE value IS NOT NULL)
SELECT word, count(*) AS word_count FROM w WHERE word <> '' GROUP BY word
"""

# Yardstick SQL (DuckDB) for running_word_count.
RUNNING_WORD_COUNT_SQL = """
WITH toks AS (
  SELECT line_id, list_filter(regexp_split_to_array(
           translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
  FROM word_lines WHERE value IS NOT NULL),
occ AS (SELECT line_id, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS token_pos FROM toks)
SELECT line_id, token_pos::INT AS token_pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, token_pos) AS running_count
FROM occ
"""

# Yardstick SQL (DuckDB) for first_n_lines.
FIRST_N_LINES_SQL = "SELECT line_id, value FROM word_lines ORDER BY line_id LIMIT 1000"

# Yardstick SQL (DuckDB) for message_running_count.
MESSAGE_RUNNING_COUNT_SQL = """
SELECT line_id, value, row_number() OVER (PARTITION BY value ORDER BY line_id) AS seen_count
FROM word_lines WHERE value IS NOT NULL
"""
