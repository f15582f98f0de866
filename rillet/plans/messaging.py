"""Jobs over ordered order-step messages and topic records: queue routing, tagged batches,
tag filters, orderly consumption, topic relays and table selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.jsonrows import kind, member, parse_json
from rillet.operators.running import running_count
from rillet.operators.transforms import flat_map
from rillet.session import read_table, use_utc, work_dir
from rillet.sources.topics import keyed_text, publish

QUEUES = 4
BATCH_SIZE = 3000
# Tags a consumer subscribes to.
SUBSCRIBED_TAGS = ["TagA", "TagD"]


def messages(spark: SparkSession, base: str) -> DataFrame:
    """Order-step messages, one row per message (redeliveries repeat a msg_id)."""
    use_utc(spark)
    return read_table(spark, base, "order_steps").dropDuplicates(["msg_id"])


def route_messages(df: DataFrame, queues: int = QUEUES) -> DataFrame:
    """Queue = order id modulo ``queues``, so one order's messages share a queue; queue_seq
    numbers each queue's messages by send order (ties by msg_id). Null order ids get null."""
    q = df.withColumn("queue", F.pmod(F.col("order_id"), F.lit(queues)).cast("int"))
    keyed = running_count(q.where(F.col("queue").isNotNull()), ["queue"], ["send_seq", "msg_id"], out="queue_seq")
    unkeyed = q.where(F.col("queue").isNull()).withColumn("queue_seq", F.lit(None).cast("bigint"))
    return keyed.unionByName(unkeyed)


def route_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Each message with its queue and its number within the queue."""
    routed = route_messages(messages(spark, base))
    return routed.select("msg_id", "order_id", "step", "tag", "send_seq", "queue", "queue_seq")


def tagged_batches(spark: SparkSession, base: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Messages of each queue in numbered batches of ``batch_size`` in send order. Each batch
    is published as tagged JSON messages to a topic folder with one sub-folder per queue."""
    routed = route_messages(messages(spark, base).where(F.col("order_id").isNotNull()))
    batched = routed.withColumn("batch_no", F.floor((F.col("queue_seq") - 1) / batch_size).cast("bigint"))
    out = batched.select("send_seq", "msg_id", "queue", "batch_no", "tag", "order_id", "step", "queue_seq")
    body = F.to_json(F.struct("msg_id", "order_id", "step", "send_seq"))
    published = out.select(body.alias("value"), "tag", "queue", "batch_no", "queue_seq")
    # A batch of at most ``batch_size`` messages lies in one file, in send order; a file holds many
    # batches, and a queue holding most messages is still spread over tasks.
    (published.repartition("queue", "batch_no").sortWithinPartitions("queue", "batch_no", "queue_seq")
     .write.partitionBy("queue").mode("overwrite").parquet(work_dir(spark, "tagged_batches")))
    return out.select("send_seq", "msg_id", "queue", "batch_no", "tag")


def filter_tags(spark: SparkSession, base: str, tags: list[str] | None = None) -> DataFrame:
    """Messages whose tag is exactly one of the subscribed tags (repeats kept)."""
    use_utc(spark)
    return read_table(spark, base, "order_steps").where(F.col("tag").isin(tags or SUBSCRIBED_TAGS))


def ordered_steps(spark: SparkSession, base: str) -> DataFrame:
    """Each order's steps in send order, as an orderly consumer sees them."""
    m = messages(spark, base).where(F.col("order_id").isNotNull())
    g = m.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("send_seq", "msg_id", "step", "sent_at"))).alias("_s"),
        F.count(F.lit(1)).alias("messages"),
    )
    return g.select(
        "order_id", F.col("_s.step").alias("steps"), "messages",
        F.element_at("_s", 1)["sent_at"].alias("first_sent_at"), F.element_at("_s", -1)["sent_at"].alias("last_sent_at"),
    )


def read_keyed_topic(spark: SparkSession, base: str) -> DataFrame:
    """Topic records with key and value as text."""
    return keyed_text(read_table(spark, base, "change_feed"))


def select_tables(spark: SparkSession, base: str, databases: list[str] | None = None, tables: list[str] | None = None) -> DataFrame:
    """Change messages of listed databases and ``db.table`` names only (exact match)."""
    databases = databases or ["shop"]
    tables = tables or ["shop.orders", "shop.customers"]
    feed = read_table(spark, base, "change_feed").where(F.col("value").isNotNull())
    v = parse_json("value")
    p = feed.select("topic", "partition", "offset", v.alias("_v"))
    src = member("_v", "source")

    def text(path):
        m = member(src, path)
        return F.when(kind(m) == "STRING", F.variant_get(m, "$", "string"))

    op = F.when(kind(member("_v", "op")) == "STRING", F.variant_get("_v", "$.op", "string"))
    fields = F.struct(text("db").alias("source_db"), text("table").alias("source_table"), op.alias("op"))
    # The filter on fields of a plain select would move below it and parse the message again for
    # each comparison; it stays above rows that flat_map makes.
    sel = flat_map(p, F.array(fields), keep=["topic", "partition", "offset"])
    return sel.where(F.col("source_db").isin(databases) & F.concat_ws(".", "source_db", "source_table").isin(tables) & F.col("source_table").isNotNull())


def topic_relay_batch(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Copy the order message topic to a target topic folder, values unchanged, no key."""
    feed = read_table(spark, base, "change_feed").where((F.col("topic") == "shop.order_events") & F.col("value").isNotNull())
    out = feed.select(F.col("value").cast("string").alias("value"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    path = target or work_dir(spark, "relay")
    publish(out, path, value="value")
    return spark.read.parquet(path).select("source_partition", "source_offset", "value")


# Yardstick SQL (DuckDB) for filter_tags.
FILTER_TAGS_SQL = "SELECT * FROM order_steps WHERE tag IN ('TagA', 'TagD')"

# Yardstick SQL (DuckDB) for route_by_key.
ROUTE_BY_KEY_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM order_steps),
q AS (SELECT *, (((order_id % 4) + 4) % 4)::INT AS queue FROM m)
SELECT msg_id, order_id, step, tag, send_seq, queue,
       CASE WHEN queue IS NULL THEN NULL
            ELSE row_number() OVER (PARTITION BY queue ORDER BY send_seq, msg_id) END AS queue_seq
FROM q
"""

# Yardstick SQL (DuckDB) for ordered_steps.
ORDERED_STEPS_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM order_steps WHERE order_id IS NOT NULL)
SELECT order_id, list(step ORDER BY send_seq, msg_id) AS steps, count(*) AS messages,
       arg_min(sent_at, (send_seq, msg_id)) AS first_sent_at, arg_max(sent_at, (send_seq, msg_id)) AS last_sent_at
FROM m GROUP BY order_id
"""
