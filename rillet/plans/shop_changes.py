"""Jobs over the shop's change feed: current tables, daily GMV, enrichment, changelogs.

The feed holds change envelopes of three tables (orders, products, customers) and a topic of
plain order messages. Every job below is final-state exact whatever the arrival order:
changes are ordered by their log position, never by offset or row order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructType, TimestampNTZType

from rillet.functions.jsonrows import MESSAGE_TIME_PATTERN
from rillet.operators import changelog as cl
from rillet.operators.joins import asof_join
from rillet.session import read_table, use_utc, work_dir
from rillet.sources.sinks import fan_out
from rillet.sources.topics import decode_json_messages, publish

log = logging.getLogger(__name__)

# Topic names of the shop feed.
ORDERS_TOPIC = "shopdb.shop.orders"
PRODUCTS_TOPIC = "shopdb.shop.products"
CUSTOMERS_TOPIC = "shopdb.shop.customers"
ORDER_EVENTS_TOPIC = "shop.order_events"

ORDER_IMAGE = (
    StructType()
    .add("order_number", LongType())
    .add("order_date", TimestampNTZType())
    .add("purchaser", LongType())
    .add("quantity", IntegerType())
    .add("product_id", LongType())
    .add("price", DecimalType(10, 2))
    .add("order_status", IntegerType())
)
PRODUCT_IMAGE = (
    StructType().add("id", LongType()).add("name", StringType()).add("description", StringType()).add("price", DecimalType(10, 2))
)
CUSTOMER_IMAGE = (
    StructType().add("id", LongType()).add("first_name", StringType()).add("last_name", StringType()).add("email", StringType())
)
ORDER_MESSAGE = (
    StructType()
    .add("order_number", LongType())
    .add("order_date", TimestampNTZType())
    .add("purchaser", LongType())
    .add("quantity", IntegerType())
    .add("product_id", LongType())
)
ORDER_FIELDS = ORDER_IMAGE.fieldNames()
PRODUCT_FIELDS = PRODUCT_IMAGE.fieldNames()
CUSTOMER_FIELDS = CUSTOMER_IMAGE.fieldNames()


def topic_records(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """The records of one topic (the filter reaches the Parquet scan)."""
    return read_table(spark, base, "change_feed").where(F.col("topic") == topic)


def table_changes(spark: SparkSession, base: str, topic: str, image: StructType) -> tuple[DataFrame, DataFrame]:
    """Decoded changes and rejects of one table's topic."""
    use_utc(spark)
    return cl.decode_envelopes(topic_records(spark, base, topic), image)


def current_orders(spark: SparkSession, base: str) -> DataFrame:
    """The current orders table from the order change feed."""
    changes, _ = table_changes(spark, base, ORDERS_TOPIC, ORDER_IMAGE)
    return cl.materialize(changes, ["order_number"], ORDER_FIELDS)


def current_products(spark: SparkSession, base: str) -> DataFrame:
    """The current products table from the product change feed."""
    changes, _ = table_changes(spark, base, PRODUCTS_TOPIC, PRODUCT_IMAGE)
    return cl.materialize(changes, ["id"], PRODUCT_FIELDS)


def current_customers(spark: SparkSession, base: str) -> DataFrame:
    """The current customers table from the customer change feed."""
    changes, _ = table_changes(spark, base, CUSTOMERS_TOPIC, CUSTOMER_IMAGE)
    return cl.materialize(changes, ["id"], CUSTOMER_FIELDS)


def order_messages(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The plain order messages as typed rows, and the messages that are not JSON objects."""
    use_utc(spark)
    return decode_json_messages(topic_records(spark, base, ORDER_EVENTS_TOPIC), ORDER_MESSAGE, keep=("partition", "offset", "timestamp"))


def set_aside(spark: SparkSession, rejects: DataFrame, name: str) -> tuple[str, int]:
    """Write rejected messages to a new folder of their own; return its path and how many
    there were (counted from the written files' metadata) and log both."""
    path = work_dir(spark, f"{name}-rejects")
    rejects.write.mode("overwrite").parquet(path)
    count = spark.read.parquet(path).count()
    log.info("%s: %d messages set aside in %s", name, count, path)
    return path, count


def day_text(order_date: str = "order_date", pattern: str = "yyyy-MM-dd"):
    """The day of a time without zone, as written (no zone shift)."""
    return F.date_format(F.col(order_date), pattern)


# --- current-state views -------------------------------------------------------------------

def paid_orders_view(spark: SparkSession, base: str) -> DataFrame:
    """Currently paid orders: the current orders table filtered on status 1. An order leaves
    the view when it becomes unpaid or is deleted."""
    return current_orders(spark, base).where(F.col("order_status") == 1).select(*ORDER_FIELDS)


def materialize_products(spark: SparkSession, base: str) -> DataFrame:
    """The current products table rebuilt from its change feed."""
    return current_products(spark, base).select(*PRODUCT_FIELDS)


def daily_gmv(spark: SparkSession, base: str) -> DataFrame:
    """Daily gross merchandise value of currently paid orders.

    Every update and delete retracts the order's earlier image: the sum runs over the current
    image of each order only. Unparsable messages are set aside and counted.
    """
    changes, rejects = table_changes(spark, base, ORDERS_TOPIC, ORDER_IMAGE)
    set_aside(spark, rejects, "daily_gmv")
    current = cl.materialize(changes, ["order_number"], ORDER_FIELDS)
    return (
        current.where(F.col("order_status") == 1)
        .groupBy(day_text().alias("day_str"))
        .agg(F.sum("price").cast(DecimalType(20, 2)).alias("gmv"))
    )


def retracting_daily_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum of price per yyyyMMdd day over all current orders, whatever their status.

    Built as a retracting sum: each current order contributes an insert; a day whose orders
    are all retracted has no row.
    """
    current = current_orders(spark, base)
    adds = current.select(day_text(pattern="yyyyMMdd").alias("order_date"), "price", F.lit("+I").alias("change_op"))
    out = cl.retracting_sum(adds, ["order_date"], "price", "sum_price")
    return out.select("order_date", F.col("sum_price").cast(DecimalType(20, 2)).alias("sum_price"))


def daily_gmv_joined_frame(spark: SparkSession, base: str) -> DataFrame:
    """Daily value of paid orders at current product prices (the unpublished result)."""
    orders = current_orders(spark, base).where(F.col("order_status") == 1)
    products = current_products(spark, base).select(F.col("id").alias("p_id"), F.col("price").alias("p_price"))
    joined = orders.join(products, orders.product_id == products.p_id, "left")
    return joined.groupBy(day_text().alias("day_str")).agg(
        F.sum(F.col("p_price") * F.col("quantity")).cast(DecimalType(28, 2)).alias("gmv")
    )


def daily_gmv_joined(spark: SparkSession, base: str) -> DataFrame:
    """Daily value of paid orders at each product's current price times quantity.

    The result is computed once and published to two sinks in one job: as change envelopes
    (each day an insert) to a topic folder, and as a Parquet table that is returned.
    """
    result = daily_gmv_joined_frame(spark, base).withColumn("change_op", F.lit("+I"))
    out = work_dir(spark, "daily_gmv_joined")

    def to_topic(df: DataFrame) -> None:
        envelopes = df.select("day_str", cl.encode_envelope([F.col("day_str"), F.col("gmv")]).alias("value"))
        publish(envelopes, f"{out}/topic", value="value", key="day_str")

    def to_table(df: DataFrame) -> None:
        df.select("day_str", "gmv").write.mode("overwrite").parquet(f"{out}/table")

    fan_out(result, [to_topic, to_table])
    return spark.read.parquet(f"{out}/table")


def _enrich(messages: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    p = products.select(F.col("id").alias("product_id_"), F.col("name").alias("product_name"), F.col("price").alias("product_price"))
    c = customers.select(F.col("id").alias("customer_id"), F.col("first_name").alias("customer_name"))
    joined = messages.join(p, messages.product_id == p.product_id_, "left").join(c, messages.purchaser == c.customer_id, "left")
    return joined.select(
        "order_number", "order_date", "quantity",
        F.col("product_id_").alias("product_id"), "product_name", "product_price",
        "customer_id", "customer_name",
    )


def enrich_orders(spark: SparkSession, base: str, jdbc_url: str | None = None, jdbc_table: str = "enriched_orders") -> DataFrame:
    """Current orders with current product and customer attributes.

    The same rows go to two sinks in one job: a Parquet table (returned) and, when
    ``jdbc_url`` is given, a database table kept by key upserts and deletes.
    """
    orders = current_orders(spark, base)
    result = _enrich(orders, current_products(spark, base), current_customers(spark, base))
    out = work_dir(spark, "enrich_orders")
    writers = [lambda df: df.write.mode("overwrite").parquet(out)]
    if jdbc_url:
        from rillet.sources.jdbc import upsert_jdbc

        writers.append(lambda df: upsert_jdbc(df, jdbc_url, jdbc_table, ["order_number"]))
    fan_out(result, writers)
    return spark.read.parquet(out)


def append_order_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every order message, joined to the products and customers as they stand at the end of
    the feed; a dimension change revises the rows of all messages that point at it."""
    messages, _ = order_messages(spark, base)
    return _enrich(messages, current_products(spark, base), current_customers(spark, base))


def lookup_order_enrich(spark: SparkSession, base: str, bucket_seconds: int = 3600) -> DataFrame:
    """Order messages enriched with the product as it stood when each message arrived.

    An as-of join: for each message, the product change with the greatest source time not
    after the message's arrival time (ties by log position). Later changes never alter a row.
    """
    messages, _ = order_messages(spark, base)
    changes, _ = table_changes(spark, base, PRODUCTS_TOPIC, PRODUCT_IMAGE)
    decisive = changes.where(F.col("change_op") != "-U").select(
        F.col("id"),
        (F.col("source_ts_ms") * 1000).alias("change_us"),
        cl.position().alias("pos"),
        F.when(F.col("change_op") != "-D", F.struct(F.col("name").alias("product_name"), F.col("price").alias("product_price"))).alias("img"),
        F.lit(True).alias("matched"),
    ).where(F.col("id").isNotNull() & F.col("change_us").isNotNull())
    msgs = messages.withColumn("arrival_us", F.unix_micros(F.col("timestamp")))
    joined = asof_join(
        msgs, decisive, left_key="product_id", right_key="id", left_time="arrival_us", right_time="change_us",
        right_order="pos", right_value="img", bucket=bucket_seconds * 1_000_000,
    )
    return joined.select(
        "order_number", "order_date", "quantity",
        F.when(F.col("img").isNotNull(), F.col("product_id")).alias("product_id"),
        F.col("img.product_name").alias("product_name"), F.col("img.product_price").alias("product_price"),
    )


# --- changelogs -----------------------------------------------------------------------------

def order_changelog(spark: SparkSession, base: str, startup: str = "initial") -> DataFrame:
    """The orders table as a changelog: ``initial`` = snapshot reads plus changes,
    ``latest`` = changes after the snapshot only. Repeated messages give one row."""
    if startup not in ("initial", "latest"):
        raise ValueError("startup is 'initial' or 'latest'")
    changes, _ = table_changes(spark, base, ORDERS_TOPIC, ORDER_IMAGE)
    if startup == "latest":
        changes = changes.where(F.col("op") != "r")
    out = cl.distinct_changes(changes, ["order_number"])
    return out.select(*ORDER_FIELDS, "source_file", "source_pos", "change_op")


def cdc_startup_changes(spark: SparkSession, base: str) -> DataFrame:
    """The order changelog from the initial snapshot on."""
    return order_changelog(spark, base, "initial")


def cdc_latest_changes(spark: SparkSession, base: str) -> DataFrame:
    """The order changelog of the changes after the snapshot only."""
    return order_changelog(spark, base, "latest")


def decode_product_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Product change envelopes as a typed changelog; bad messages are written aside with
    topic, partition, offset and raw value."""
    changes, rejects = table_changes(spark, base, PRODUCTS_TOPIC, PRODUCT_IMAGE)
    set_aside(spark, rejects, "product_envelopes")
    out = cl.distinct_changes(changes, ["id"])
    return out.select(*PRODUCT_FIELDS, "change_op", "source_file", "source_pos", "source_ts_ms")


def encode_order_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """The order changelog written back as envelopes: positive rows as creates, negative rows
    as deletes."""
    log = order_changelog(spark, base)
    image = [
        F.col("order_number"),
        F.date_format("order_date", MESSAGE_TIME_PATTERN).alias("order_date"),
        F.col("purchaser"), F.col("quantity"), F.col("product_id"), F.col("price"), F.col("order_status"),
    ]
    return log.select("order_number", "source_file", "source_pos", "change_op", cl.encode_envelope(image).alias("envelope"))


def changelog_json_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the order changelog as ``{"data": row, "op": kind}`` messages to a topic folder
    and read them back into the same typed changelog."""
    log = order_changelog(spark, base)
    path = work_dir(spark, "changelog_json")
    messages = log.select(cl.to_data_op_json(log, ORDER_FIELDS).alias("value"), "source_file", "source_pos")
    publish(messages, path, value="value", key=None, mode="overwrite")
    back = spark.read.parquet(path).select(cl.from_data_op_json("value", ORDER_IMAGE).alias("m"), "source_file", "source_pos")
    return back.select(*[F.col(f"m.data.{c}").alias(c) for c in ORDER_FIELDS], F.col("m.op").alias("change_op"), "source_file", "source_pos")


def product_changes_diff(spark: SparkSession, base: str, cutoff: str = "2025-11-06 00:00:00") -> DataFrame:
    """Retract and add rows between the products table as of ``cutoff`` (UTC, by source time)
    and after the whole feed."""
    use_utc(spark)
    changes, _ = table_changes(spark, base, PRODUCTS_TOPIC, PRODUCT_IMAGE)
    cutoff_ms = F.unix_millis(F.to_timestamp(F.lit(cutoff)))
    old = cl.materialize(changes.where(F.col("source_ts_ms") < cutoff_ms), ["id"], PRODUCT_FIELDS)
    new = cl.materialize(changes, ["id"], PRODUCT_FIELDS)
    return cl.diff_tables(old, new, ["id"], ["name", "description", "price"]).select(*PRODUCT_FIELDS, "change_op")


def order_events_decode(spark: SparkSession, base: str) -> DataFrame:
    """The append-only order message topic as typed rows; non-object values are written aside
    with partition, offset and raw value."""
    rows, rejects = order_messages(spark, base)
    set_aside(spark, rejects, "order_events")
    return rows.select("partition", "offset", *ORDER_MESSAGE.fieldNames())


# Yardstick SQL (DuckDB) for the current orders table, shared by the order queries below.
_CURRENT_ORDERS_SQL = """
WITH m AS (SELECT decode(value) AS v FROM change_feed WHERE topic = 'shopdb.shop.orders' AND value IS NOT NULL),
j AS (SELECT v::JSON AS j FROM m WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'),
c AS (SELECT j->>'op' AS op, j->'before' AS b, j->'after' AS a, j->'source'->>'file' AS f,
             (j->'source'->>'pos')::BIGINT AS p FROM j
      WHERE (j->>'op' IN ('c', 'r') AND json_type(j->'after') = 'OBJECT')
         OR (j->>'op' = 'u' AND json_type(j->'after') = 'OBJECT' AND json_type(j->'before') = 'OBJECT')
         OR (j->>'op' = 'd' AND json_type(j->'before') = 'OBJECT')),
k AS (SELECT CASE WHEN op = 'd' THEN (b->>'order_number')::BIGINT ELSE (a->>'order_number')::BIGINT END AS order_number,
             op, a, f, p FROM c),
cur AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY order_number
        ORDER BY CAST(split_part(f, '.', -1) AS BIGINT) DESC, f DESC, p DESC) = 1)
"""

# Yardstick SQL (DuckDB) for cdc_daily_gmv.
DAILY_GMV_SQL = _CURRENT_ORDERS_SQL + """
SELECT strftime(strptime(a->>'order_date', '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS day_str,
       sum((a->>'price')::DECIMAL(10, 2))::DECIMAL(20, 2) AS gmv
FROM cur WHERE op <> 'd' AND (a->>'order_status')::INT = 1 GROUP BY 1
"""

# Yardstick SQL (DuckDB) for retracting_daily_sum.
RETRACTING_DAILY_SUM_SQL = _CURRENT_ORDERS_SQL + """
SELECT strftime(strptime(a->>'order_date', '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS order_date,
       sum((a->>'price')::DECIMAL(10, 2))::DECIMAL(20, 2) AS sum_price
FROM cur WHERE op <> 'd' GROUP BY 1
"""

# Yardstick SQL (DuckDB) for materialize_products.
MATERIALIZE_PRODUCTS_SQL = """
WITH m AS (SELECT decode(value) AS v FROM change_feed WHERE topic = 'shopdb.shop.products' AND value IS NOT NULL),
j AS (SELECT v::JSON AS j FROM m WHERE json_valid(v) AND json_type(v::JSON) = 'OBJECT'),
c AS (SELECT j->>'op' AS op, j->'before' AS b, j->'after' AS a, j->'source'->>'file' AS f,
             (j->'source'->>'pos')::BIGINT AS p FROM j
      WHERE (j->>'op' IN ('c', 'r') AND json_type(j->'after') = 'OBJECT')
         OR (j->>'op' = 'u' AND json_type(j->'after') = 'OBJECT' AND json_type(j->'before') = 'OBJECT')
         OR (j->>'op' = 'd' AND json_type(j->'before') = 'OBJECT')),
k AS (SELECT CASE WHEN op = 'd' THEN (b->>'id')::BIGINT ELSE (a->>'id')::BIGINT END AS id, op, a, f, p FROM c),
cur AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY CAST(split_part(f, '.', -1) AS BIGINT) DESC, f DESC, p DESC) = 1)
SELECT id, a->>'name' AS name, a->>'description' AS description, (a->>'price')::DECIMAL(10, 2) AS price
FROM cur WHERE op <> 'd'
"""
