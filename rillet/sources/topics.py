"""Topic records in the message-broker row layout (key, value, topic, partition, offset,
timestamp): decoding text, JSON messages, and publishing to a topic folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.functions.jsonrows import is_object, member, parse_json, typed


def keyed_text(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text (null stays null), with topic, partition, offset and
    timestamp copied. Nothing is parsed or dropped."""
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        "timestamp",
    )


def decode_json_messages(records: DataFrame, schema: StructType, keep: tuple[str, ...] = ("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Plain JSON object messages to typed rows by a declared schema.

    Fields are read by name; missing or mistyped ones are null, other fields are ignored.
    Null values produce nothing; values that are not a JSON object go to the rejects
    (with partition, offset and raw value).
    """
    v = parse_json("value")
    present = records.where(F.col("value").isNotNull()).select(*[F.col(c) for c in keep], "topic", "value", v.alias("_v"))
    flagged = present.withColumn("_obj", is_object(F.col("_v")))
    rows = flagged.where("_obj").select(
        *[F.col(c) for c in keep], *[typed(member("_v", f.name), f.dataType).alias(f.name) for f in schema.fields]
    )
    rejects = flagged.where(~F.col("_obj")).select(
        "topic", *[c for c in ("partition", "offset") if c in keep], F.col("value").cast("string").alias("raw_value")
    )
    return rows, rejects


def publish(df: DataFrame, path: str, value: str = "value", key: str | None = None, mode: str = "append") -> None:
    """Publish rows to a topic folder as (key, value) records, with any other columns of
    ``df`` carried alongside. A Kafka sink takes the same ``key``/``value`` columns."""
    cols = [F.col(value).cast("string").alias("value")]
    cols.append((F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"))
    cols += [F.col(c) for c in df.columns if c not in (value, key)]
    df.select(*cols).write.mode(mode).parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``key``/``value`` columns to a Kafka topic (batch, or streaming when ``df`` is a
    stream). Needs the Kafka connector on the classpath."""
    if df.isStreaming:
        return (
            df.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return None


def read_kafka(spark, bootstrap_servers: str, topics: list[str], starting: str = "earliest", stream: bool = True, options: dict | None = None) -> DataFrame:
    """Records of a topic list from Kafka, starting at ``earliest``, ``latest`` or a JSON
    offsets spec. Saved offsets come from the streaming checkpoint. Needs the Kafka connector."""
    reader = spark.readStream if stream else spark.read
    r = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", ",".join(topics))
    r = r.option("startingOffsets", starting)
    for k, val in (options or {}).items():
        r = r.option(k, val)
    return r.load()
