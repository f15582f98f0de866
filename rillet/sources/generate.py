"""Synthetic tables for load tests: each field is a sequence, a random integer in a range,
or a random fixed-length string. Values come from a hash of (seed, field, row number), so a
table is the same however Spark partitions it, and a rerun after a lost executor gives the
same rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of generated strings.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


@dataclass
class Sequence:
    start: int = 0


@dataclass
class RandomInt:
    low: int
    high: int


@dataclass
class RandomString:
    length: int


def _hash(seed: int, name: str, *extra) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(name), F.col("id"), *extra)


def _field(name: str, kind, seed: int) -> Column:
    if isinstance(kind, Sequence):
        return (F.col("id") + F.lit(kind.start)).alias(name)
    if isinstance(kind, RandomInt):
        span = kind.high - kind.low + 1
        return (F.pmod(_hash(seed, name), F.lit(span)) + F.lit(kind.low)).alias(name)
    if isinstance(kind, RandomString):
        chars = [
            F.substring(F.lit(ALPHABET), (F.pmod(_hash(seed, name, F.lit(i)), F.lit(len(ALPHABET))) + 1).cast("int"), 1)
            for i in range(kind.length)
        ]
        return F.concat(*chars).alias(name)
    raise TypeError(f"unknown field kind {kind!r}")


def generate_table(spark: SparkSession, fields: dict, rows: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """A table of ``rows`` rows with the given fields (name -> Sequence / RandomInt /
    RandomString)."""
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    return base.select(*[_field(n, k, seed) for n, k in fields.items()])


def generate_stream(spark: SparkSession, fields: dict, rows_per_second: int, seed: int = 42) -> DataFrame:
    """The same fields as a stream at a given rate (Spark's rate source numbers the rows)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load().withColumnRenamed("value", "id")
    return rate.select(*[_field(n, k, seed) for n, k in fields.items()])
