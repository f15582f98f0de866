"""Running values over an arrival order, computed in blocks so no key lands in one task.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task; a
key holding a third of the data would then run alone. Here the rows are cut, in order, into
blocks of about ``rows_per_block`` rows. Each block is handled by its own window
partition, and what a block needs from the blocks before it (a row count or a maximum) is
carried in from a small per-block summary.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import work_dir

DEFAULT_ROWS_PER_BLOCK = 1 << 20


def in_blocks(df: DataFrame, order: list[str], rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``df`` with the column ``_blk``: consecutive ranges of ``order`` of about equal row counts,
    however unevenly the values lie. Rows equal in all of ``order`` share a block.

    The input is computed once and written to the shared work folder; Spark's range partitioning
    then finds the borders. The written blocks stay the same when an executor is lost."""
    spark = df.sparkSession
    path = work_dir(spark, "blocks")
    df.write.parquet(f"{path}/rows")
    rows = spark.read.schema(df.schema).parquet(f"{path}/rows")
    blocks = math.ceil(rows.count() / max(1, rows_per_block))
    if blocks <= 1:
        return rows.withColumn("_blk", F.lit(0))
    ranged = rows.repartitionByRange(blocks, *order).withColumn("_blk", F.spark_partition_id())
    ranged.write.parquet(f"{path}/ranges")
    return spark.read.schema(ranged.schema).parquet(f"{path}/ranges")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def running_count(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    out: str = "running_count",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``out``: the number of rows with the same key whose order is at or before this
    row's (a row number per key in ``order``). Null keys form their own key."""
    b = in_blocks(df, order, rows_per_block)
    counts = b.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    w_prev = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_blk").alias("_o_blk"),
                            F.coalesce(F.sum("_c").over(w_prev), F.lit(0)).alias("_offset"))
    cond = None
    for k in keys:
        e = b[k].eqNullSafe(offsets[f"_o_{k}"])
        cond = e if cond is None else cond & e
    cond = b["_blk"] == offsets["_o_blk"] if cond is None else cond & (b["_blk"] == offsets["_o_blk"])
    joined = b.join(offsets, cond, "inner")
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order)
    return joined.withColumn(out, F.col("_offset") + F.row_number().over(w_in)).drop(
        "_blk", "_offset", "_o_blk", *[f"_o_{k}" for k in keys]
    )


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str = "running_sum",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same key up to and including
    this one in ``order`` (one output per input row). Blocked like ``running_count``."""
    b = in_blocks(df, order, rows_per_block)
    sums = b.groupBy(*keys, "_blk").agg(F.sum(value).alias("_s"))
    w_prev = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_blk").alias("_o_blk"),
                          F.coalesce(F.sum("_s").over(w_prev), F.lit(0)).alias("_offset"))
    cond = b["_blk"] == offsets["_o_blk"]
    for k in keys:
        cond = cond & b[k].eqNullSafe(offsets[f"_o_{k}"])
    joined = b.join(offsets, cond, "inner")
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn(out, F.col("_offset") + F.coalesce(F.sum(value).over(w_in), F.lit(0))).drop(
        "_blk", "_offset", "_o_blk", *[f"_o_{k}" for k in keys]
    )


def next_value(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    out: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same key in ``order``, null for its last row.
    Blocked like ``running_count``; the end of a block takes the first value of the key's next block."""
    b = in_blocks(df, order, rows_per_block).withColumn("_v", F.struct(value.alias("v")))
    w_key = Window.partitionBy(*keys).orderBy("_blk")
    firsts = b.groupBy(*keys, "_blk").agg(F.min_by("_v", F.struct(*order)).alias("_f"))
    carry = firsts.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_blk").alias("_o_blk"), F.lead("_f").over(w_key).alias("_carry"))
    cond = b["_blk"] == carry["_o_blk"]
    for k in keys:
        cond = cond & b[k].eqNullSafe(carry[f"_o_{k}"])
    w_in = Window.partitionBy(*keys, "_blk").orderBy(*order)
    return b.join(carry, cond).withColumn(out, F.coalesce(F.lead("_v").over(w_in), F.col("_carry"))["v"]).drop(
        "_blk", "_v", "_carry", "_o_blk", *[f"_o_{k}" for k in keys]
    )


def max_before(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``out``: the largest ``value`` among all rows strictly earlier in ``order`` (any
    key); null for the first row. The per-block maxima form a table of one row per block
    (its size is bounded by the row count over ``rows_per_block``), which is broadcast."""
    b = in_blocks(df, [order], rows_per_block)
    per_block = b.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    w_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("_blk", F.max("_bmax").over(w_blocks).alias("_carry"))
    joined = b.join(F.broadcast(carry), "_blk", "left")
    w_in = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = F.max(value).over(w_in)
    return joined.withColumn(out, F.greatest(F.col("_carry"), inner)).drop("_blk", "_carry")


def expiring_running_count(
    df: DataFrame,
    key: str,
    order: list[str],
    clock: str,
    ttl: int,
    out: str = "count",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``out``: a running count per key in ``order`` that restarts at 1 whenever the
    key's previous row is ``ttl`` or more earlier on ``clock`` (a long); each row renews the
    expiry.

    Computed in order blocks: a row's position within its key is the block's carried-in row
    count plus its row number; its previous clock value is the one before it in the block, or
    the last one of earlier blocks; and the position of the last restart at or before it is
    the larger of the last restart in the block so far and the last restart of earlier blocks.
    """
    b = in_blocks(df, order, rows_per_block)
    w_prev = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    first = b.groupBy(key, "_blk").agg(
        F.count(F.lit(1)).alias("_c"), F.max_by(F.col(clock), F.struct(*order)).alias("_last_t")
    ).select(
        F.col(key).alias("_k1"), F.col("_blk").alias("_b1"),
        F.coalesce(F.sum("_c").over(w_prev), F.lit(0)).alias("_offset"),
        F.last("_last_t", ignorenulls=True).over(w_prev).alias("_carry_t"),
    )
    j = b.join(first, b[key].eqNullSafe(first["_k1"]) & (b["_blk"] == first["_b1"])).drop("_k1", "_b1")
    w_in = Window.partitionBy(key, "_blk").orderBy(*order)
    prev = F.coalesce(F.lag(clock).over(w_in), F.col("_carry_t"))
    j = (
        j.withColumn("_pos", F.col("_offset") + F.row_number().over(w_in))
        .withColumn("_prev", prev)
        .withColumn("_rpos", F.when(F.col("_prev").isNull() | (F.col(clock) - F.col("_prev") >= ttl), F.col("_pos")))
        .withColumn("_m_in", F.max("_rpos").over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
    )
    second = j.groupBy(key, "_blk").agg(F.max("_rpos").alias("_bmax")).select(
        F.col(key).alias("_k2"), F.col("_blk").alias("_b2"), F.max("_bmax").over(w_prev).alias("_carry_r")
    )
    k = j.join(second, j[key].eqNullSafe(second["_k2"]) & (j["_blk"] == second["_b2"]))
    last_reset = F.greatest(F.col("_m_in"), F.col("_carry_r"))
    return k.withColumn(out, F.col("_pos") - last_reset + 1).drop(
        "_blk", "_offset", "_carry_t", "_pos", "_prev", "_rpos", "_m_in", "_k2", "_b2", "_carry_r"
    )
