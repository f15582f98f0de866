"""Joins Spark does not have as one operator: the as-of (point-in-time) join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    right_order: str,
    right_value: str,
    bucket: int,
) -> DataFrame:
    """For each left row, ``right_value`` of the right row with the same key and the greatest
    ``(right_time, right_order)`` such that ``right_time <= left_time``; null when none.

    Times are longs. Rows are cut into time buckets of width ``bucket`` so that one hot key
    is spread over many window partitions: each (key, bucket) gets the last right row of all
    earlier buckets as a carry-in row, then a window inside the bucket takes the last right
    row at or before each left row. No left row is paired with more than its own answer.
    """
    lb = F.floor(F.col(left_time) / F.lit(bucket))
    rb = F.floor(F.col(right_time) / F.lit(bucket))
    l_payload = F.struct(*[F.col(c) for c in left.columns])
    r_wrap = F.struct(F.col(right_value).alias("v"))

    lrows = left.select(
        F.col(left_key).alias("_k"), lb.alias("_b"), F.col(left_time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(right.schema[right_order].dataType).alias("_o"),
        F.lit(None).cast(_wrap_type(right, right_value)).alias("_r"), l_payload.alias("_l"),
    )
    rrows = right.select(
        F.col(right_key).alias("_k"), rb.alias("_b"), F.col(right_time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(right_order).alias("_o"), r_wrap.alias("_r"), F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
    )

    # Last right row of each (key, bucket), then the carry-in of every bucket holding left rows.
    r_last = rrows.groupBy("_k", "_b").agg(F.max_by("_r", F.struct("_t", "_o")).alias("_r"), F.lit(1).alias("_kind"))
    l_buckets = lrows.select("_k", "_b").distinct().select("_k", "_b", F.lit(None).cast(lrows.schema["_r"].dataType).alias("_r"), F.lit(0).alias("_kind"))
    w_carry = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        l_buckets.unionByName(r_last)
        .withColumn("_carry", F.last("_r", ignorenulls=True).over(w_carry))
        .where((F.col("_kind") == 0) & F.col("_carry").isNotNull())
        .select(
            "_k", "_b", F.lit(-(2**63)).cast("bigint").alias("_t"), F.lit(0).alias("_kind"),
            F.lit(None).cast(lrows.schema["_o"].dataType).alias("_o"), F.col("_carry").alias("_r"),
            F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
        )
    )

    w_in = Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_o").rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        lrows.unionByName(rrows).unionByName(carry)
        .withColumn("_m", F.last("_r", ignorenulls=True).over(w_in))
        .where(F.col("_kind") == 1)
    )
    return matched.select("_l.*", F.col("_m.v").alias(right_value))


def _wrap_type(right: DataFrame, right_value: str):
    """Type of the wrapper struct that marks a right-side row, even when its value is null."""
    from pyspark.sql.types import StructField, StructType

    return StructType([StructField("v", right.schema[right_value].dataType, True)])
