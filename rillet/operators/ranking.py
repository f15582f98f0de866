"""Top-N, multi-column sorts and the first rows of an ordered input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import pin


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (ties must be broken by ``order``).

    Spark plans a ``WindowGroupLimit`` before the shuffle, so each task sends at most ``n``
    rows per group onward, however large the group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sort_columns(spec: list[tuple[str, str]]) -> list[Column]:
    """Sort keys from ``(column, direction)``; descending by default. Nulls go last in
    descending keys and first in ascending ones."""
    out = []
    for name, direction in spec:
        if (direction or "desc").lower().startswith("desc"):
            out.append(F.col(name).desc_nulls_last())
        else:
            out.append(F.col(name).asc_nulls_first())
    return out


def sort_rows(df: DataFrame, spec: list[tuple[str, str]], position: str | None = "position") -> DataFrame:
    """Rows sorted by several columns (a range-partitioned global sort). With ``position``,
    the sorted rows are numbered from 1: each sorted partition is counted, the counts are
    turned into offsets (one row per partition), and every row adds its offset to its index
    within the partition, so no single task numbers all rows."""
    ordered = df.orderBy(*sort_columns(spec))
    if not position:
        return ordered
    with_pid = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id()
    )
    # The range boundaries of a sort come from a sample; pin the sorted partitions in the
    # checkpoint folder so the counts and the rows see the same ones.
    return _number_sorted(pin(with_pid), position)


def _number_sorted(df: DataFrame, position: str) -> DataFrame:
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the row's
    # index within the partition in the lower 33, in the order of the sorted partition.
    local = F.col("_idx").bitwiseAND(F.lit((1 << 33) - 1))
    counts = df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return df.join(F.broadcast(offsets), "_pid").withColumn(position, F.col("_off") + local + 1).drop("_pid", "_idx", "_off")


def first_n(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The ``n`` first rows in ``order`` (a top-k: each task keeps only its own first ``n``)."""
    return df.orderBy(*order).limit(n)
