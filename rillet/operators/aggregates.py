"""Aggregates: exact distinct counts that survive a hot key, and user-defined incremental
aggregates."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to
from rillet.operators.windows import keyed_together, sliding_starts


def pv_uv(df: DataFrame, keys: list[str], user: str, pv: str = "pv", uv: str = "uv") -> DataFrame:
    """Row count and exact distinct non-null users per key, in two phases.

    Phase one groups by (key, user): its shuffle spreads a hot key over many tasks by user,
    and map-side partial aggregation folds repeated rows first. Phase two sums per key,
    again combining partially before its shuffle.
    """
    per_user = df.groupBy(*keys, user).agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*keys).agg(F.sum("_n").alias(pv), F.count(user).alias(uv))


def bucket_key(column: str, threshold: int, bucket: int) -> Column:
    """Values under ``threshold`` fold into ``bucket``; others stay; null stays null."""
    c = F.col(column)
    return F.when(c < threshold, F.lit(bucket)).otherwise(c)


@dataclass
class IncrementalAggregate:
    """A user aggregate in create / add / merge / result form, run as Spark's partial and
    final aggregation.

    ``add`` maps a row to its contribution (a Column); ``merge`` is a Spark aggregate
    function that folds contributions (``F.sum``, ``F.max``...), which Spark applies first
    inside each task and then across tasks; ``create`` gives the value of an empty group;
    ``result`` turns the merged value into the output.
    """

    create: Callable[[], Column]
    add: Callable[[], Column]
    merge: Callable[[Column], Column]
    result: Callable[[Column], Column]

    def column(self, name: str) -> Column:
        merged = F.coalesce(self.merge(self.add()), self.create())
        return self.result(merged).alias(name)


# The counting aggregate of the hot-items job.
COUNT = IncrementalAggregate(
    create=lambda: F.lit(0).cast("bigint"),
    add=lambda: F.lit(1).cast("bigint"),
    merge=F.sum,
    result=lambda acc: acc,
)


def custom_aggregate(df: DataFrame, keys: list[Column | str], agg: IncrementalAggregate, name: str) -> DataFrame:
    """Apply a user incremental aggregate per group."""
    return df.groupBy(*keys).agg(agg.column(name))


def sliding_aggregate(df: DataFrame, keys: list[str], ts: str, size: int, slide: int, agg: IncrementalAggregate, name: str) -> DataFrame:
    """Apply a user incremental aggregate per key and sliding window: ``(keys..., window_start,
    name)``. Rows are folded once per slide-sized slot; windows merge their slots, all those of a
    key in one task. The rows are counted once beforehand, to choose how many tasks do this."""
    slots = df.groupBy(*keys, floor_to(ts, slide).alias("_slot")).agg(agg.merge(agg.add()).alias("_part"))
    parts = keyed_together(slots, keys, df.count()).select(*keys, "_part", F.explode(sliding_starts("_slot", size, slide)).alias("window_start"))
    merged = replace(agg, add=lambda: F.col("_part"))
    return parts.groupBy(*keys, "window_start").agg(merged.column(name))
