"""Event-time windows over epoch-number times.

Windows are half-open ``[start, start + size)`` with start a multiple of the slide since the
epoch (floor, so times before 1970 fall in the right window). Working on longs keeps the
expansion and grouping inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.timefmt import floor_to

#: Slots that one task spreads over their windows, on average at most.
SLOTS_PER_TASK = 1 << 18


def tumbling_start(ts: str, size: int) -> Column:
    """Start of the tumbling window of ``size`` holding ``ts``."""
    return floor_to(ts, size)


def sliding_starts(ts: str, size: int, slide: int) -> Column:
    """Array of the starts of every sliding window holding ``ts``, latest first; as many nulls for
    a null ``ts``. Without a lambda function, which Spark would interpret for each element."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    last = floor_to(ts, slide)
    starts = F.sequence(last, last - F.lit(size - slide), F.lit(-slide))
    return F.when(last.isNotNull(), starts).otherwise(F.array_repeat(F.lit(None), size // slide))


def sliding_counts(df: DataFrame, keys: list[str], ts: str, size: int, slide: int, out: str = "count") -> DataFrame:
    """Rows per key and sliding window: ``(keys..., window_start, out)``.

    Rows are first counted per key and slide-sized slot (partial aggregation before any
    shuffle). A slot adds its count from the first window that holds it on and takes it away after
    the last one, so a running sum over these two changes gives the count of every window. The
    rows of ``df`` are counted once beforehand, to choose how many tasks do this.

    Rows without a time count once for each window that a time has, in a window without a start.
    One task sums a key's slots, and all slots if there are no ``keys``.
    """
    slots = df.groupBy(*keys, floor_to(ts, slide).alias("_slot")).agg(F.count(F.lit(1)).alias("_n"))
    starts = sliding_starts("_slot", size, slide)
    timed = F.array(
        F.struct(F.array_min(starts).alias("_from"), F.col("_n").alias("_change")),
        F.struct((F.array_max(starts) + slide).alias("_from"), (-F.col("_n")).alias("_change")),
    )
    untimed = F.array(F.struct(F.col("_slot").alias("_from"), (F.col("_n") * F.size(starts)).alias("_change")))
    changes = keyed_together(slots, keys, df.count()).select(*keys, F.inline(F.when(F.col("_slot").isNotNull(), timed).otherwise(untimed)))
    in_time = Window.partitionBy(*keys).orderBy(F.col("_from").asc_nulls_last())
    spans = changes.select(
        *keys, "_from", F.lead("_from").over(in_time).alias("_to"),
        F.sum("_change").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(out),
    ).where((F.col(out) > 0) & (F.col("_from").isNull() | (F.col("_from") < F.col("_to"))))
    return spans.select(*keys, F.explode_outer(F.sequence("_from", F.col("_to") - slide, F.lit(slide))).alias("window_start"), out)


def keyed_together(slots: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """All slots of a key in one partition, so that they can be spread over windows and merged
    there: only slots are shuffled, not each window that covers them. ``rows``, at least the number
    of slots, decides the number of partitions, so that each task's windows fit into memory."""
    if not keys:
        return slots
    cores = slots.sparkSession.sparkContext.defaultParallelism
    return slots.repartition(max(cores, math.ceil(rows / SLOTS_PER_TASK)), *keys)


def session_summary(df: DataFrame, keys: list[str], ts_ms: str, gap_ms: int, aggs: list[Column]) -> DataFrame:
    """Sessions per key: maximal runs in which each row is at most ``gap_ms`` after the
    previous one. Returns keys, ``session_start`` (first time), ``session_end`` (last time +
    gap) and the given aggregates. Uses Spark's session window, whose sessions merge at
    exactly one gap, as these do."""
    t = F.timestamp_millis(F.col(ts_ms))
    sess = F.session_window(t, f"{gap_ms} milliseconds")
    out = df.groupBy(*keys, sess.alias("_s")).agg(*aggs)
    return out.select(
        *keys,
        F.unix_millis(F.col("_s.start")).alias("session_start"),
        F.unix_millis(F.col("_s.end")).alias("session_end"),
        *[c for c in out.columns if c not in keys and c != "_s"],
    )


def sessions_in_blocks(df: DataFrame, keys: list[str], ts: str, gap: int, bucket: int, values: list[str]) -> DataFrame:
    """Sessions per key (maximal runs where each ``ts`` is at most ``gap`` after the previous
    one), computed without sending a key's rows to one task.

    Rows are sessionized inside each (key, time bucket of width ``bucket``), so a hot key is
    spread over its buckets. Only the first and last session of a bucket can continue across
    a bucket edge; those (at most two per bucket) are merged in a second, small sessionization
    per key, and sessions inside a bucket are final as they are. Returns keys,
    ``session_start``, ``session_end`` (last time + gap), ``readings`` and, per value column,
    ``avg_<column>`` over its non-null values.
    """
    b = df.withColumn("_bkt", F.floor(F.col(ts) / F.lit(bucket)))
    w = Window.partitionBy(*keys, "_bkt").orderBy(ts)
    brk = F.when(F.lag(ts).over(w).isNull() | (F.col(ts) - F.lag(ts).over(w) > gap), 1).otherwise(0)
    b = b.withColumn("_sid", F.sum(brk).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sums = []
    for v in values:
        sums += [F.sum(v).alias(f"_s_{v}"), F.count(v).alias(f"_n_{v}")]
    local = b.groupBy(*keys, "_bkt", "_sid").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_rows"), *sums
    )
    wb = Window.partitionBy(*keys, "_bkt")
    local = local.withColumn("_edge", (F.col("_sid") == F.min("_sid").over(wb)) | (F.col("_sid") == F.max("_sid").over(wb)))
    carried = [c for c in local.columns if c.startswith("_s_") or c.startswith("_n_")]

    inner = local.where(~F.col("_edge"))
    edge = local.where(F.col("_edge"))
    w2 = Window.partitionBy(*keys).orderBy("_start")
    brk2 = F.when(F.lag("_last").over(w2).isNull() | (F.col("_start") - F.lag("_last").over(w2) > gap), 1).otherwise(0)
    edge = edge.withColumn("_sid2", F.sum(brk2).over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edge.groupBy(*keys, "_sid2").agg(
        F.min("_start").alias("_start"), F.max("_last").alias("_last"), F.sum("_rows").alias("_rows"),
        *[F.sum(c).alias(c) for c in carried],
    )
    cols = [*keys, "_start", "_last", "_rows", *carried]
    allsessions = inner.select(*cols).unionByName(merged.select(*cols))
    out = [*keys, F.col("_start").alias("session_start"), (F.col("_last") + F.lit(gap)).alias("session_end"),
           F.col("_rows").alias("readings")]
    for v in values:
        out.append(F.when(F.col(f"_n_{v}") > 0, F.col(f"_s_{v}") / F.col(f"_n_{v}")).alias(f"avg_{v}"))
    return allsessions.select(*out)
