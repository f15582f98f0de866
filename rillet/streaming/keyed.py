"""A keyed process over the behaviour stream: per-item value state and event-time timers."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.session import ship_package, stream_table, use_utc, work_dir
from rillet.streaming.common import drain, state_partitions

OUT_SCHEMA = "item_id long, views long, last_view timestamp, status string"
#: Items are kept by groups of them, so that Python is called once for each group and not for each item.
GROUPS = 1 << 10
#: The group of the views without an item.
NO_ITEM = -1
#: For the items of a group, in equal order: id, views, last view in microseconds and timer in milliseconds.
STATE_SCHEMA = "item_id binary, views binary, last_view binary, timer binary"
_FIELDS = ["item_id", "views", "last_view", "timer"]
IDLE_MS = 3_600_000


def view_activity(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep each item's view count and last view; emit the running count when it changes, and
    emit ``idle`` once the watermark passes one hour after the last view (the item's timer).
    The state's own timer is the first one of the group's items."""
    held = state.get if state.exists else [b""] * len(_FIELDS)
    known = pd.DataFrame({name: np.frombuffer(bytes(x), np.int64) for name, x in zip(_FIELDS, held, strict=True)}).set_index("item_id")
    watermark = state.getCurrentWatermarkMs()
    viewed = pd.DataFrame({"views": [], "last_view": []}, dtype=np.int64, index=pd.Index([], dtype=np.int64, name="item_id"))
    if not state.hasTimedOut:
        for pdf in batches:
            last = pdf["event_time"].astype("datetime64[us]").astype(np.int64)
            viewed = _added(viewed, pdf[["item_id", "views"]].assign(last_view=last).set_index("item_id"))
    others = known[~known.index.isin(viewed.index)]
    active = _added(known.loc[known.index.isin(viewed.index), ["views", "last_view"]], viewed)
    # A timer must lie after the watermark, which a late view's hour may not.
    active["timer"] = np.maximum(active["last_view"] // 1000 + IDLE_MS, watermark + 1)
    idle = others["timer"] < watermark
    kept = pd.concat([others[~idle], active])
    if len(kept):
        state.update(tuple(kept.reset_index()[name].to_numpy(np.int64).tobytes() for name in _FIELDS))
        state.setTimeoutTimestamp(max(int(kept["timer"].min()), watermark + 1))
    elif state.exists:
        state.remove()
    out = pd.concat([active.assign(status="active"), others[idle].assign(status="idle")]).reset_index()
    out["last_view"] = out["last_view"].astype("datetime64[us]")
    if key[0] == NO_ITEM:
        out["item_id"] = None
    yield out[["item_id", "views", "last_view", "status"]]


def _added(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """Views and last view by item over both tables."""
    return pd.concat([one, other]).groupby(level="item_id").agg({"views": "sum", "last_view": "max"})


def summed_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Views per item and their last time within each batch of rows."""
    for batch in batches:
        summed = pa.Table.from_batches([batch]).group_by("item_id").aggregate([("event_time", "max"), ("event_time", "count")])
        yield from summed.select(["item_id", "event_time_max", "event_time_count"]).rename_columns(["item_id", "event_time", "views"]).to_batches()


def item_activity(log: DataFrame) -> DataFrame:
    """The keyed process over the page views of a behaviour stream. Views are summed where they are
    read, so a popular item sends a few rows and not all of its views to one task."""
    ship_package(log.sparkSession)
    views = log.where(F.lower("behavior") == "pv").select("item_id", F.timestamp_seconds("ts").alias("event_time"))
    summed = views.mapInArrow(summed_views, "item_id long, event_time timestamp, views long")
    group = F.when(F.col("item_id").isNull(), F.lit(NO_ITEM)).otherwise(F.pmod(F.xxhash64("item_id"), F.lit(GROUPS))).cast("int")
    dealt = summed.withColumn("items", group).fillna(0, ["item_id"])
    return dealt.withWatermark("event_time", "0 seconds").groupBy("items").applyInPandasWithState(
        view_activity, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """Per-item view counts kept in state while the behaviour log streams through, with an
    idle event once an item has had no view for an hour of event time."""
    use_utc(spark)
    root = work_dir(spark, "keyed_process")
    with state_partitions(spark):
        q = (item_activity(stream_table(spark, base, "user_behavior")).writeStream.format("parquet")
             .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
        drain(q)
    return spark.read.parquet(f"{root}/out")
