"""Copies of tables kept from a stream of their changes, whatever tables occur in it.

Each micro-batch writes only the newest change of every row it touches; reading merges the
batches, and each run ends by folding them into one folder per table. Deleted rows stay behind as
marks there, so that an older change that arrives later doesn't bring a row back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.changelog import decode_any_table, position
from rillet.operators.merge_log import MergedTable
from rillet.plans.binlog import keyed_changes
from rillet.session import stream_table, use_utc, work_dir
from rillet.streaming.common import drain

SHOP_TOPICS = "shopdb.shop."


def copied_tables(root: str, columns: str, place: Callable[[], Column]) -> MergedTable:
    """Rows of several tables, known by table_name and row_key; the change with the greatest
    ``place`` decides. ``columns`` (DDL) are what else a change carries."""

    def newest(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in ("table_name", "row_key")]
        last = rows.groupBy("table_name", "row_key").agg(F.max_by(F.struct(*others), place()).alias("_last"))
        return last.select("table_name", "row_key", "_last.*")

    return MergedTable(root, f"table_name string, row_key string, deleted boolean, {columns}", newest, ("table_name",))


def shop_copy(root: str) -> MergedTable:
    """Copies of the shop's tables, rows as JSON text."""
    return copied_tables(root, "row_json string, source_file string, source_pos bigint", position)


def car_copy(root: str) -> MergedTable:
    """Copies of the car tables, rows as lists of fields."""
    return copied_tables(root, "fields array<string>, msg_offset bigint", lambda: F.col("msg_offset"))


def run_sync(messages: DataFrame, decode: Callable[[DataFrame], tuple[DataFrame, DataFrame]], copy: MergedTable, checkpoint: str, fold_every: int = 100) -> None:
    """Apply the messages that have come since the last run to the copy.

    ``decode`` gives changes with the columns of the copy, and rejects, which are written beside it. The
    changes are folded after every ``fold_every`` micro-batches and at the end of the run."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        changes, rejects = decode(batch)
        rejects.write.mode("overwrite").parquet(f"{copy.root}/rejects/batch={batch_id}")
        copy.append(copy.resolve(changes), batch_id)
        if batch_id % fold_every == fold_every - 1:
            copy.fold(batch.sparkSession)

    q = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q)
    copy.fold(messages.sparkSession)


def shop_changes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes of the shop's tables, whichever occur."""
    changes, rejects = decode_any_table(records.where(F.col("topic").startswith(SHOP_TOPICS)))
    return changes.select("table_name", "row_key", (F.col("op") == "d").alias("deleted"), "row_json", "source_file", "source_pos"), rejects


def sync_shop_tables(spark: SparkSession, base: str) -> DataFrame:
    """The current rows of every table in the shop's change feed."""
    use_utc(spark)
    root = work_dir(spark, "shop_copy")
    copy = shop_copy(f"{root}/tables")
    run_sync(stream_table(spark, base, "change_feed"), shop_changes, copy, f"{root}/checkpoint")
    return copy.read(spark).where("NOT deleted").select("table_name", "row_key", "row_json")


def car_tables_current(spark: SparkSession, base: str) -> DataFrame:
    """The current rows of every car table."""
    root = work_dir(spark, "car_copy")
    copy = car_copy(f"{root}/tables")
    run_sync(stream_table(spark, base, "delimited_changes"), keyed_changes, copy, f"{root}/checkpoint")
    return copy.read(spark).where("NOT deleted").select("table_name", F.col("row_key").alias("row_id"), "fields", "msg_offset")
