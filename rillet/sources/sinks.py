"""Writing one result to several sinks in one job, and console previews."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame


def fan_out(df: DataFrame, writers: list[Callable[[DataFrame], None]]) -> None:
    """Compute ``df`` once and hand it to every writer (several inserts as one job)."""
    df.persist()
    try:
        for write in writers:
            write(df)
    finally:
        df.unpersist()


def fan_out_stream(df: DataFrame, writers: list[Callable[[DataFrame, int], None]], checkpoint: str, trigger: dict | None = None):
    """The streaming form: each micro-batch is computed once and passed with its batch id to
    every writer (writers should be idempotent per batch id)."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for write in writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()

    w = df.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()
