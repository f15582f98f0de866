"""Running counts of exact message values over a stream, with state and offsets that
survive a stop and restart: a pandas state function per value (``run_counts``), and a
JVM-only form that keeps the counts by value (``run_count_batches``)."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from rillet.operators.running import running_count
from rillet.session import pin, ship_package, stream_table, use_utc, work_dir
from rillet.streaming.common import drain, state_partitions
from rillet.streaming.state import KeyedState

OUT_SCHEMA = "line_id long, value string, seen_count long"


def count_values(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number each message of one value in arrival order, continuing from the saved count."""
    seen = state.get[0] if state.exists else 0
    for pdf in batches:
        pdf = pdf.sort_values("line_id")
        counts = range(seen + 1, seen + 1 + len(pdf))
        seen += len(pdf)
        yield pd.DataFrame({"line_id": pdf["line_id"].to_numpy(), "value": pdf["value"].to_numpy(), "seen_count": list(counts)})
    state.update((seen,))


def running_counts(lines: DataFrame) -> DataFrame:
    """The stream of per-value running counts of the non-null lines."""
    ship_package(lines.sparkSession)
    msgs = lines.where(F.col("value").isNotNull()).select("line_id", "value")
    return msgs.groupBy("value").applyInPandasWithState(count_values, OUT_SCHEMA, "seen long", "append", GroupStateTimeout.NoTimeout)


def run_counts(lines: DataFrame, out: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Stream the counts into a Parquet folder; the file sink and the checkpoint together
    write each row once, across restarts."""
    q = (running_counts(lines).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(q, timeout_seconds)


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """One micro-batch of running counts without Python: messages are numbered per value in
    arrival order inside the batch (in order blocks, so a value repeated all over the batch is
    not one task), then offset by the value's count from earlier batches. A replayed batch
    reads the counts as they were before it and writes the same rows."""
    numbered = running_count(batch.where(F.col("value").isNotNull()).select("line_id", "value"), ["value"], ["line_id"], out="_n")
    counts = KeyedState(f"{root}/_counts", ("value",), StructType.fromDDL("value string, seen bigint"))
    counted = numbered.join(counts.before(spark, batch_id), "value", "left")
    result = pin(counted.select("line_id", "value", (F.coalesce("seen", F.lit(0)) + F.col("_n")).alias("seen_count")))
    result.write.mode("overwrite").parquet(f"{root}/out/batch_id={batch_id}")
    counts.save(result.groupBy("value").agg(F.max("seen_count").alias("seen")), batch_id)


def run_count_batches(lines: DataFrame, root: str, checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Stream the running counts into ``root/out`` with the JVM-only micro-batch step."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch.sparkSession, batch, batch_id, root)

    q = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q, timeout_seconds)


def message_running_count(spark: SparkSession, base: str) -> DataFrame:
    """For each message in arrival order, how often its exact value has been seen so far,
    computed by the stream over the text lines."""
    use_utc(spark)
    root = work_dir(spark, "message_counts")
    with state_partitions(spark):
        run_count_batches(stream_table(spark, base, "word_lines"), root, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select("line_id", "value", "seen_count")
