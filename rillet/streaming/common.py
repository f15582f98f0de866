"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery


def drain(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, and raise its error if it failed. With a
    timeout, a query that is still running then is stopped and a TimeoutError is raised: what
    it has written so far is not the whole result."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"the stream had not read all its input after {timeout_seconds} s")
    err = query.exception()
    if err is not None:
        raise err


@contextmanager
def state_partitions(spark, n: int | None = None):
    """Run a stream's first start with ``n`` shuffle partitions (by default the cluster's
    cores). A stateful stream fixes its state partitioning in its checkpoint when it first
    runs, so this is the number its state keeps; the session's setting is restored after."""
    n = n or max(1, spark.sparkContext.defaultParallelism)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
