"""Alerts for orders that wait too long for their next step.

Each order keeps the list of its steps and of the alerts raised so far, and a timer for every wait
that may run out. What a step or a timer changes is written as a revision: alerts are raised,
marked as resumed, or withdrawn when a step turns up that fills the wait. So the result doesn't
depend on the order in which messages arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rillet.session import ship_package, stream_table, use_utc, work_dir
from rillet.streaming.common import drain, state_partitions

WAIT_MICROS = 600_000_000
FINAL_STEPS = ("complete", "cancel")

STEP = "send_seq long, msg_id string, step string, sent long"
ALERT = "msg_id string, waiting_since long, steps array<string>, resumed boolean"
REVISION = f"order_id long, {ALERT}, holds boolean, revision long"
Revision = Row("order_id", "msg_id", "waiting_since", "steps", "resumed", "holds", "revision")


def waits_run_out(steps: list[tuple], now: int, wait: int = WAIT_MICROS) -> list[tuple]:
    """The alerts of an order whose steps are in order: a wait runs out if the next step, or ``now`` if there is none,
    is more than ``wait`` after the step."""
    found = []
    for i, (_, msg_id, step, sent) in enumerate(steps):
        following = steps[i + 1][3] if i + 1 < len(steps) else None
        if step not in FINAL_STEPS and (now if following is None else following) > sent + wait:
            found.append((msg_id, sent, [s[2] for s in steps[: i + 1]], following is not None))
    return found


class OrderWaits(StatefulProcessor):
    """Keeps the steps and alerts of one order. Times are microseconds, the watermark included."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.steps = handle.getListState("steps", STEP)
        self.alerts = handle.getListState("alerts", ALERT)
        self.revision = handle.getValueState("revision", "revision long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        steps = {s[1]: tuple(s) for s in self.steps.get()}
        steps |= {r.msg_id: (r.send_seq, r.msg_id, r.step, r.sent) for r in rows}
        ordered = sorted(steps.values())
        self.steps.put(ordered)
        now = timerValues.getCurrentWatermarkInMs()
        yield from self._revised(key[0], ordered, now)
        _, _, step, sent = ordered[-1]
        if step not in FINAL_STEPS and sent + WAIT_MICROS >= now:
            self.handle.registerTimer(sent + WAIT_MICROS + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._revised(key[0], [tuple(s) for s in self.steps.get()], expiredTimerInfo.getExpiryTimeInMs())

    def close(self) -> None:
        pass

    def _revised(self, order_id: int, steps: list[tuple], now: int) -> Iterator[Row]:
        old = {a[0]: (a[0], a[1], list(a[2]), a[3]) for a in self.alerts.get()}
        new = {a[0]: a for a in waits_run_out(steps, now)}
        # A wait that has run out stays so when a timer of an earlier time fires.
        last = old.get(steps[-1][1])
        if last and last[:3] == (steps[-1][1], steps[-1][3], [s[2] for s in steps]):
            new.setdefault(last[0], last)
        if new == old:
            return
        revision = (self.revision.get() or (0,))[0] + 1
        self.revision.update((revision,))
        self.alerts.put(list(new.values())) if new else self.alerts.clear()
        for msg_id in old.keys() | new.keys():
            if new.get(msg_id) != old.get(msg_id):
                yield Revision(order_id, *(new.get(msg_id) or old[msg_id]), msg_id in new, revision)


def stalled_revisions(steps: DataFrame) -> DataFrame:
    """Revisions of the alerts of a stream of order steps."""
    ship_package(steps.sparkSession)
    # Watermarks count milliseconds; the clock has one for each microsecond, so no time is rounded.
    clocked = steps.withColumn("clock", F.timestamp_millis(F.unix_micros(F.col("sent_at").cast("timestamp")))).withWatermark("clock", "0 seconds")
    # Rows without an order move the clock too, so they are left out only after it.
    known = clocked.where(F.when(F.col("clock").isNotNull(), F.col("order_id").isNotNull()))
    rows = known.select("order_id", "send_seq", "msg_id", "step", F.unix_micros(F.col("sent_at").cast("timestamp")).alias("sent"))
    return rows.groupBy("order_id").transformWithState(OrderWaits(), REVISION, "Append", "EventTime")


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start a stream with the state store that lists and timers need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, old)


def run_stalled(steps: DataFrame, out: str, checkpoint: str) -> None:
    """Write the revisions that the steps since the last run bring."""
    spark = steps.sparkSession
    with state_partitions(spark), rocksdb_state(spark):
        drain(stalled_revisions(steps).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def alerts_now(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold after all revisions."""
    revisions = spark.read.schema(REVISION).parquet(out)
    last = revisions.groupBy("order_id", "msg_id").agg(F.max_by(F.struct("waiting_since", "steps", "resumed", "holds"), "revision").alias("a"))
    since = F.col("a.waiting_since")
    return last.where("a.holds").select(
        "order_id", "msg_id", F.timestamp_micros(since).alias("waiting_since"), F.timestamp_micros(since + WAIT_MICROS).alias("alert_at"), "a.steps", "a.resumed"
    )


def stalled_orders(spark: SparkSession, base: str) -> DataFrame:
    """An alert for every order that waited over ten minutes for its next step."""
    use_utc(spark)
    root = work_dir(spark, "stalled_orders")
    run_stalled(stream_table(spark, base, "order_steps"), f"{root}/out", f"{root}/checkpoint")
    return alerts_now(spark, f"{root}/out")


# The same alerts by a DuckDB statement.
STALLED_ORDERS_SQL = """
WITH s AS (SELECT DISTINCT order_id, msg_id, step, send_seq, sent_at FROM order_steps WHERE order_id IS NOT NULL),
w AS (SELECT *, lead(sent_at) OVER o AS following, list(step) OVER (o ROWS UNBOUNDED PRECEDING) AS steps
      FROM s WINDOW o AS (PARTITION BY order_id ORDER BY send_seq, msg_id))
SELECT order_id, msg_id, sent_at AS waiting_since, sent_at + INTERVAL 10 MINUTE AS alert_at, steps, following IS NOT NULL AS resumed
FROM w
WHERE step NOT IN ('complete', 'cancel') AND coalesce(following, (SELECT max(sent_at) FROM order_steps)) > sent_at + INTERVAL 10 MINUTE
"""
