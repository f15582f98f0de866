"""Alerts for waiting orders, in any arrival order, batching and number of runs."""

import random

import pytest

from rillet.session import read_table
from rillet.streaming import stalled
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(stalled.stalled_orders(spark, base), duck(base, ["order_steps"]), stalled.STALLED_ORDERS_SQL)


def made_up_steps(seed):
    """Made-up orders with waits of about ten minutes, some exactly so long."""
    rng = random.Random(seed)
    rows, start = [], 1_762_000_000_000_000
    for order in [*range(25), None]:
        sent = start + rng.randrange(3_600_000_000)
        for step in rng.choice([["create"], ["create", "pay"], ["create", "pay", "complete"], ["create", "cancel"], ["create", "pay", "push", "pay"]]):
            rows.append((f"m{len(rows)}", order, step, len(rows) // 2, sent))
            sent += rng.choice([5_000_000, 600_000_000, 600_000_001, 900_000_000])
    last = max(r[4] for r in rows)
    # Waits that end with the table after ten minutes, a microsecond more and one less.
    rows += [(f"x{k}", 100 + k, "create", 0, last - 600_000_000 - k + 1) for k in range(3)]
    return rows + rng.sample(rows, 5)


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_and_arrival_make_no_difference(spark, scratch, seed):
    rows = made_up_steps(seed)
    random.Random(seed).shuffle(rows)
    schema = "msg_id string, order_id long, step string, send_seq long, sent_at timestamp"
    df = spark.createDataFrame(rows, "msg_id string, order_id long, step string, send_seq long, us long")
    df = df.selectExpr("msg_id", "order_id", "step", "send_seq", "timestamp_micros(us) AS sent_at").toDF(*[c.split()[0] for c in schema.split(", ")])
    df.coalesce(1).write.parquet(f"{scratch}/order_steps.parquet")
    for part in range(3):
        chunk = spark.createDataFrame(rows[part::3], "msg_id string, order_id long, step string, send_seq long, us long")
        chunk = chunk.selectExpr("msg_id", "order_id", "step", "send_seq", "timestamp_micros(us) AS sent_at")
        chunk.repartition(2).write.parquet(f"{scratch}/feed/p{part}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed/*")
        stalled.run_stalled(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    con = duck(scratch, [])
    con.sql(f"CREATE VIEW order_steps AS SELECT * FROM read_parquet('{scratch}/order_steps.parquet/*.parquet')")
    assert_same(stalled.alerts_now(spark, f"{scratch}/out"), con, stalled.STALLED_ORDERS_SQL)
    assert read_table(spark, scratch, "order_steps").count() == len(rows)
