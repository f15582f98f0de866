"""What is shuffled, broadcast and stored on the way to a result."""

import pytest
from pyspark.sql import functions as F

from rillet.operators import trees
from rillet.operators.aggregates import COUNT, sliding_aggregate
from rillet.operators.windows import sliding_counts, sliding_starts
from rillet.plans.behavior import hot_items_report, open_slots, open_window_counts


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("operator", ["counts", "aggregate", "open"])
def test_slots_are_shuffled_but_not_their_windows(spark, operator):
    rows = [(item, ts, "pv", None) for item in (1, 2) for ts in (0, 10, 299, 300, 4000)]
    log = spark.createDataFrame(rows, "item_id long, ts long, behavior string, wm long")
    if operator == "counts":
        counts = sliding_counts(log, ["item_id"], "ts", 3600, 300)
    elif operator == "aggregate":
        counts = sliding_aggregate(log, ["item_id"], "ts", 3600, 300, COUNT, "count")
    else:
        counts = open_window_counts(open_slots(log), log.count()).withColumnRenamed("view_count", "count")
    after, before = planned(counts).split("Generate", 1)
    assert "Exchange" not in after and "Exchange" in before
    wanted = {}
    for item, ts, *_ in rows:
        for start in range(ts - ts % 300 - 3300, ts + 1, 300):
            wanted[item, start] = wanted.get((item, start), 0) + 1
    assert {(r.item_id, r.window_start): r["count"] for r in counts.collect()} == wanted


def test_tree_levels_are_not_broadcast(spark, monkeypatch):
    plans, pin = [], trees.pin
    monkeypatch.setattr(trees, "pin", lambda df: (plans.append(planned(df)), pin(df))[1])
    rows = [(1, None, None, 5), (2, 1, 0, 6), (3, 1, 1, 7), (4, 3, 0, 8)]
    nodes = spark.createDataFrame(rows, "node_id long, parent_id long, position int, node_value int")
    levels = trees.tree_levels(nodes).orderBy("depth").select(F.col("node_ids")).collect()
    assert [r.node_ids for r in levels] == [[1], [2, 3], [4]]
    joins = [p for p in plans if "Join" in p]
    assert len(joins) == 3 and all("ShuffledHashJoin" in p and "Broadcast" not in p for p in joins)


def test_a_report_ranks_windows_where_they_are_counted(spark, scratch):
    spark.createDataFrame([(7, 10, "pv"), (8, 20, "PV"), (8, 30, "pv")], "item_id long, ts long, behavior string").write.parquet(f"{scratch}/user_behavior.parquet")
    report = hot_items_report(spark, scratch)
    assert "Exchange" not in planned(report).split("WindowGroupLimit")[-1].split("Generate")[0]
    rows = report.orderBy("window_end").collect()
    assert len(rows) == 12
    assert rows[0].report == "time: 1970-01-01 00:04:59.999\nNo0: item=8 views=2\nNo1: item=7 views=1"


def test_window_starts_are_made_in_generated_code(spark):
    times = spark.createDataFrame([(3700,), (0,), (-1,), (None,)], "ts long")
    starts = times.select("ts", F.explode(sliding_starts("ts", 900, 300)).alias("start"))
    assert ") Generate explode" in planned(starts)
    found = {}
    for row in starts.collect():
        found.setdefault(row.ts, []).append(row.start)
    assert found == {3700: [3600, 3300, 3000], 0: [0, -300, -600], -1: [-300, -600, -900], None: [None] * 3}


def test_window_counts_are_summed_over_slots_and_not_over_windows(spark):
    times = {1: [0, 0, 299, 300, 899, 900, 5000, -1], 2: [600, None, None], None: [10, 10, None], 3: [None]}
    rows = [(item, ts) for item, of_item in times.items() for ts in of_item]
    log = spark.createDataFrame(rows, "item_id long, ts long")
    wanted = {}
    for item, ts in rows:
        for k in range(3):
            window = (item, None if ts is None else ts - ts % 300 - 300 * k)
            wanted[window] = wanted.get(window, 0) + 1
    counts = sliding_counts(log, ["item_id"], "ts", 900, 300)
    assert "Aggregate" not in planned(counts).split("Generate", 1)[0]
    found = counts.collect()
    assert len(found) == len(wanted) and {(r.item_id, r.window_start): r["count"] for r in found} == wanted
    assert sliding_counts(log.limit(0), ["item_id"], "ts", 900, 300).count() == 0
    overall = sliding_counts(log, [], "ts", 900, 300).collect()
    assert sum(r["count"] for r in overall) == 3 * len(rows) and len(overall) == len({start for _, start in wanted})
