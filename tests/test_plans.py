"""Plan checks: the built-in jobs run no Python on executors, and scans read only the columns
a job needs."""

import pytest

from rillet.plans import behavior, binlog, messaging, sensors, shop_changes, text, visits

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF", "FlatMapCoGroupsInPandas")

BUILT_IN = [
    shop_changes.daily_gmv, shop_changes.daily_gmv_joined_frame, shop_changes.append_order_enrich, shop_changes.lookup_order_enrich,
    shop_changes.paid_orders_view, behavior.hot_items, behavior.streaming_hot_items, behavior.item_pv_uv, behavior.approx_item_uv,
    sensors.late_window_counts, sensors.session_windows, sensors.sensor_early_firing, text.word_count, text.running_word_count,
    text.ttl_item_count, text.md5_rounds, messaging.route_by_key, binlog.classify_binlog_events, visits.app_pv_uv,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BUILT_IN, ids=[q.__name__ for q in BUILT_IN])
def test_no_python_on_executors(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(shop_changes.daily_gmv(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "[value#" in scan.replace(" ", "") or "value" in scan
    assert "timestamp" not in scan.split("]")[0] and "key#" not in scan.split("]")[0]
    assert "topic" in scan and "PushedFilters: [IsNotNull(topic), EqualTo(topic,shopdb.shop.orders)" in scan

    plan = _plan(behavior.item_pv_uv(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    cols = scan.split("[", 1)[1].split("]", 1)[0]
    assert "ingest_seq" not in cols and "category_id" not in cols


def test_top_n_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(behavior.hot_items(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_selecting_tables_compares_fields_without_parsing_again(spark, scratch):
    # Made-up change messages for the test, some of them malformed on purpose.
    values = [
        '{"op": "c", "source": {"db": "shop", "table": "orders"}}', '{"op": 1, "source": {"db": "shop", "table": "customers"}}',
        '{"source": {"db": "shop", "table": "products"}}', '{"source": {"db": "Shop", "table": "orders"}}', '{"source": {"db": "shop"}}',
        '{"source": {"db": 1, "table": "orders"}}', '{"source": {"db": "shop.orders", "table": null}}', '{"source": "shop"}',
        '{"op": "c", "source": {"db": "shop", "table": "orders"}} {}', "[1]", "{bad", "", None,
    ]
    rows = [("t", 0, n, None if v is None else v.encode()) for n, v in enumerate(values)]
    feed = spark.createDataFrame([*rows, rows[0], (None, None, 99, rows[0][3])], "topic string, partition int, offset long, value binary")
    feed.write.parquet(f"{scratch}/change_feed.parquet")
    selected = messaging.select_tables(spark, scratch)
    plan = _plan(selected)
    assert "parseJson" in plan and not [line for line in plan.splitlines() if " Filter " in line and "parseJson" in line]
    first = ("t", 0, 0, "shop", "orders", "c")
    assert sorted(map(tuple, selected.collect()), key=lambda r: r[2]) == [first, first, ("t", 0, 1, "shop", "customers", None), (None, None, 99, "shop", "orders", "c")]
