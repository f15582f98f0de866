"""Each query against an independent DuckDB statement of what it returns, on sf0.01 and on
the odd tables."""

import pytest

from rillet.plans import behavior, binlog, keyed_tables, messaging, sensors, shop_changes, text, visits
from tests.compare import assert_same, duck

CASES = [
    (binlog.classify_binlog_events, binlog.CLASSIFY_BINLOG_EVENTS_SQL),
    (binlog.resume_after_position, binlog.RESUME_AFTER_POSITION_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (text.first_n_lines, text.FIRST_N_LINES_SQL),
    (text.message_running_count, text.MESSAGE_RUNNING_COUNT_SQL),
    (behavior.item_pv_uv, behavior.ITEM_PV_UV_SQL),
    (behavior.sliding_item_counts, behavior.SLIDING_ITEM_COUNTS_SQL),
    (behavior.hot_items, behavior.HOT_ITEMS_SQL),
    (sensors.sensor_window_counts, sensors.SENSOR_WINDOW_COUNTS_SQL),
    (sensors.global_window_rows, sensors.GLOBAL_WINDOW_ROWS_SQL),
    (sensors.last_value_per_key, sensors.LAST_VALUE_PER_KEY_SQL),
    (sensors.window_all_counts, sensors.WINDOW_ALL_COUNTS_SQL),
    (sensors.late_rows_side_output, sensors.LATE_ROWS_SIDE_OUTPUT_SQL),
    (sensors.late_window_counts, sensors.LATE_WINDOW_COUNTS_SQL),
    (sensors.session_windows, sensors.SESSION_WINDOWS_SQL),
    (sensors.session_windows_hot_sensor, sensors.HOT_SENSOR_SESSIONS_SQL),
    (sensors.format_epoch, sensors.FORMAT_EPOCH_MS_SQL),
    (messaging.filter_tags, messaging.FILTER_TAGS_SQL),
    (messaging.route_by_key, messaging.ROUTE_BY_KEY_SQL),
    (messaging.ordered_steps, messaging.ORDERED_STEPS_SQL),
    (visits.app_pv_uv, visits.APP_PV_UV_SQL),
    (keyed_tables.partition_paths, keyed_tables.PARTITION_PATHS_SQL),
    (keyed_tables.precombine_batch, keyed_tables.PRECOMBINE_BATCH_SQL),
    (keyed_tables.read_merged, keyed_tables.READ_MERGED_SQL),
    (shop_changes.daily_gmv, shop_changes.DAILY_GMV_SQL),
    (shop_changes.retracting_daily_sum, shop_changes.RETRACTING_DAILY_SUM_SQL),
    (shop_changes.materialize_products, shop_changes.MATERIALIZE_PRODUCTS_SQL),
]

TABLES = ["binlog_events", "word_lines", "user_behavior", "sensor_readings", "hot_sensor_readings", "order_steps", "app_visits", "load_rows", "change_feed"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_sql(spark, data_root, folder, query, sql):
    import os

    base = os.path.join(data_root, folder)
    con = duck(base, TABLES)
    assert_same(query(spark, base), con, sql)
