"""Jobs whose results are simple to state, against the rules worked out in plain Python."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from rillet.plans import behavior, keyed_tables, scalars, sensors, shop_changes
from rillet.session import read_table
from rillet.streaming import keyed
from tests import brute
from tests.compare import norm, rows_of_spark


@pytest.fixture(params=["sf0.01", "odd"])
def base(data_root, request):
    return os.path.join(data_root, request.param)


def as_json(text):
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_rows_as_json(spark, base):
    want = Counter()
    for r in brute.rows(base, "load_rows"):
        row = {k: r[k] for k in ("batch_no", "batch_op", "id", "name", "price", "dt", "ts") if r[k] is not None}
        want[as_json(json.dumps(row | {"_partition_path": brute.pp(r["dt"])}))] += 1
    assert Counter(as_json(r.json) for r in scalars.rows_to_json(spark, base).collect()) == want


def test_metric_records(spark, base):
    want = Counter()
    for r in brute.rows(base, "sensor_readings"):
        if r["temperature"] is not None:
            tags = {} if r["sensor_id"] is None else {"sensor_id": r["sensor_id"]}
            metric = {"name": "temperature", "timestamp": r["ts"], "tags": tags, "fields": {"value": r["temperature"]}}
            want[r["arrival_seq"], as_json(json.dumps(metric))] += 1
    assert Counter((r.arrival_seq, as_json(r.metric)) for r in sensors.metric_records(spark, base).collect()) == want


def test_order_envelopes(spark, base):
    want = set()
    for e in brute.envelopes(base, "shopdb.shop.orders"):
        images = {"c": [("+I", e["a"])], "r": [("+I", e["a"])], "u": [("-U", e["b"]), ("+U", e["a"])], "d": [("-D", e["b"])]}[e["op"]]
        for kind, image in images:
            number, date, *rest = brute.order_image(image)
            fields = dict(zip(["purchaser", "quantity", "product_id", "price", "order_status"], [norm(x) for x in rest], strict=True))
            image = {"order_number": number, "order_date": date and date.strftime("%Y-%m-%d %H:%M:%S"), **fields}
            sides = {"before": None, "after": image, "op": "c"} if kind[0] == "+" else {"before": image, "after": None, "op": "d"}
            want.add((number, e["f"], e["p"], kind, as_json(json.dumps(sides))))
    got = [(r.order_number, r.source_file, r.source_pos, r.change_op, as_json(r.envelope)) for r in shop_changes.encode_order_envelopes(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_sorted_rows(spark, base):
    def rank(r):
        falling = [(r[c] is None, -(r[c] or 0)) for c in ("price", "ts")]
        return (*falling, *((r[c] is not None, r[c] if r[c] is not None else 0) for c in ("id", "name", "dt", "batch_no")))

    columns = ["batch_no", "batch_op", "id", "name", "price", "dt", "ts"]
    rows = sorted(brute.rows(base, "load_rows"), key=rank)
    got = sorted(keyed_tables.sort_rows(spark, base).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [rank(r.asDict()) for r in got] == [rank(r) for r in rows]
    assert Counter(tuple(r[c] for c in columns) for r in got) == Counter(tuple(r[c] for c in columns) for r in rows)


def test_rebalanced_rows(spark, base):
    got = behavior.rebalance_rows(spark, base)
    sizes = [len(p) for p in got.rdd.glom().collect()]
    assert len(sizes) == 64 and max(sizes) <= 2 * sum(sizes) / 64
    assert rows_of_spark(got) == rows_of_spark(read_table(spark, base, "user_behavior"))


def test_visits_with_the_processing_time(spark, base):
    start = dt.datetime.now()
    got = scalars.processing_time(spark, base)
    rows = got.collect()
    assert len({(r.processed_at, r.processed_local) for r in rows}) == 1
    assert start - dt.timedelta(seconds=1) <= rows[0].processed_at <= dt.datetime.now() and rows[0].processed_at == rows[0].processed_local
    assert rows_of_spark(got.drop("processed_at", "processed_local")) == rows_of_spark(read_table(spark, base, "app_visits"))


def test_previewed_counts(spark, base, capsys):
    got = {r.app: r.visits for r in scalars.console_preview(spark, base).collect()}
    assert got == Counter(r["app"] for r in brute.rows(base, "app_visits"))
    shown = capsys.readouterr().out
    assert "visits per app" in shown and f"|{min(got)}" in shown.replace(" ", "")


def test_function_over_windows(spark, base):
    windows = defaultdict(list)
    for r in brute.rows(base, "sensor_readings"):
        windows[r["sensor_id"], r["ts"] // 30_000 * 30_000].append(r)
    want = []
    for (sensor, start), rows in windows.items():
        known = [r["temperature"] for r in rows if r["temperature"] is not None]
        first = min(rows, key=lambda r: r["arrival_seq"])["temperature"]
        want.append((sensor, start, start + 30_000, len(rows), first, max(known) - min(known) if known else None))
    assert rows_of_spark(sensors.apply_window(spark, base)) == Counter(tuple(norm(x) for x in r) for r in want)


def test_item_activity(spark, base):
    """Counts of all views in one batch, and an idle event an hour after the last one."""
    views = defaultdict(list)
    for r in brute.rows(base, "user_behavior"):
        if r["behavior"] is not None and r["behavior"].lower() == "pv":
            views[r["item_id"]].append(r["ts"])
    end = max(map(max, views.values()))
    got = keyed.keyed_process(spark, base).selectExpr("item_id", "views", "unix_seconds(last_view) AS last", "status").collect()
    assert {tuple(r)[:3] for r in got if r.status == "active"} == {(i, len(t), max(t)) for i, t in views.items()}
    idle = {(i, len(t), max(t)) for i, t in views.items() if max(t) + 3600 < end}
    on_edge = {(i, len(t), max(t)) for i, t in views.items() if max(t) + 3600 == end}
    assert {tuple(r)[:3] for r in got if r.status == "idle"} - on_edge == idle
    assert len(got) == len(views) + sum(r.status == "idle" for r in got)
