"""Plain-Python statements of what the jobs return, read straight from the Parquet tables.
Slow and single-threaded on purpose: they are the yardstick for the Spark jobs."""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib
import json
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq


def rows(base, t):
    return pq.read_table(f"{base}/{t}.parquet").to_pylist()


def fseq(f):
    try:
        return int(f.rsplit(".", 1)[1])
    except (ValueError, IndexError, AttributeError):
        return -1


def parse_ts(s, fmt="%Y-%m-%d %H:%M:%S"):
    if not isinstance(s, str):
        return None
    try:
        return dt.datetime.strptime(s, fmt)
    except ValueError:
        return None


def ival(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def sval(v):
    return v if isinstance(v, str) else None


def dec(v):
    if isinstance(v, str):
        try:
            return Decimal(v.strip())
        except ArithmeticError:
            return None
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return Decimal(str(v))
    return None


def pp(d):
    return "dt=" + ("default" if d is None or d == "" else d)


def envelopes(base, topic):
    out = []
    for r in rows(base, "change_feed"):
        if r["topic"] != topic or r["value"] is None:
            continue
        try:
            j = json.loads(r["value"])
        except ValueError:
            continue
        if not isinstance(j, dict):
            continue
        op, b, a = j.get("op"), j.get("before"), j.get("after")
        ok = (op in ("c", "r") and isinstance(a, dict)) or (op == "u" and isinstance(a, dict) and isinstance(b, dict)) or (op == "d" and isinstance(b, dict))
        if not ok:
            continue
        src = j.get("source") or {}
        out.append(dict(op=op, b=b, a=a, f=src.get("file"), p=src.get("pos"), ts=src.get("ts_ms"), rec=r))
    return out


def current(base, topic, key):
    best = {}
    for e in envelopes(base, topic):
        img = e["b"] if e["op"] == "d" else e["a"]
        k = ival(img.get(key))
        rank = (fseq(e["f"] or ""), e["f"] or "", e["p"] if e["p"] is not None else -1)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, e)
    return {k: v[1]["a"] for k, v in best.items() if v[1]["op"] != "d"}


def order_image(a):
    return (ival(a.get("order_number")), parse_ts(a.get("order_date")), ival(a.get("purchaser")), ival(a.get("quantity")),
            ival(a.get("product_id")), dec(a.get("price")), ival(a.get("order_status")))


def order_messages(base):
    out = []
    for r in rows(base, "change_feed"):
        if r["topic"] != "shop.order_events" or r["value"] is None:
            continue
        try:
            j = json.loads(r["value"])
        except ValueError:
            continue
        if isinstance(j, dict):
            out.append((j, r))
    return out


def paid_orders_view(base):
    return [order_image(a) for a in current(base, "shopdb.shop.orders", "order_number").values() if ival(a.get("order_status")) == 1]


def _enricher(base):
    products = current(base, "shopdb.shop.products", "id")
    customers = current(base, "shopdb.shop.customers", "id")

    def enrich(o):
        p = products.get(ival(o.get("product_id")))
        c = customers.get(ival(o.get("purchaser")))
        return (ival(o.get("order_number")), parse_ts(o.get("order_date")), ival(o.get("quantity")),
                ival(p.get("id")) if p else None, sval(p.get("name")) if p else None, dec(p.get("price")) if p else None,
                ival(c.get("id")) if c else None, sval(c.get("first_name")) if c else None)

    return enrich


def enrich_orders(base):
    enrich = _enricher(base)
    return [enrich(a) for a in current(base, "shopdb.shop.orders", "order_number").values()]


def append_order_enrich(base):
    enrich = _enricher(base)
    return [enrich(j) for j, _ in order_messages(base)]


def daily_gmv_joined(base):
    products = current(base, "shopdb.shop.products", "id")
    days = {}
    for a in current(base, "shopdb.shop.orders", "order_number").values():
        if ival(a.get("order_status")) != 1:
            continue
        d = parse_ts(a.get("order_date"))
        d = d.strftime("%Y-%m-%d") if d else None
        p = products.get(ival(a.get("product_id")))
        days.setdefault(d, None)
        if p is not None and dec(p.get("price")) is not None and ival(a.get("quantity")) is not None:
            days[d] = (days[d] or 0) + dec(p.get("price")) * ival(a.get("quantity"))
    return list(days.items())


def lookup_order_enrich(base):
    byid = {}
    for e in envelopes(base, "shopdb.shop.products"):
        img = e["b"] if e["op"] == "d" else e["a"]
        byid.setdefault(ival(img.get("id")), []).append(e)
    out = []
    for j, r in order_messages(base):
        arr = r["timestamp"].timestamp() * 1000
        cands = [e for e in byid.get(ival(j.get("product_id")), []) if e["ts"] is not None and e["ts"] <= arr]
        best = max(cands, key=lambda e: (e["ts"], fseq(e["f"] or ""), e["f"] or "", e["p"] or -1, 0 if e["op"] == "d" else 1)) if cands else None
        p = best["a"] if best and best["op"] != "d" else None
        out.append((ival(j.get("order_number")), parse_ts(j.get("order_date")), ival(j.get("quantity")),
                    ival(j.get("product_id")) if p else None, sval(p.get("name")) if p else None, dec(p.get("price")) if p else None))
    return out


def _changelog(base, topic, key, conv, exclude_snapshot=False):
    seen = {}
    for e in envelopes(base, topic):
        if exclude_snapshot and e["op"] == "r":
            continue
        if e["op"] in ("c", "r"):
            imgs = [("+I", e["a"])]
        elif e["op"] == "u":
            imgs = [("-U", e["b"]), ("+U", e["a"])]
        else:
            imgs = [("-D", e["b"])]
        for k, img in imgs:
            seen[(ival(img.get(key)), e["f"], e["p"], k)] = (conv(img), k, e)
    return seen


def startup_changes(base, latest=False):
    log = _changelog(base, "shopdb.shop.orders", "order_number", order_image, exclude_snapshot=latest)
    return [v[0] + (v[2]["f"], v[2]["p"], v[1]) for v in log.values()]


def changelog_roundtrip(base):
    log = _changelog(base, "shopdb.shop.orders", "order_number", order_image)
    return [v[0] + (v[1], v[2]["f"], v[2]["p"]) for v in log.values()]


def product_envelopes(base):
    conv = lambda a: (ival(a.get("id")), sval(a.get("name")), sval(a.get("description")), dec(a.get("price")))
    log = _changelog(base, "shopdb.shop.products", "id", conv)
    return [v[0] + (v[1], v[2]["f"], v[2]["p"], v[2]["ts"]) for v in log.values()]


def select_tables(base):
    out = []
    for r in rows(base, "change_feed"):
        if r["value"] is None:
            continue
        try:
            j = json.loads(r["value"])
        except ValueError:
            continue
        if not isinstance(j, dict) or not isinstance(j.get("source"), dict):
            continue
        db, tb = j["source"].get("db"), j["source"].get("table")
        if db == "shop" and isinstance(tb, str) and f"{db}.{tb}" in ("shop.orders", "shop.customers"):
            out.append((r["topic"], r["partition"], r["offset"], db, tb, sval(j.get("op"))))
    return out


def delimited(base):
    out = []
    for r in rows(base, "delimited_changes"):
        v = r["value"]
        if v is None:
            continue
        p = v.split("\t")
        if len(p) < 2 or p[0] == "" or p[1].upper() not in ("I", "U", "D"):
            continue
        out.append((r["msg_offset"], p[0], p[1].upper(), p[2:]))
    return out


def _window_counts(base, watermark_gate):
    ub = sorted(rows(base, "user_behavior"), key=lambda r: r["ingest_seq"])
    mark, cnt = None, Counter()
    for r in ub:
        if r["behavior"] is not None and r["behavior"].lower() == "pv":
            last = r["ts"] - r["ts"] % 300
            for k in range(12):
                s = last - 300 * k
                if not watermark_gate or mark is None or s + 3600 > mark:
                    cnt[(s, r["item_id"])] += 1
        mark = r["ts"] if mark is None else max(mark, r["ts"])
    byw = {}
    for (s, i), c in cnt.items():
        byw.setdefault(s, []).append((-c, i))
    return byw


def streaming_hot_items(base):
    out = []
    for s, lst in _window_counts(base, True).items():
        for rank, (nc, i) in enumerate(sorted(lst)[:3], 1):
            out.append((dt.datetime.fromtimestamp(s + 3600, dt.timezone.utc).replace(tzinfo=None), rank, i, -nc))
    return out


def hot_items_report(base):
    out = []
    for s, lst in _window_counts(base, False).items():
        end = dt.datetime.fromtimestamp(s + 3600, dt.timezone.utc).replace(tzinfo=None)
        lines = ["time: " + (end - dt.timedelta(milliseconds=1)).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]]
        for rank, (nc, i) in enumerate(sorted(lst)[:3], 1):
            lines.append(f"No{rank - 1}: item={i} views={-nc}")
        out.append((end, "\n".join(lines)))
    return out


def tumbling_rows(base):
    g = {}
    for r in rows(base, "sensor_readings"):
        g.setdefault((r["sensor_id"], r["ts"] - r["ts"] % 30000), []).append((r["arrival_seq"], r["ts"], r["temperature"]))
    return [(k[0], k[1], k[1] + 30000, sorted(v)) for k, v in g.items()]


def ttl_item_count(base, table="word_lines"):
    last, out = {}, []
    for r in sorted(rows(base, table), key=lambda r: r["line_id"]):
        v = r["value"]
        if v is None or not re.search(r"\S", v):
            continue
        items = v.split(",")
        while items and items[-1] == "":
            items.pop()
        for pos, it in enumerate(items, 1):
            t = r["arrival_ts"].timestamp()
            prev = last.get(it)
            c = 1 if prev is None or t - prev[0] >= 180 else prev[1] + 1
            last[it] = (t, c)
            out.append((r["line_id"], pos, it, c))
    return out


def md5_rounds(base):
    def md5r(s, n):
        for _ in range(n):
            s = hashlib.md5(s.encode()).hexdigest().lstrip("0") or "0"
        return s

    return [(r["line_id"], md5r(r["value"], 1), md5r(r["value"], 1000)) for r in rows(base, "word_lines") if r["value"] is not None]


def hash_code(base):
    def jh(s):
        if s is None:
            return None
        d = s.encode("utf-16-be")
        h = 0
        for i in range(0, len(d), 2):
            h = (h * 31 + int.from_bytes(d[i:i + 2], "big")) & 0xFFFFFFFF
        h = (h * 12) & 0xFFFFFFFF
        return str(h - (1 << 32) if h >= (1 << 31) else h)

    return [(r["user_id"], jh(r["user_id"])) for r in rows(base, "app_visits")]


def _obj(p):
    if p is None:
        return None
    try:
        j = json.loads(p)
    except ValueError:
        return None
    return j if isinstance(j, dict) else None


def _ts_text(p):
    j = _obj(p)
    return j.get("ts") if j and isinstance(j.get("ts"), str) else None


def _event_time(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})", s)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()[:6]), int(m.group(7)) * 1000)
    except ValueError:
        return None


def parse_time(base):
    return [(r["received_at"], _ts_text(r["payload"]), _event_time(_ts_text(r["payload"]))) for r in rows(base, "map_events")]


def day_interval(base):
    def days(a, b):
        if a is None or b is None:
            return None
        return int(abs((a - b.replace(tzinfo=dt.timezone.utc)).total_seconds() * 1000) // 86400000)

    return [(r["received_at"], _ts_text(r["payload"]), days(r["received_at"], _event_time(_ts_text(r["payload"])))) for r in rows(base, "map_events")]


def json_to_rows(base):
    def k(v, t):
        if t == "s":
            return v if isinstance(v, str) else None
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    out = []
    for r in rows(base, "map_events"):
        j = _obj(r["payload"])
        if j is None:
            out.append((r["received_at"], False, None, None, None, None, None, None))
        else:
            out.append((r["received_at"], True, k(j.get("event"), "s"), k(j.get("platform"), "s"), k(j.get("module_id"), "s"),
                        k(j.get("ts"), "s"), k(j.get("dt"), "s"), k(j.get("time"), "l")))
    return out


def _txt(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def map_row_edits(base):
    out = []
    for r in rows(base, "map_events"):
        j = _obj(r["payload"])
        if j is None:
            continue
        m = {k: _txt(v) for k, v in j.items()}
        ev = m.get("event")
        m.pop("time", None)
        m["source"] = "app"
        if j.get("platform") is not None:
            m["platform"] = _txt(j["platform"]).upper()
        out.append((r["received_at"], ev, len(m), m))
    return out


def build_date(base):
    def bd(y, m, d):
        mm = m - 1
        return dt.date(y + mm // 12, mm % 12 + 1, 1) + dt.timedelta(days=d - 1)

    return [(r["ingest_seq"], r["ingest_seq"] % 14, r["ts"] % 33, bd(2025, r["ingest_seq"] % 14, r["ts"] % 33)) for r in rows(base, "user_behavior")]


def add_time(base):
    def addm(t, n):
        if t is None:
            return None
        m = t.month - 1 + n
        y, m = t.year + m // 12, m % 12 + 1
        return t.replace(year=y, month=m, day=min(t.day, calendar.monthrange(y, m)[1]))

    return [(r["ts"], addm(r["ts"], 1), r["ts"] + dt.timedelta(minutes=90) if r["ts"] else None, addm(r["ts"], 12)) for r in rows(base, "app_visits")]


def _load(base):
    return rows(base, "load_rows")


def _row(r):
    return (r["id"], r["name"], r["price"], r["dt"], r["ts"], pp(r["dt"]))


def _batch(lr, n):
    return [r for r in lr if r["batch_no"] == n and r["id"] is not None]


def _okey(r):
    return (r["ts"] is not None, r["ts"] or 0, r["price"] is not None, r["price"] or 0, r["name"] is not None, r["name"] or "")


def _reduce(rs):
    best = {}
    for r in rs:
        k = (r["id"], pp(r["dt"]))
        if k not in best or _okey(r) > _okey(best[k]):
            best[k] = r
    return best


def record_keys(base):
    def rk(r):
        parts = []
        for f in ("id", "name"):
            v = None if r[f] is None else str(r[f])
            parts.append(f"{f}:" + ("__null__" if v is None else "__empty__" if v == "" else v))
        return ",".join(parts)

    usable = lambda r: any(r[f] is not None and str(r[f]) != "" for f in ("id", "name"))
    return [(r["batch_no"], r["id"], r["name"], r["ts"], rk(r)) for r in _load(base) if usable(r)]


def migrate_table(base):
    return [(r["id"], r["name"], r["price"], r["dt"], r["ts"], f"id:{r['id']}", pp(r["dt"])) for r in _batch(_load(base), 0)]


def insert_rows(base):
    lr = _load(base)
    return [_row(r) for r in _batch(lr, 0) + _batch(lr, 1)]


def upsert_rows(base):
    lr = _load(base)
    inc = _reduce(_batch(lr, 1))
    return [t for t in map(_row, _batch(lr, 0)) if (t[0], t[5]) not in inc] + [_row(r) for r in inc.values()]


def upsert_ordered(base):
    lr = _load(base)
    st = {k: _row(r) for k, r in _reduce(_batch(lr, 0)).items()}
    for k, r in _reduce(_batch(lr, 1)).items():
        if k in st and st[k][4] is not None and (r["ts"] is None or st[k][4] > r["ts"]):
            continue
        st[k] = _row(r)
    return list(st.values())


def delete_rows(base):
    lr = _load(base)
    dk = {(r["id"], pp(r["dt"])) for r in _batch(lr, 7) if r["batch_op"] == "delete"}
    return [_row(r) for r in _batch(lr, 0) if (r["id"], pp(r["dt"])) not in dk]


def apply_load_batches(base):
    lr = _load(base)
    table = []
    for n in sorted({r["batch_no"] for r in lr}):
        rs = _batch(lr, n)
        op = [r["batch_op"] for r in lr if r["batch_no"] == n][0]
        if op == "insert":
            table += [_row(r) for r in rs]
        elif op == "delete":
            keys = {(r["id"], pp(r["dt"])) for r in rs}
            table = [t for t in table if (t[0], t[5]) not in keys]
        else:
            for k, r in _reduce(rs).items():
                stored = [t for t in table if (t[0], t[5]) == k]
                if any(t[4] is not None and r["ts"] is not None and t[4] > r["ts"] for t in stored):
                    continue
                table = [t for t in table if (t[0], t[5]) != k] + [_row(r)]
    return table


def table_to_cells(base):
    cells = {}
    for r in _load(base):
        if r["id"] is None or r["batch_op"] not in ("insert", "upsert"):
            continue
        for q, v in (("name", r["name"]), ("price", None if r["price"] is None else "%.2f" % r["price"]), ("dt", r["dt"])):
            if v is None:
                continue
            k = (str(r["id"]), "cf", q)
            if k not in cells or (r["ts"], v) > (cells[k][1], cells[k][0]):
                cells[k] = (v, r["ts"])
    return [k + v for k, v in cells.items()]


def tree_levels(base):
    nodes = {}
    for r in rows(base, "category_tree"):
        nodes.setdefault(r["node_id"], r)
    kids = {}
    for n in nodes.values():
        if n["parent_id"] is not None:
            kids.setdefault(n["parent_id"], []).append(n)
    out = []
    for root in [n for n in nodes.values() if n["parent_id"] is None]:
        level, depth = [((), root)], 0
        while level:
            level.sort(key=lambda x: (tuple(-1 if p is None else p for p in x[0]), x[1]["node_id"]))
            out.append((root["node_id"], depth, [x[1]["node_id"] for x in level], [x[1]["node_value"] for x in level]))
            level = [(p + (c["position"],), c) for p, n in level for c in kids.get(n["node_id"], [])]
            depth += 1
    return out


def hourly_partitions(base, zone="Asia/Shanghai"):
    import zoneinfo

    z = zoneinfo.ZoneInfo(zone)
    c = Counter()
    for r in rows(base, "app_visits"):
        if r["ts"] is None:
            c[("default", "default")] += 1
        else:
            loc = r["ts"].astimezone(z)
            c[(loc.strftime("%Y-%m-%d"), loc.strftime("%H"))] += 1
    return [k + (v,) for k, v in c.items()]


def tagged_batches(base):
    st = {}
    for r in rows(base, "order_steps"):
        st.setdefault(r["msg_id"], r)
    q = {}
    for r in st.values():
        if r["order_id"] is not None:
            q.setdefault(r["order_id"] % 4, []).append(r)
    out = []
    for qq, lst in q.items():
        for i, r in enumerate(sorted(lst, key=lambda r: (r["send_seq"], r["msg_id"])), 1):
            out.append((r["send_seq"], r["msg_id"], qq, (i - 1) // 3000, r["tag"]))
    return out


def resume_after_gtid_set(base, executed):
    ranges = []
    for part in executed.split(","):
        u, *rs = part.split(":")
        for rg in rs:
            lo, _, hi = rg.partition("-")
            ranges.append((u.lower(), int(lo), int(hi or lo)))
    ev = {}
    for r in rows(base, "binlog_events"):
        ev.setdefault((r["server_id"], r["log_file"], r["log_pos"]), r)
    out = []
    for r in ev.values():
        g = r["gtid"]
        if g is None:
            continue
        u, n = g.rsplit(":", 1)[0].lower(), int(g.rsplit(":", 1)[1])
        if any(u == ru and lo <= n <= hi for ru, lo, hi in ranges):
            continue
        out.append((r["server_id"], r["log_file"], r["log_pos"], r["event_type"], r["gtid"], r["db_name"], r["table_name"]))
    return out
