"""Operators against brute-force versions on small rows made here, odd rows included."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rillet.operators import changelog as cl
from rillet.operators.joins import asof_join
from rillet.operators.running import in_blocks, max_before, running_count


def test_running_count_in_blocks_equals_row_number(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["hot", "hot", "hot", "a", "b", None])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, k string")
    got = {r["seq"]: r["n"] for r in running_count(df, ["k"], ["seq"], out="n", rows_per_block=37).collect()}
    seen = {}
    for seq, k in rows:
        seen[k] = seen.get(k, 0) + 1
        assert got[seq] == seen[k]


def test_blocks_hold_equal_row_counts(spark):
    """Values that lie far apart, or are the same for many rows, don't fill one block."""
    rows = [(k if k < 2900 else 10**15 + k, k) for k in range(3000)] + [(-(10**15), k) for k in range(1000)]
    blocked = in_blocks(spark.createDataFrame(rows, "seq long, id long"), ["seq", "id"], rows_per_block=400).collect()
    sizes = Counter(r["_blk"] for r in blocked)
    assert sum(sizes.values()) == 4000 and len(sizes) == 10 and max(sizes.values()) < 800
    ordered = [r["_blk"] for r in sorted(blocked, key=lambda r: (r["seq"], r["id"]))]
    assert ordered == sorted(ordered)


def test_max_before_in_blocks(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    got = {r["seq"]: r["m"] for r in max_before(df, "seq", "ts", "m", rows_per_block=23).collect()}
    best = None
    for seq, ts in rows:
        assert got[seq] == best
        best = ts if best is None else max(best, ts)


def test_asof_join_equals_brute_force(spark):
    rnd = random.Random(11)
    changes = [(rnd.choice([1, 2, 3]), rnd.randint(0, 500), i, None if rnd.random() < 0.2 else f"v{i}") for i in range(60)]
    probes = [(j, rnd.choice([1, 2, 3, 4, None]), rnd.randint(0, 520)) for j in range(200)]
    right = spark.createDataFrame(changes, "k long, t long, o long, v string")
    left = spark.createDataFrame(probes, "pid long, k long, t long")
    out = asof_join(left, right, "k", "k", "t", "t", "o", "v", bucket=50)
    got = {r["pid"]: r["v"] for r in out.collect()}
    assert len(got) == len(probes)
    for pid, k, t in probes:
        cands = [c for c in changes if c[0] == k and c[1] <= t]
        want = max(cands, key=lambda c: (c[1], c[2]))[3] if cands else None
        assert got[pid] == want


def _envelopes(spark, msgs):
    import json

    rows = []
    for off, m in enumerate(msgs):
        v = m if isinstance(m, (str, type(None))) else json.dumps(m)
        rows.append((None, None if v is None else v.encode(), "t", 0, off))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")


def _env(op, before, after, pos):
    return {"before": before, "after": after, "op": op, "source": {"file": "mysql-bin.000002", "pos": pos, "ts_ms": pos}}


def test_materialize_ignores_arrival_order_and_repeats(spark):
    from pyspark.sql.types import LongType, StringType, StructType

    schema = StructType().add("id", LongType()).add("name", StringType())
    msgs = [
        _env("u", {"id": 1, "name": "a"}, {"id": 1, "name": "b"}, 20),
        _env("c", None, {"id": 1, "name": "a"}, 10),
        _env("c", None, {"id": 2, "name": "x"}, 11),
        _env("d", {"id": 2, "name": "x"}, None, 30),
        _env("c", None, {"id": 3, "name": None}, 12),
        _env("u", {"id": 1, "name": "a"}, {"id": 1, "name": "b"}, 20),
        "{truncated",
        None,
        {"op": "zz", "after": {"id": 9}},
        _env("c", None, {"id": 2, "name": "late"}, 5),
    ]
    changes, rejects = cl.decode_envelopes(_envelopes(spark, msgs), schema)
    cur = {r["id"]: r["name"] for r in cl.materialize(changes, ["id"], ["id", "name"]).collect()}
    assert cur == {1: "b", 3: None}
    assert rejects.count() == 2
    assert cl.distinct_changes(changes, ["id"]).count() == 7


def test_diff_and_retracting_sum(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, v string")
    new = spark.createDataFrame([(1, "a"), (2, "c"), (4, "d"), (3, None)], "id long, v string")
    d = sorted((r["id"], r["v"], r["change_op"]) for r in cl.diff_tables(old, new, ["id"], ["v"]).collect())
    assert d == [(2, "b", "-U"), (2, "c", "+U"), (4, "d", "+I")]
    log = spark.createDataFrame(
        [("x", 5, "+I"), ("x", 5, "-D"), ("y", 3, "+I"), ("y", None, "+I"), ("z", None, "+I"), ("y", 3, "-U"), ("y", 4, "+U")],
        "day string, p int, change_op string",
    )
    got = {r["day"]: r["s"] for r in cl.retracting_sum(log, ["day"], "p", "s").collect()}
    assert got == {"y": 4, "z": None}


def test_expiring_running_count_in_blocks(spark):
    from rillet.operators.running import expiring_running_count

    rnd = random.Random(5)
    t = 0
    rows = []
    for i in range(500):
        t += rnd.choice([0, 1, 2, 5, 40])
        rows.append((i, rnd.choice(["hot", "hot", "hot", "a", "b"]), t))
    df = spark.createDataFrame(rows, "seq long, k string, t long")
    got = {r["seq"]: r["n"] for r in expiring_running_count(df, "k", ["seq"], "t", 30, out="n", rows_per_block=41).collect()}
    last = {}
    for seq, k, tt in rows:
        prev = last.get(k)
        c = 1 if prev is None or tt - prev[0] >= 30 else prev[1] + 1
        last[k] = (tt, c)
        assert got[seq] == c, (seq, k)


def test_running_sum_in_blocks(spark):
    from rillet.operators.running import running_sum

    rnd = random.Random(9)
    rows = [(i, rnd.choice(["x", "x", "y", None]), rnd.choice([1, 2, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = {r["seq"]: r["s"] for r in running_sum(df, ["k"], ["seq"], "v", out="s", rows_per_block=29).collect()}
    acc = {}
    for seq, k, v in rows:
        acc[k] = acc.get(k, 0) + (v or 0)
        assert got[seq] == acc[k]


def test_generated_table_is_stable(spark):
    from rillet.sources.generate import RandomInt, RandomString, Sequence, generate_table

    fields = {"id": Sequence(1), "n": RandomInt(5, 9), "s": RandomString(6)}
    a = sorted(tuple(r) for r in generate_table(spark, fields, 200, seed=3, partitions=2).collect())
    b = sorted(tuple(r) for r in generate_table(spark, fields, 200, seed=3, partitions=7).collect())
    assert a == b
    assert [r[0] for r in a] == list(range(1, 201))
    assert all(5 <= r[1] <= 9 and len(r[2]) == 6 for r in a)


def test_filter_changes_retracts_rows_leaving_the_filter(spark):
    log = spark.createDataFrame([(1, 1, "+I"), (1, 1, "-U"), (1, 0, "+U"), (2, 0, "+I"), (2, 0, "-U"), (2, 1, "+U")], "id long, status int, change_op string")
    paid = cl.filter_changes(log, F.col("status") == 1)
    net = {r["id"]: r["n"] for r in cl.retracting_sum(paid.withColumn("one", F.lit(1)), ["id"], "one", "n").collect()}
    assert net == {2: 1}


def test_sessions_in_blocks_equal_one_pass_sessions(spark):
    from rillet.operators.windows import sessions_in_blocks

    rnd = random.Random(13)
    rows, t = [], 0
    for i in range(600):
        t += rnd.choice([1, 3, 5, 10, 10, 11, 40])
        rows.append((rnd.choice(["hot", "hot", "hot", "a", None]), t, rnd.choice([1.0, 2.5, None])))
    df = spark.createDataFrame(rows, "k string, ts long, v double")
    got = [tuple(r) for r in sessions_in_blocks(df, ["k"], "ts", 10, 37, ["v"]).collect()]
    want = []
    by_key = {}
    for k, ts, v in rows:
        by_key.setdefault(k, []).append((ts, v))
    for k, pts in by_key.items():
        pts.sort()
        cur = None
        for ts, v in pts:
            if cur is None or ts - cur["last"] > 10:
                if cur:
                    want.append(cur)
                cur = {"k": k, "start": ts, "last": ts, "n": 0, "vals": []}
            cur["last"] = ts
            cur["n"] += 1
            if v is not None:
                cur["vals"].append(v)
        want.append(cur)
    want = [(w["k"], w["start"], w["last"] + 10, w["n"], sum(w["vals"]) / len(w["vals"]) if w["vals"] else None) for w in want]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=lambda x: (x[0] or "", x[1])), sorted(want, key=lambda x: (x[0] or "", x[1]))):
        assert g[:4] == w[:4] and (g[4] is None and w[4] is None or abs(g[4] - w[4]) < 1e-9)


def test_spark_session_windows_agree_with_bucketed_sessions(spark):
    from rillet.operators.windows import session_summary, sessions_in_blocks

    rnd = random.Random(21)
    rows, t = [], 10_000
    for _ in range(300):
        t += rnd.choice([100, 2_000, 10_000, 10_001, 60_000])
        rows.append((rnd.choice(["s1", "s2"]), t, rnd.choice([1.0, None])))
    df = spark.createDataFrame(rows, "k string, ts long, v double")
    a = session_summary(df, ["k"], "ts", 10_000, [F.count(F.lit(1)).alias("readings"), F.avg("v").alias("avg_v")])
    b = sessions_in_blocks(df, ["k"], "ts", 10_000, 50_000, ["v"])
    norm = lambda r: (r["k"], r["session_start"], r["session_end"], r["readings"], None if r["avg_v"] is None else round(r["avg_v"], 9))
    assert sorted(map(norm, a.collect())) == sorted(map(norm, b.collect()))


def test_struct_from_and_as_text(spark):
    from pyspark.sql.types import DecimalType, LongType, StringType, StructType

    from rillet.functions.jsonrows import as_text, member, parse_json, struct_from

    # Made-up payloads for the test.
    df = spark.createDataFrame([('{"a": 1, "b": "x", "p": "1.50", "n": null, "o": {"k": 2}}',), ('{"a": "1", "b": 2, "p": 2.5}',)], "j string")
    schema = StructType().add("a", LongType()).add("b", StringType()).add("p", DecimalType(10, 2))
    got = [tuple(r[0]) for r in df.select(struct_from(parse_json("j"), schema)).collect()]
    assert [(g[0], g[1], None if g[2] is None else float(g[2])) for g in got] == [(1, "x", 1.5), (None, None, 2.5)]
    texts = df.select(*[as_text(member(parse_json("j"), k)).alias(k) for k in ["a", "b", "n", "o"]]).collect()
    assert tuple(texts[0]) == ("1", "x", None, '{"k":2}')
    assert tuple(texts[1]) == ("1", "2", None, None)


def test_flat_map_pandas_and_columns(spark):
    import pandas as pd

    from rillet.operators.transforms import flat_map, flat_map_pandas

    df = spark.createDataFrame([(1, "a,b"), (2, ""), (3, None), (4, "c")], "id long, s string")

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        out = [(i, p) for i, s in zip(pdf["id"], pdf["s"]) if s for p in s.split(",")]
        return pd.DataFrame(out, columns=["id", "part"]).astype({"id": "int64"})

    got = sorted(tuple(r) for r in flat_map_pandas(df, split, "id long, part string").collect())
    assert got == [(1, "a"), (1, "b"), (4, "c")]
    col = F.transform(F.split(F.col("s"), ","), lambda p: F.struct(p.alias("part")))
    got2 = sorted(tuple(r) for r in flat_map(df.where("s <> ''"), col, keep=["id"]).collect())
    assert got2 == [(1, "a"), (1, "b"), (4, "c")]
