"""Changelog properties on random histories (made up by Hypothesis), delivered in any order
and with repeats."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from rillet.operators import changelog as cl

IMAGE = StructType().add("id", LongType()).add("status", IntegerType()).add("price", LongType())

step = st.tuples(st.integers(0, 4), st.sampled_from(["set", "delete"]), st.integers(0, 2), st.one_of(st.none(), st.integers(0, 50)))


def _history(steps):
    """Consistent envelopes: every update's before image is the key's current row."""
    state, msgs, pos = {}, [], 0
    for key, kind, status, price in steps:
        pos += 1
        cur = state.get(key)
        if kind == "delete":
            if cur is None:
                continue
            msgs.append({"op": "d", "before": cur, "after": None, "source": {"file": "log.000001", "pos": pos}})
            del state[key]
        else:
            row = {"id": key, "status": status, "price": price}
            op = "c" if cur is None else "u"
            msgs.append({"op": op, "before": cur, "after": row, "source": {"file": "log.000001", "pos": pos}})
            state[key] = row
    return msgs, state


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=st.lists(step, min_size=1, max_size=25), seed=st.integers(0, 10_000))
def test_filter_and_sum_commute_with_materialize(spark, steps, seed):
    msgs, final = _history(steps)
    rnd = random.Random(seed)
    delivered = msgs + [m for m in msgs if rnd.random() < 0.3]
    rnd.shuffle(delivered)
    rows = [(None, json.dumps(m).encode(), "t", 0, i) for i, m in enumerate(delivered)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    changes, _ = cl.decode_envelopes(records, IMAGE)
    log = cl.distinct_changes(changes, ["id"])

    current = {r["id"]: (r["status"], r["price"]) for r in cl.materialize(log, ["id"], ["id", "status", "price"]).collect()}
    assert current == {k: (v["status"], v["price"]) for k, v in final.items()}

    paid = F.col("status") == 1
    via_log = {r["status"]: r["s"] for r in cl.retracting_sum(cl.filter_changes(log, paid), ["status"], "price", "s").collect()}
    want = {}
    for v in final.values():
        if v["status"] == 1:
            want.setdefault(1, None)
            if v["price"] is not None:
                want[1] = (want[1] or 0) + v["price"]
    assert via_log == want
