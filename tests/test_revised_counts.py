"""Window counts that fire again for late readings, against a loop over the readings."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.plans import sensors as sensor_jobs
from rillet.session import read_table
from rillet.streaming import sensors
from tests import brute
from tests.compare import rows_of_spark


def expected(rows):
    """The firings of every window, and the dropped readings."""
    counts, fired, dropped, mark = Counter(), Counter(), [], None
    out = []
    for r in sorted(rows, key=lambda r: r["arrival_seq"]):
        window = (r["sensor_id"], r["ts"] // 30_000 * 30_000)
        end = window[1] + 29_999
        if mark is not None and end + 10_000 <= mark:
            dropped.append(r["arrival_seq"])
        else:
            late = mark is not None and end <= mark
            if late and counts[window] and not fired[window]:
                fired[window] = 1
                out.append((*window, 1, None, counts[window]))
            counts[window] += 1
            if late:
                fired[window] += 1
                out.append((*window, fired[window], r["arrival_seq"], counts[window]))
        mark = max(mark if mark is not None else -(1 << 62), r["ts"] - 10_000)
    return Counter(out + [(*w, 1, None, n) for w, n in counts.items() if not fired[w]]), sorted(dropped)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_firing(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = sensors.revised_window_counts(spark, base)
    assert rows_of_spark(got) == expected(brute.rows(base, "sensor_readings"))[0]
    last = got.groupBy("sensor_id", "window_start").agg(F.max_by("readings", "firing").alias("accepted"))
    counts = sensor_jobs.late_window_counts(spark, base).where("accepted > 0").select("sensor_id", "window_start", "accepted")
    assert rows_of_spark(last) == rows_of_spark(counts)


def test_batches_and_stops_make_no_difference(spark, data_root, scratch, monkeypatch):
    """Six batches in three runs; in one, a batch stops after its firings are written."""
    base = f"{data_root}/odd"
    readings = read_table(spark, base, "sensor_readings")
    cuts = [0, *[int(q) for q in readings.approxQuantile("arrival_seq", [0.1, 0.35, 0.5, 0.51, 0.8], 0)], 1 << 60]
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        readings.where((F.col("arrival_seq") >= low) & (F.col("arrival_seq") < high)).coalesce(1).write.parquet(f"{scratch}/feed/p{i}")
        if i % 2 == 0:
            continue
        stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed/*")
        if i == 3:
            with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped"):
                done = sensors.revise_batch

                def stopped(*args):
                    done(*args)
                    raise RuntimeError("stopped")

                broken.setattr(sensors, "revise_batch", stopped)
                sensors.run_revised_counts(stream, f"{scratch}/out", f"{scratch}/checkpoint")
        sensors.run_revised_counts(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    firings, dropped = expected(brute.rows(base, "sensor_readings"))
    assert rows_of_spark(sensors.all_firings(spark, f"{scratch}/out")) == firings
    assert sorted(r.arrival_seq for r in spark.read.parquet(f"{scratch}/out/dropped").collect()) == dropped
