"""Keyed-table writes on small rows made here: upsert, ordered upsert, delete, replay."""

from pathlib import Path

from rillet.operators import tables as kt

COLS = ["id", "name", "price", "dt", "ts"]
IDENT = ["id", kt.PARTITION_COLUMN]


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "id long, name string, price double, dt string, ts long")
    return df.withColumn(kt.PARTITION_COLUMN, kt.partition_path("dt"))


def _rows(spark, path):
    return sorted(tuple(r) for r in kt.read_keyed(spark, path).select(*COLS, kt.PARTITION_COLUMN).collect())


def test_upsert_delete_and_partitions(spark, scratch):
    path = f"{scratch}/t"
    kt.create(_frame(spark, [(1, "a", 1.0, "2025-01-01", 10), (1, "a2", 1.0, "2025-01-01", 11), (2, "b", 2.0, None, 10), (3, "c", 3.0, "", 10)]).select(*COLS, kt.PARTITION_COLUMN), path)
    incoming = _frame(spark, [(1, "new", 5.0, "2025-01-01", 5), (4, "d", 4.0, "2025-01-02", 1), (2, "moved", 2.0, "2025-01-03", 20)])
    kt.upsert(spark, path, incoming, IDENT, COLS)
    assert _rows(spark, path) == [
        (1, "new", 5.0, "2025-01-01", 5, "dt=2025-01-01"),
        (2, "b", 2.0, None, 10, "dt=default"),
        (2, "moved", 2.0, "2025-01-03", 20, "dt=2025-01-03"),
        (3, "c", 3.0, "", 10, "dt=default"),
        (4, "d", 4.0, "2025-01-02", 1, "dt=2025-01-02"),
    ]
    older = _frame(spark, [(1, "older", 9.0, "2025-01-01", 4), (4, "tie", 9.0, "2025-01-02", 1)])
    kt.upsert(spark, path, older, IDENT, COLS, ordering="ts")
    names = {r[1] for r in _rows(spark, path)}
    assert "older" not in names and "tie" in names
    kt.delete(spark, path, _frame(spark, [(4, None, None, "2025-01-02", 0), (99, None, None, "2025-01-09", 0)]).select(*IDENT), IDENT, COLS)
    assert [r[0] for r in _rows(spark, path)] == [1, 2, 2, 3]


def test_delete_requires_existing_table(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        kt.delete(spark, f"{scratch}/missing", _frame(spark, [(1, "a", 1.0, "x", 1)]).select(*IDENT), IDENT, COLS)


def test_record_keys_and_paths(spark):
    df = spark.createDataFrame([(105, None), (105, ""), (7, " x")], "id long, name string")
    got = [r[0] for r in df.select(kt.record_key(["id", "name"])).collect()]
    assert got == ["id:105,name:__null__", "id:105,name:__empty__", "id:7,name: x"]
    bad = spark.createDataFrame([(None, ""), (None, None)], "id long, name string")
    assert [r[0] for r in bad.select(kt.has_usable_key(["id", "name"])).collect()] == [False, False]


def test_replaying_batches_changes_nothing(spark, sf001, scratch):
    from rillet.plans import keyed_tables

    path = f"{scratch}/replay"
    keyed_tables.apply_batches(spark, sf001, path)
    first = _rows(spark, path)
    keyed_tables.apply_batches(spark, sf001, path)
    assert _rows(spark, path) == first


def test_compaction_keeps_rows(spark, scratch):
    import os

    path = f"{scratch}/small"
    df = _frame(spark, [(i, f"n{i}", float(i), f"2025-01-0{i % 3 + 1}", i) for i in range(300)])
    df.repartition(12).select(*COLS, kt.PARTITION_COLUMN).write.partitionBy(kt.PARTITION_COLUMN).parquet(path)
    before = _rows(spark, path)
    kt.compact(spark, path, COLS)
    assert _rows(spark, path) == before
    for part in os.listdir(path):
        if part.startswith(kt.PARTITION_COLUMN):
            files = [f for f in os.listdir(f"{path}/{part}") if f.endswith(".parquet")]
            assert len(files) == 1


def test_file_sizes_equal_the_files(spark, scratch):
    path = f"{scratch}/sizes"
    rows = [(k, "a", 1.0, f"2025-01-0{k % 3 + 1}", k) for k in range(60)] + [(99, "b", 2.0, None, 1)]
    kt.create(_frame(spark, rows), path)
    found = {r.file.removeprefix("file:"): r.bytes for r in kt.file_sizes(spark, path).collect()}
    assert found == {str(f): f.stat().st_size for f in Path(path).rglob("*.parquet")} and len(found) >= 4
