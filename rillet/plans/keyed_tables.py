"""Keyed-table jobs over load batches: migrate, insert, upsert, delete, merge-on-read,
batch replay and compaction.

Rows are identified by ``(id, partition_path)`` with ``partition_path = 'dt=' + dt`` (or
``dt=default``). Within a batch, duplicates of an identity are reduced to the row with the
greatest ``ts``, then ``price``, then ``name`` (nulls lowest).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.operators import tables as kt
from rillet.operators.merge_log import MergedTable
from rillet.session import read_table, use_utc, work_dir

COLUMNS = ["id", "name", "price", "dt", "ts"]
IDENTITY = ["id", kt.PARTITION_COLUMN]
ORDERING = ["ts", "price", "name"]
OUTPUT = COLUMNS + [kt.PARTITION_COLUMN]
KEY_FIELDS = ["id", "name"]


def load_rows(spark: SparkSession, base: str) -> DataFrame:
    """The load batches with each row's partition path."""
    use_utc(spark)
    return read_table(spark, base, "load_rows").withColumn(kt.PARTITION_COLUMN, kt.partition_path("dt"))


def batch(spark: SparkSession, base: str, n: int) -> DataFrame:
    """The rows of one load batch that have an id."""
    return load_rows(spark, base).where((F.col("batch_no") == n) & F.col("id").isNotNull())


def partition_paths(spark: SparkSession, base: str) -> DataFrame:
    """Partition path of every load row."""
    return load_rows(spark, base).select("batch_no", "id", "dt", "ts", kt.PARTITION_COLUMN)


def record_keys(spark: SparkSession, base: str) -> DataFrame:
    """Record keys from the id and name fields; rows with no usable key field are written to
    a rejects folder with an error message instead."""
    rows = load_rows(spark, base)
    ok = kt.has_usable_key(KEY_FIELDS)
    rows.where(~ok).withColumn("error", F.lit("all key fields are null or empty")).write.mode("overwrite").parquet(
        work_dir(spark, "record_key_rejects")
    )
    return rows.where(ok).select("batch_no", "id", "name", "ts", kt.record_key(KEY_FIELDS).alias("record_key"))


def precombine_batch(spark: SparkSession, base: str) -> DataFrame:
    """Each batch reduced to one row per identity, with the size of each group."""
    rows = load_rows(spark, base).where(F.col("id").isNotNull())
    reduced = kt.reduce_by_identity(rows, ["batch_no", *IDENTITY], ORDERING, count_col="rows_in_group")
    return reduced.select("batch_no", "id", kt.PARTITION_COLUMN, "batch_op", "name", "price", "dt", "ts", "rows_in_group")


def migrate(spark: SparkSession, base: str, path: str, name: str | None = None) -> DataFrame:
    """Load batch 0 into a new keyed table with record keys and partition paths, reject rows
    without id, and register the table with its partitions in the catalog."""
    source = load_rows(spark, base).where(F.col("batch_no") == 0)
    source.where(F.col("id").isNull()).write.mode("overwrite").parquet(path + "_rejects")
    keyed = source.where(F.col("id").isNotNull()).withColumn("record_key", kt.record_key(["id"]))
    kt.create(keyed.select(*COLUMNS, "record_key", kt.PARTITION_COLUMN), path)
    if name:
        kt.register(spark, name, path)
    return kt.read_keyed(spark, path)


def migrate_table(spark: SparkSession, base: str) -> DataFrame:
    """Batch 0 migrated into a new keyed table registered in the catalog, read back through the catalog."""
    path = work_dir(spark, "migrated")
    name = "migrated_" + os.path.basename(path).replace("-", "_")
    migrate(spark, base, path, name)
    return spark.table(name).select(*COLUMNS, "record_key", kt.PARTITION_COLUMN)


def insert_rows(spark: SparkSession, base: str) -> DataFrame:
    """The migrated table with all batch 1 rows appended as they are."""
    path = work_dir(spark, "insert")
    migrate(spark, base, path)
    incoming = batch(spark, base, 1).withColumn("record_key", kt.record_key(["id"]))
    kt.insert(incoming.select(*COLUMNS, "record_key", kt.PARTITION_COLUMN), path)
    return kt.read_keyed(spark, path).select(*OUTPUT)


def _new_table(spark: SparkSession, base: str, name: str, reduced: bool) -> str:
    path = work_dir(spark, name)
    first = batch(spark, base, 0)
    if reduced:
        first = kt.reduce_by_identity(first, IDENTITY, ORDERING)
    kt.create(first.select(*OUTPUT), path)
    return path


def upsert_rows(spark: SparkSession, base: str) -> DataFrame:
    """Batch 1 upserted into the batch 0 table: the reduced incoming row replaces all stored
    rows of its identity, or is added."""
    path = _new_table(spark, base, "upsert", reduced=False)
    incoming = kt.reduce_by_identity(batch(spark, base, 1), IDENTITY, ORDERING)
    kt.upsert(spark, path, incoming, IDENTITY, COLUMNS)
    return kt.read_keyed(spark, path).select(*OUTPUT)


def upsert_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Batch 1 upserted by ``ts``: the incoming row wins unless the stored ``ts`` is greater."""
    path = _new_table(spark, base, "upsert_ordered", reduced=True)
    incoming = kt.reduce_by_identity(batch(spark, base, 1), IDENTITY, ORDERING)
    kt.upsert(spark, path, incoming, IDENTITY, COLUMNS, ordering="ts")
    return kt.read_keyed(spark, path).select(*OUTPUT)


def delete_rows(spark: SparkSession, base: str, delete_batch: int = 7) -> DataFrame:
    """The batch 0 table after deleting the identities of the delete batch."""
    path = _new_table(spark, base, "delete", reduced=False)
    keys = batch(spark, base, delete_batch).where(F.col("batch_op") == "delete").select(*IDENTITY)
    kt.delete(spark, path, keys, IDENTITY, COLUMNS)
    return kt.read_keyed(spark, path).select(*OUTPUT)


def read_merged(spark: SparkSession, base: str) -> DataFrame:
    """Merge-on-read: batch 0 is the base, later batches are appended as delta files without
    rewriting the base, and each read resolves the latest batch per identity (absent when
    that batch deletes it)."""
    root = work_dir(spark, "merge_on_read")
    rows = load_rows(spark, base).where(F.col("id").isNotNull())
    rows.where(F.col("batch_no") == 0).write.partitionBy("batch_no").parquet(f"{root}/log")
    rows.where(F.col("batch_no") > 0).write.mode("append").partitionBy("batch_no").parquet(f"{root}/log")
    return merged_view(spark.read.parquet(f"{root}/log"))


def merged_view(log: DataFrame) -> DataFrame:
    """The merge-on-read view of a log of batches: the latest batch wins per identity."""
    rank = F.struct("batch_no", *ORDERING)
    last = log.groupBy(*IDENTITY).agg(F.max_by(F.struct(*COLUMNS, "batch_op"), rank).alias("_w"))
    return last.where(F.col("_w.batch_op") != "delete").select(*[F.col(f"_w.{c}").alias(c) for c in COLUMNS], kt.PARTITION_COLUMN)


def change_table(root: str) -> MergedTable:
    """Load batches as changes over a base; the latest batch wins per identity."""

    def latest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*IDENTITY).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in IDENTITY]), F.struct("batch_no", *ORDERING)).alias("_w"))
        return last.select(*IDENTITY, "_w.*").where(F.col("batch_op") != "delete")

    schema = f"batch_no int, batch_op string, id bigint, name string, price double, dt string, ts bigint, {kt.PARTITION_COLUMN} string"
    return MergedTable(root, schema, latest)


def fold_changes_into_base(spark: SparkSession, base: str, fold_after: int = 5) -> DataFrame:
    """Batch 0 as the base and later batches appended as changes, which are folded into a new base
    every time ``fold_after`` of them have come; the last ones stay changes. Reads give the
    same rows before, during and after a fold; ``from_base`` tells where a row comes from."""
    table = change_table(work_dir(spark, "folded"))
    rows = load_rows(spark, base).where(F.col("id").isNotNull()).select(*StructType.fromDDL(table.schema).names)
    for (n,) in sorted(rows.select("batch_no").distinct().collect()):
        table.append(rows.where(F.col("batch_no") == n), n)
        if n % fold_after == 0:
            table.fold(spark)
    return table.read(spark).select(*OUTPUT, "from_base")


def load_batches_unique_ids(spark: SparkSession, base: str) -> DataFrame:
    """All load batches replayed into a table where an id exists once, whatever its partition.

    A batch is reduced to its greatest row per id; that row replaces the stored one, or removes it if it
    is a delete. Rows without an id are written beside the table."""
    path = work_dir(spark, "unique_ids")
    rows = load_rows(spark, base)
    rows.where("id IS NULL").write.parquet(f"{path}/rejects")
    for (n,) in sorted(rows.select("batch_no").distinct().collect()):
        apply_unique(spark, f"{path}/table", rows.where((F.col("batch_no") == n) & F.col("id").isNotNull()))
    return kt.read_keyed(spark, f"{path}/table").select(*OUTPUT)


def apply_unique(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Apply one load batch to a table of unique ids."""
    reduced = kt.reduce_by_identity(rows, ["id"], [*ORDERING, "dt"])
    kt.replace_by_key(spark, path, reduced.withColumn("deleted", F.col("batch_op") == "delete"), "id", COLUMNS, "deleted")


def apply_batches(spark: SparkSession, base: str, path: str, name: str | None = None) -> None:
    """Replay all load batches in order into the table at ``path``, one commit per batch.

    A batch is recorded in ``<path>/_batches`` once applied, so replaying it is a no-op; one that
    was stopped halfway is applied again with the same result. Deletes need a table.
    ``insert`` appends rows; ``delete`` removes identities; any other operation upserts the
    reduced batch unless a stored row of the identity has a greater ``ts``.
    """
    rows = load_rows(spark, base)
    ops = rows.groupBy("batch_no").agg(F.first("batch_op").alias("op")).orderBy("batch_no").collect()
    for r in ops:
        n, op = r["batch_no"], r["op"]
        marker = f"{path}/_batches/batch_no={n}.done"
        if kt._exists(spark, marker):
            continue
        b = rows.where((F.col("batch_no") == n) & F.col("id").isNotNull())
        if op == "delete":
            kt.delete(spark, path, b.select(*IDENTITY), IDENTITY, COLUMNS)
        elif op == "insert":
            kt.insert_once(spark, b.select(*OUTPUT), path, f"batch-{n}")
        elif not kt._exists(spark, path):
            kt.insert_once(spark, kt.reduce_by_identity(b, IDENTITY, ORDERING).select(*OUTPUT), path, f"batch-{n}")
        else:
            kt.upsert(spark, path, kt.reduce_by_identity(b, IDENTITY, ORDERING), IDENTITY, COLUMNS, ordering="ts")
        if name:
            kt.register(spark, name, path)
        kt.touch(spark, marker)


def apply_load_batches(spark: SparkSession, base: str) -> DataFrame:
    """All load batches replayed into a new keyed table; returns the final table."""
    path = work_dir(spark, "replay")
    name = "replay_" + os.path.basename(path).replace("-", "_")
    apply_batches(spark, base, path, name)
    return kt.read_keyed(spark, path).select(*OUTPUT)


def compact_table(spark: SparkSession, path: str) -> DataFrame:
    """Compact the keyed table at ``path`` and return its rows."""
    kt.compact(spark, path, COLUMNS)
    return kt.read_keyed(spark, path).select(*OUTPUT)


# Columns of the schemaless client events loaded into a fixed table layout.
EVENT_COLUMNS = ["event", "platform", "module_id", "ts", "prop1", "prop2", "prop3", "prop4", "prop5", "dt"]


def dynamic_columns_load(spark: SparkSession, base: str) -> DataFrame:
    """Schemaless event maps inserted into a keyed table with a fixed column list: missing
    keys become null, extra keys are dropped, each row gets a fresh random record key.
    Payloads that are not JSON objects are written to a rejects folder."""
    from rillet.functions.maps import json_object_map, map_get

    use_utc(spark)
    events = read_table(spark, base, "map_events").withColumn("_m", json_object_map("payload"))
    root = work_dir(spark, "dynamic_columns")
    events.where(F.col("_m").isNull()).select("received_at", "payload").write.parquet(f"{root}/rejects")
    rows = events.where(F.col("_m").isNotNull()).select(*[map_get("_m", c).alias(c) for c in EVENT_COLUMNS])
    keyed = rows.withColumn("record_key", kt.record_key([])).withColumn(kt.PARTITION_COLUMN, kt.partition_path("dt"))
    kt.insert(keyed.select("record_key", *EVENT_COLUMNS, kt.PARTITION_COLUMN), f"{root}/table")
    return kt.read_keyed(spark, f"{root}/table").select("record_key", *EVENT_COLUMNS, kt.PARTITION_COLUMN)


def load_events_nested_partitions(spark: SparkSession, base: str, layouts: tuple[tuple[str, ...], ...] = (("dt", "platform"), ())) -> DataFrame:
    """Client events loaded into one table for each layout, with a folder level for each of its
    fields; both are registered in the catalog and read back through it. Payloads that are not
    JSON objects are written to a rejects folder."""
    from rillet.functions.maps import json_object_map, map_get

    use_utc(spark)
    root = work_dir(spark, "nested")
    events = read_table(spark, base, "map_events").withColumn("_m", json_object_map("payload"))
    events.where("_m IS NULL").select("received_at", "payload").write.parquet(f"{root}/rejects")
    rows = events.where("_m IS NOT NULL").select("received_at", *[map_get("_m", c).alias(c) for c in ("event", "platform", "dt")])
    found = []
    for fields in layouts:
        name = "_".join(["events", *fields, os.path.basename(root).split("-")[-1]])
        table = kt.load_partitioned(rows, f"{root}/{name}", list(fields), name)
        loaded = [F.col(f"loaded.{c}" if c in fields else c).alias(c) for c in ("event", "platform", "dt")]
        found.append(table.select(F.lit(",".join(fields)).alias("partition_fields"), "received_at", *loaded, kt.PARTITION_COLUMN))
    return reduce(DataFrame.unionByName, found)


def table_to_cells(spark: SparkSession, base: str, family: str = "cf") -> DataFrame:
    """Inserted and upserted rows exported as wide-column cells (row key, family, qualifier,
    value, version), keeping the newest version of each cell."""
    rows = load_rows(spark, base).where(F.col("id").isNotNull() & F.col("batch_op").isin("insert", "upsert"))
    cells = rows.select(
        F.col("id").cast("string").alias("row_key"), F.col("ts").alias("version"),
        F.explode(F.array(
            F.struct(F.lit("name").alias("q"), F.col("name").alias("v")),
            F.struct(F.lit("price").alias("q"), F.when(F.col("price").isNotNull(), F.format_string("%.2f", F.col("price"))).alias("v")),
            F.struct(F.lit("dt").alias("q"), F.col("dt").alias("v")),
        )).alias("c"),
    ).where(F.col("c.v").isNotNull())
    newest = cells.groupBy("row_key", F.col("c.q").alias("qualifier")).agg(
        F.max_by(F.struct(F.col("c.v").alias("value"), "version"), F.struct("version", F.col("c.v"))).alias("_w")
    )
    return newest.select("row_key", F.lit(family).alias("family"), "qualifier", "_w.value", "_w.version")


# Sort order of the load rows report: (column, direction).
SORT_SPEC = [("price", "desc"), ("ts", "desc"), ("id", "asc"), ("name", "asc"), ("dt", "asc"), ("batch_no", "asc")]


def sort_rows(spark: SparkSession, base: str) -> DataFrame:
    """All load rows sorted by several columns, numbered from 1."""
    from rillet.operators.ranking import sort_rows as sort_op

    use_utc(spark)
    rows = read_table(spark, base, "load_rows")
    out = sort_op(rows, SORT_SPEC, "position")
    return out.select("position", "batch_no", "batch_op", "id", "name", "price", "dt", "ts")


# Yardstick SQL (DuckDB) for partition_paths.
PARTITION_PATHS_SQL = """
SELECT batch_no, id, dt, ts, 'dt=' || CASE WHEN dt IS NULL OR dt = '' THEN 'default' ELSE dt END AS partition_path
FROM load_rows
"""

# Yardstick SQL (DuckDB) for precombine_batch.
PRECOMBINE_BATCH_SQL = """
WITH r AS (
  SELECT *, 'dt=' || CASE WHEN dt IS NULL OR dt = '' THEN 'default' ELSE dt END AS partition_path FROM load_rows
  WHERE id IS NOT NULL),
k AS (
  SELECT *, row_number() OVER (PARTITION BY batch_no, id, partition_path
                               ORDER BY ts DESC NULLS LAST, price DESC NULLS LAST, name DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY batch_no, id, partition_path) AS rows_in_group
  FROM r)
SELECT batch_no, id, partition_path, batch_op, name, price, dt, ts, rows_in_group FROM k WHERE rn = 1
"""

# Yardstick SQL (DuckDB) for read_merged.
READ_MERGED_SQL = """
WITH r AS (
  SELECT *, 'dt=' || CASE WHEN dt IS NULL OR dt = '' THEN 'default' ELSE dt END AS partition_path FROM load_rows
  WHERE id IS NOT NULL),
k AS (
  SELECT *, row_number() OVER (PARTITION BY id, partition_path
            ORDER BY batch_no DESC, ts DESC NULLS LAST, price DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM r)
SELECT id, name, price, dt, ts, partition_path FROM k WHERE rn = 1 AND batch_op <> 'delete'
"""
