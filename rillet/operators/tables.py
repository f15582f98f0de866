"""Keyed, partitioned Parquet tables maintained by Spark jobs.

A row is identified by its key fields and its partition path. Writes rewrite only the
partitions a batch touches (dynamic partition overwrite: the new files are staged and swapped
in when the job commits, so a write may read the partitions it replaces). One writer at a
time; a commit is atomic per partition, not across partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import pin


PARTITION_COLUMN = "partition_path"
NULL_MARK = "__null__"
EMPTY_MARK = "__empty__"
DEFAULT_PARTITION = "default"

# Characters Spark escapes (as %XX) in partition folder names.
_ESCAPED = set(chr(c) for c in range(0x01, 0x20)) | set('"#%\'*/:=?\\\x7f{[]^')


def partition_path(*fields: str) -> Column:
    """``field=value`` for each field, joined by ``/``; a null or empty value reads ``default``.
    Without fields the path is empty."""
    parts = []
    for field in fields:
        c = F.col(field).cast("string")
        parts.append(F.concat(F.lit(f"{field}="), F.when(c.isNull() | (c == ""), F.lit(DEFAULT_PARTITION)).otherwise(c)))
    return F.concat_ws("/", *parts) if parts else F.lit("")


def record_key(fields: list[str]) -> Column:
    """``name:value`` pairs joined by commas, names lower-cased; null values read
    ``__null__`` and empty ones ``__empty__``. With no fields, a random UUID."""
    if not fields:
        return F.expr("uuid()")
    parts = []
    for f in fields:
        v = F.col(f).cast("string")
        parts.append(F.concat(F.lit(f"{f.lower()}:"), F.when(v.isNull(), NULL_MARK).when(v == "", EMPTY_MARK).otherwise(v)))
    return F.concat_ws(",", *parts)


def has_usable_key(fields: list[str]) -> Column:
    """False when every key field is null or empty (such a row cannot be keyed)."""
    ok = F.lit(False)
    for f in fields:
        v = F.col(f).cast("string")
        ok = ok | (v.isNotNull() & (v != ""))
    return ok


def reduce_by_identity(df: DataFrame, identity: list[str], ordering: list[str], count_col: str | None = None) -> DataFrame:
    """One row per identity: the row with the greatest ``ordering`` values compared in turn
    (nulls lowest). ``max_by`` combines partially in each task before the shuffle."""
    row = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*[F.col(c) for c in ordering])
    aggs = [F.max_by(row, rank).alias("_w")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*identity).agg(*aggs)
    return out.select("_w.*", *([count_col] if count_col else []))


def escape_partition_value(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def read_keyed(spark: SparkSession, path: str, partitions: list[str] | None = None, partition_col: str = PARTITION_COLUMN, schema=None) -> DataFrame:
    """The table, or only the listed partitions (pruned at the scan). Give ``schema`` to keep
    partition values as declared instead of inferring their type."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if partitions is not None:
        values = [p for p in partitions if p is not None]
        cond = F.col(partition_col).isin(values) if values else F.lit(False)
        if any(p is None for p in partitions):
            cond = cond | F.col(partition_col).isNull()
        df = df.where(cond)
    return df


def partition_values(df: DataFrame, partition_col: str = PARTITION_COLUMN) -> list[str]:
    """Distinct partition values of a batch. The list is bounded by the table's partition
    count, not by its rows."""
    return [r[0] for r in df.select(partition_col).distinct().collect()]


def create(df: DataFrame, path: str) -> None:
    """Write a new table, one folder per partition path; fails if the path exists."""
    df.hint("rebalance", PARTITION_COLUMN).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)


def insert(df: DataFrame, path: str) -> None:
    """Append rows as they are; duplicates are kept. Creates the table on first write."""
    df.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def commit(
    spark: SparkSession,
    path: str,
    content: DataFrame,
    touched: list[str],
    columns: list[str],
    partition_col: str = PARTITION_COLUMN,
    may_empty: bool = True,
) -> None:
    """Replace the touched partitions with ``content`` (which may read those same partitions:
    dynamic partition overwrite stages the new files and swaps them in only when every task
    has finished). With ``may_empty``, touched partitions left without rows are removed."""
    folders = {p: os.path.join(path, f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if p is None else escape_partition_value(p)}") for p in touched}
    before = {p: _files(spark, folder) for p, folder in folders.items()} if may_empty else {}
    # Rebalance by partition: adaptive execution merges small write tasks and splits a hot
    # partition over several, so each commit writes few files without a single-task partition.
    out = content.select(*columns, partition_col).hint("rebalance", partition_col)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    empty = spark.createDataFrame([], content.select(*columns).schema)
    for p, files in before.items():
        # A partition that still has its old files got no rows.
        if files and _files(spark, folders[p]) == files:
            empty.write.mode("overwrite").parquet(folders[p])
            _remove_written(spark, folders[p])


def _files(spark: SparkSession, folder: str) -> set[str]:
    """Names of the data files in a folder, none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName()[0] not in "_."} if fs.exists(p) else set()


def _remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has just overwritten, file by file; it stays if anything
    else appears in it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(p):
        fs.delete(status.getPath(), False)
    if not fs.listStatus(p):
        fs.delete(p, False)


def insert_once(spark: SparkSession, df: DataFrame, path: str, batch: str, partitions: tuple[str, ...] = (PARTITION_COLUMN,)) -> None:
    """Append rows exactly once, also when a stopped run is repeated. The batch is first written
    whole to a folder of its own; its files then move into the table one by one, under names
    that tell which have arrived."""
    staged = f"{path}/_staged/{batch}"
    if not _exists(spark, f"{staged}/_SUCCESS"):
        df.hint("rebalance", *partitions).write.mode("overwrite").partitionBy(*partitions).parquet(staged)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(folder, target) -> None:
        for entry in fs.listStatus(folder):
            name = entry.getPath().getName()
            if entry.isDirectory():
                move(entry.getPath(), hadoop.Path(target, name))
            elif not name.startswith("_"):
                fs.mkdirs(target)
                if not fs.rename(entry.getPath(), hadoop.Path(target, f"{batch}-{name}")):
                    raise OSError(f"cannot move {entry.getPath()} into {target}")

    move(hadoop.Path(staged), hadoop.Path(path))


def upsert(spark: SparkSession, path: str, incoming: DataFrame, identity: list[str], columns: list[str], ordering: str | None = None) -> None:
    """Each incoming row (one per identity) replaces all stored rows of its identity, or is
    added. With ``ordering``, a stored identity holding a greater ordering value keeps its
    rows instead (ties go to the incoming row)."""
    incoming = pin(incoming)
    touched = partition_values(incoming)
    stored = read_keyed(spark, path, touched)
    winners = incoming
    if ordering:
        top = stored.groupBy(*identity).agg(F.max(ordering).alias("_stored_max"))
        winners = incoming.join(top, identity, "left").where(
            F.col("_stored_max").isNull() | (F.col("_stored_max") <= F.col(ordering))
        ).drop("_stored_max")
    kept = stored.join(winners.select(*identity), identity, "left_anti")
    content = kept.select(*columns, PARTITION_COLUMN).unionByName(winners.select(*columns, PARTITION_COLUMN))
    # Every touched partition receives at least its incoming rows, so none is emptied.
    commit(spark, path, content, touched, columns, may_empty=False)


def delete(spark: SparkSession, path: str, keys: DataFrame, identity: list[str], columns: list[str]) -> None:
    """Remove every stored row whose identity is among ``keys``. The table must exist."""
    if not _exists(spark, path):
        raise FileNotFoundError(f"cannot delete from a table that does not exist: {path}")
    keys = pin(keys.select(*identity, *([] if PARTITION_COLUMN in identity else [PARTITION_COLUMN])).distinct())
    touched = partition_values(keys)
    stored = read_keyed(spark, path, touched)
    content = stored.join(keys.select(*identity).distinct(), identity, "left_anti")
    commit(spark, path, content, touched, columns)


def replace_by_key(spark: SparkSession, path: str, incoming: DataFrame, key: str, columns: list[str], deleted: str) -> None:
    """Upsert or delete rows whose key is unique in the whole table, whatever their partition.

    ``incoming`` has one row per key; where ``deleted`` is true the stored row goes. A row whose
    partition changes leaves its old one. Where the stored rows lie is found by a scan of
    the key column; only those partitions and the incoming ones are rewritten. Repeating a call
    changes nothing, also if it was stopped halfway."""
    incoming = pin(incoming)
    kept = incoming.where(~F.col(deleted))
    touched = set(partition_values(kept))
    content = kept.select(*columns, PARTITION_COLUMN)
    if _exists(spark, path):
        touched |= set(partition_values(read_keyed(spark, path).join(incoming.select(key), key, "left_semi")))
        stored = read_keyed(spark, path, sorted(touched)).join(incoming.select(key), key, "left_anti")
        content = stored.select(*columns, PARTITION_COLUMN).unionByName(content)
    if touched:
        commit(spark, path, content, sorted(touched), columns)


def load_partitioned(df: DataFrame, path: str, fields: list[str], name: str) -> DataFrame:
    """Write a new table with one folder level for each partition field, or none, and register
    it in the catalog with all its partitions.

    Folders take the fields' text, ``default`` for null and empty. The fields as loaded are kept in
    the column ``loaded``. Returns the table through the catalog, with partition_path."""
    spark = df.sparkSession
    rows = df.select(*[c for c in df.columns if c not in fields], F.struct(*fields).alias("loaded")) if fields else df
    for field in fields:
        value = F.col(f"loaded.{field}").cast("string")
        rows = rows.withColumn(field, F.when(value.isNull() | (value == ""), F.lit(DEFAULT_PARTITION)).otherwise(value))
    (rows.hint("rebalance", *fields) if fields else rows).write.partitionBy(*fields).parquet(path)
    layout = f"PARTITIONED BY ({', '.join(f'`{f}`' for f in fields)})" if fields else ""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{path}'")
    if fields:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    return spark.table(name).withColumn(PARTITION_COLUMN, partition_path(*fields))


def register(spark: SparkSession, name: str, path: str) -> None:
    """Create the catalog table over the folder if needed and sync its partitions, so that new
    ones appear and removed ones go."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Files of the table with their partition and size in bytes, from a listing: no file is opened."""
    files = spark.read.format("binaryFile").option("basePath", path).option("pathGlobFilter", "*.parquet").load(path)
    return files.select(PARTITION_COLUMN, F.col("path").alias("file"), F.col("length").alias("bytes"))


def compact(spark: SparkSession, path: str, columns: list[str], small_bytes: int = 25 << 20, max_bytes: int = 32 << 20) -> list[str]:
    """Rewrite the partitions holding more than one small file into files near
    ``max_bytes``. Rows are unchanged; returns the rewritten partitions.

    The rows of a rewritten partition fill files of nearly ``max_bytes``, so that only its last
    file can be smaller than ``small_bytes``.
    """
    sizes = file_sizes(spark, path)
    plan = sizes.groupBy(PARTITION_COLUMN).agg(
        F.sum("bytes").alias("bytes"), F.count(F.when(F.col("bytes") < small_bytes, 1)).alias("small")
    ).where(F.col("small") > 1)
    target = 0.9 * max_bytes
    order = Window.orderBy(PARTITION_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("files", F.ceil(F.col("bytes") / target).cast("int"))
    plan = pin(plan.withColumn("first", F.coalesce(F.sum("files").over(order), F.lit(0))))
    touched = partition_values(plan)
    if not touched:
        return []
    total = plan.agg(F.sum("files")).first()[0]
    targets = plan.select(F.col(PARTITION_COLUMN).alias("_part"), "files", "first", "bytes")
    stored = read_keyed(spark, path, touched)
    spread = stored.join(F.broadcast(targets), F.col(PARTITION_COLUMN).eqNullSafe(F.col("_part")))
    place = F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)
    number = F.col("first") + F.least(F.floor(place * F.col("bytes") / target), F.col("files") - 1)
    # Each new file is one task's. The files are staged and swapped in at commit.
    out = spread.repartitionById(int(total), number.cast("int")).select(*columns, PARTITION_COLUMN)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(path)
    return touched


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (through Hadoop's file system, no Spark job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()
