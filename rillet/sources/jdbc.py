"""JDBC tables: parallel reads split over a numeric column, and key upserts into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, split_column: str, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """The whole table, read in ``partitions`` slices over ``split_column``.

    Spark's slices cover values below the lower bound and above the upper bound in the first
    and last slice, and null values in the first, so every row comes back once whatever the
    bounds. The bounds come from one aggregate query in the database.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b", properties=props)
        .first()
    )
    lo, hi = bounds
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions, properties=props)


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: list[str], properties: dict | None = None, deletes: DataFrame | None = None) -> None:
    """Keep a database table equal to ``df`` by key: rows go to a staging table, then one
    transaction deletes the staged keys (and the ``deletes`` keys) and inserts the staged rows.
    Running it twice with the same rows leaves the same table."""
    props = dict(properties or {})
    staging = f"{table}_staging"
    last = df.dropDuplicates(keys)
    last.write.jdbc(url, staging, mode="overwrite", properties=props)
    if deletes is not None:
        deletes.select(*keys).write.jdbc(url, f"{table}_deletes", mode="overwrite", properties=props)
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        stmt.executeUpdate(f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on})")
        if deletes is not None:
            stmt.executeUpdate(f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {table}_deletes s WHERE {on})")
        stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        conn.commit()
    finally:
        conn.close()
