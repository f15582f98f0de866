"""Intermediate tables in the cluster's shared folder, so that a lost executor loses nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillet.session import read_table, ship_package, work_dir


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back: it is computed once,
    and what follows starts from the files. ``compression`` replaces the session's Parquet codec."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder, with this package at hand on the executors."""
    ship_package(spark)
    return read_table(spark, base, name)


def with_column(docs: DataFrame, column: str) -> StructType:
    """The schema of ``docs`` with one more column, given as DDL."""
    return StructType([*docs.schema, *StructType.fromDDL(column)])
