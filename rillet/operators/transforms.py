"""Row-level transforms: user flat-map functions, rebalancing, case-insensitive filters."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import ship_package


def flat_map(df: DataFrame, fn: Column, keep: list[str] | None = None) -> DataFrame:
    """One row to zero, one or many rows: ``fn`` is an array-of-struct Column (built from
    Spark functions, so it stays in generated code); each element becomes a row."""
    return df.select(*(keep or []), F.inline(fn))


def flat_map_pandas(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """For logic Spark functions cannot express: ``fn`` maps a pandas batch of rows to a
    pandas frame of output rows of ``schema`` (Arrow batches, never one row at a time)."""

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def filter_ignore_case(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column equals ``value`` ignoring case."""
    return df.where(F.lower(F.col(column)) == F.lower(F.lit(value)))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin redistribution over ``n`` partitions; rows unchanged."""
    return df.repartition(n)
