"""What a stream knows about each key, kept in shared files between its micro-batches.

A micro-batch adds a folder with the keys it changed and rewrites nothing else. It reads the
state as it was before it, also when it is repeated after a stop, so it then gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rillet.operators.merge_log import MergedTable

#: Micro-batches after which the changes are folded.
FOLD_EVERY = 20


@dataclass(frozen=True)
class KeyedState:
    """One row of ``schema`` for each value of ``keys``, in the folder ``root``; the last batch wins."""

    root: str
    keys: tuple[str, ...]
    schema: StructType

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows before a micro-batch."""
        if batch_id and batch_id % FOLD_EVERY == 0:
            self._table.fold(spark, before=batch_id)
        return self._table.read(spark, before=batch_id).select(*self.schema.names)

    def now(self, spark: SparkSession) -> DataFrame:
        """The rows after all micro-batches."""
        return self._table.read(spark).select(*self.schema.names)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Keep the rows that a micro-batch adds or changes."""
        self._table.append(rows.select(*self.schema.names, F.lit(batch_id).cast("bigint").alias("batch_id")), batch_id)

    @property
    def _table(self) -> MergedTable:
        def latest(rows: DataFrame) -> DataFrame:
            others = [c for c in rows.columns if c not in self.keys]
            return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_last")).select(*self.keys, "_last.*")

        return MergedTable(self.root, StructType([*self.schema, StructField("batch_id", LongType())]), latest)
