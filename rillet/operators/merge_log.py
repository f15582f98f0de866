"""Tables kept as a base and the changes since, merged when read and folded from time to time.

Each batch of changes is a folder of its own, so adding one rewrites nothing. Folding writes a
new base that records the last batch it contains; readers take the newest base that is
complete and the batches after it. A batch or a fold that was stopped halfway is not read,
and is written anew when repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class MergedTable:
    """A table in the folder ``root`` whose rows have the columns of ``schema``.

    ``resolve`` picks the rows that hold among those of the base and later changes, whole rows
    only. Resolving rows that were resolved before together with later ones must give what
    resolving all at once gives. ``partitions`` are the columns that get folders.
    """

    root: str
    schema: str | StructType
    resolve: Callable[[DataFrame], DataFrame]
    partitions: tuple[str, ...] = ()

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add a numbered batch of changes; adding it again replaces it."""
        self._write(rows, f"{self.root}/changes/batch={batch}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows that hold now, or held before a batch, with ``from_base`` telling those that no
        batch after the base gave."""
        base, later = self._state(spark, before)
        found = [self._load(spark, [f"{self.root}/changes/batch={n}" for n in later], False)]
        if base is not None:
            found.append(self._load(spark, [f"{self.root}/base/upto={base}"], True))
        return self.resolve(found[0] if len(found) == 1 else found[1].unionByName(found[0]))

    def fold(self, spark: SparkSession, before: int | None = None) -> None:
        """Write a new base that holds all batches so far, or those before a batch."""
        _, later = self._state(spark, before)
        if later:
            self._write(self.read(spark, before).drop("from_base"), f"{self.root}/base/upto={later[-1]}")

    def _state(self, spark: SparkSession, before: int | None) -> tuple[int | None, list[int]]:
        """The last batch that the newest base contains, and the batches after it."""
        bases, batches = (
            [n for n in _complete(spark, f"{self.root}/{folder}", prefix) if before is None or n < before]
            for folder, prefix in (("base", "upto="), ("changes", "batch="))
        )
        base = max(bases, default=None)
        return base, sorted(n for n in batches if base is None or n > base)

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.partitions:
            rows = rows.hint("rebalance", *self.partitions)
        rows.write.mode("overwrite").partitionBy(*self.partitions).parquet(folder)

    def _load(self, spark: SparkSession, folders: list[str], from_base: bool) -> DataFrame:
        # Each folder is read on its own, so that its name adds no column.
        found = [spark.read.schema(self.schema).parquet(folder) for folder in folders] or [spark.createDataFrame([], self.schema)]
        return reduce(DataFrame.unionByName, found).withColumn("from_base", F.lit(from_base))


def _complete(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the subfolders whose write has finished."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return [int(n.removeprefix(prefix)) for n in names if n.startswith(prefix) and fs.exists(hadoop.Path(f"{folder}/{n}/_SUCCESS"))]
