"""Text and CSV readers, as batch or as a stream of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from rillet.operators.text import has_text

# Column order of the headerless behaviour CSV files.
BEHAVIOR_CSV_SCHEMA = (
    StructType()
    .add("user_id", LongType())
    .add("item_id", LongType())
    .add("category_id", IntegerType())
    .add("behavior", StringType())
    .add("ts", LongType())
)


def read_csv(spark: SparkSession, path: str, schema: StructType, stream: bool = False) -> DataFrame:
    """Headerless CSV in a declared column order. A line that does not fit the schema stops
    the read with an error; empty fields are null; white space inside fields is kept."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.schema(schema)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV, null as an empty field, quoting only where needed."""
    (df.write.mode("overwrite").option("header", "false").option("nullValue", None)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_lines(spark: SparkSession, path: str, skip_blank: bool = True, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of the files of a folder; lines that are empty or only white space are
    skipped unless ``skip_blank`` is off. As a stream, new files are picked up as they land."""
    if stream:
        r = spark.readStream.format("text")
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        df = r.load(path)
    else:
        df = spark.read.text(path)
    return df.where(has_text("value")) if skip_blank else df
