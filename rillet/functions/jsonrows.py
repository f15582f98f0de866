"""JSON helpers.

Text is parsed once into Spark's VARIANT type; fields are then read by path with a type
check, so that a number where text is declared (or the reverse) reads as null instead of
being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Text layout of date-times inside the change messages.
MESSAGE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text) -> Column:
    """Text (or UTF-8 bytes) as a VARIANT; null where it is not one valid JSON value. The parser
    ignores what follows a value, so the text is parsed as a member of another one."""
    wrapped = F.try_parse_json(F.concat(F.lit('[{"value":'), _col(text).cast("string"), F.lit("}]")))
    alone = F.variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(alone, F.variant_get(wrapped, "$[0].value", "variant"))


def is_object(v) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(v)).startswith("OBJECT"), F.lit(False))


def member(v, name: str) -> Column:
    """The VARIANT at ``$.name``; null when missing."""
    return F.variant_get(_col(v), f"$.{name}", "variant")


def kind(v) -> Column:
    """JSON kind of a VARIANT as Spark names it: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(_col(v))


def typed(v, dtype: DataType, time_pattern: str = MESSAGE_TIME_PATTERN) -> Column:
    """Read a VARIANT as ``dtype``; values of the wrong JSON kind give null.

    Strings must be JSON strings; integers must be JSON integers that fit; decimals accept a
    JSON number or a decimal string; timestamps without zone accept text in ``time_pattern``.
    """
    v = _col(v)
    k = kind(v)
    if isinstance(dtype, StringType):
        return F.when(k == "STRING", F.variant_get(v, "$", "string"))
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        return F.when(k == "BIGINT", F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, (DoubleType, FloatType)):
        numeric = (k == "BIGINT") | k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT")
        return F.when(numeric, F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, DecimalType):
        text = F.when(k == "STRING", F.variant_get(v, "$", "string"))
        from_text = F.trim(text).try_cast(dtype)
        numeric = (k == "BIGINT") | k.startswith("DECIMAL") | (k == "DOUBLE")
        return F.when(k == "STRING", from_text).when(numeric, F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, BooleanType):
        return F.when(k == "BOOLEAN", F.variant_get(v, "$", "boolean"))
    if isinstance(dtype, TimestampNTZType):
        text = F.when(k == "STRING", F.variant_get(v, "$", "string"))
        return F.try_to_timestamp(text, F.lit(time_pattern)).cast("timestamp_ntz")
    raise TypeError(f"unsupported field type {dtype}")


def as_text(v) -> Column:
    """A VARIANT as text: strings as they are, JSON null as null, anything else as JSON text."""
    v = _col(v)
    k = kind(v)
    return F.when(k == "STRING", F.variant_get(v, "$", "string")).when(k != "VOID", F.to_json(v))


def struct_from(v, schema: StructType, time_pattern: str = MESSAGE_TIME_PATTERN) -> Column:
    """A struct of ``schema`` read field by field from a JSON object VARIANT."""
    return F.struct(*[typed(member(v, f.name), f.dataType, time_pattern).alias(f.name) for f in schema.fields])


def json_to_rows(df: DataFrame, column: str, schema: StructType, parsed_flag: str = "parsed") -> DataFrame:
    """Parse JSON text by a declared schema.

    Adds ``parsed_flag`` (true when the text is a JSON object) and one column per schema field;
    unknown keys are ignored, missing keys, JSON null and values of the wrong kind are null.
    """
    v = parse_json(column)
    obj = is_object(v)
    fields = [F.when(obj, typed(member(v, f.name), f.dataType)).alias(f.name) for f in schema.fields]
    return df.select("*", obj.alias(parsed_flag), *fields)


def rows_to_json(df: DataFrame, columns: list[str] | None = None, extra: dict[str, Column] | None = None) -> Column:
    """Each row as a JSON object; keys with null values are left out."""
    cols = [F.col(c) for c in (columns or df.columns)]
    for name, value in (extra or {}).items():
        cols.append(value.alias(name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
