"""Changelogs: change envelopes in, typed row images out, and back.

A changelog is the payload columns plus

* ``change_op``: ``+I`` insert, ``-U`` old image of an update, ``+U`` new image, ``-D`` delete;
* ``source_file``, ``source_pos``: the change's position in the source log. Both images of
  an update share it.

Order never comes from row order: every order-sensitive step compares positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from rillet.functions.jsonrows import MESSAGE_TIME_PATTERN

CHANGE_OPS = ("c", "r", "u", "d")
POSITIVE = ("+I", "+U")
NEGATIVE = ("-U", "-D")


def file_sequence(file_col) -> Column:
    """Number after the last dot of a log file name (mysql-bin.000010 -> 10)."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.substring_index(c, ".", -1).try_cast("bigint")


def position(file_col: str = "source_file", pos_col: str = "source_pos") -> Column:
    """Sortable log position: file number, then file name, then byte offset."""
    return F.struct(file_sequence(file_col).alias("f"), F.col(file_col).alias("n"), F.col(pos_col).alias("p"))


def _wire_type(dtype):
    """How an image field is read off the wire: zone-less times and decimals as text (then
    converted), everything else as declared."""
    return StringType() if isinstance(dtype, (TimestampNTZType, DecimalType)) else dtype


def _from_wire(c: Column, dtype) -> Column:
    if isinstance(dtype, TimestampNTZType):
        return F.try_to_timestamp(c, F.lit(MESSAGE_TIME_PATTERN)).cast("timestamp_ntz")
    if isinstance(dtype, DecimalType):
        return F.trim(c).try_cast(dtype)
    return c


def _whole_json(column: str, schema: StructType) -> Column:
    """JSON text read by a schema; null if anything follows the value. The reader ignores what
    follows a value, so the text is parsed as a member of another one."""
    wrapped = F.from_json(
        F.concat(F.lit('[{"value":'), F.col(column).cast("string"), F.lit("}]")),
        ArrayType(StructType().add("value", schema)), {"allowSingleQuotes": "false"},
    )
    return F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0))["value"])


def decode_any_table(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode change envelopes of tables whose columns aren't known.

    Returns ``(changes, rejects)``. Changes have table_name, row_key (the message key as text),
    op, row_json (the image after the change with all its fields; null for a delete),
    source_file, source_pos, source_ts_ms and gtid. Rejects are the other non-null values, with topic,
    partition, offset and the raw value: no key, no table, an unknown op, or no image.
    """
    source = StructType().add("table", StringType()).add("file", StringType()).add("pos", LongType()).add("ts_ms", LongType()).add("gtid", StringType())
    envelope = StructType().add("after", StringType()).add("op", StringType()).add("source", source)
    parsed = records.where(F.col("value").isNotNull()).withColumn("_e", _whole_json("value", envelope))
    image = F.when((F.col("_e.op") != "d") & F.col("_e.after").startswith("{"), F.col("_e.after"))
    valid = F.col("key").isNotNull() & (F.col("_e.source.table") != "") & F.col("_e.op").isin(*CHANGE_OPS) & (image.isNotNull() | (F.col("_e.op") == "d"))
    flagged = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    changes = flagged.where("_valid").select(
        F.col("_e.source.table").alias("table_name"), F.col("key").cast("string").alias("row_key"), F.col("_e.op").alias("op"), image.alias("row_json"),
        F.col("_e.source.file").alias("source_file"), F.col("_e.source.pos").alias("source_pos"),
        F.col("_e.source.ts_ms").alias("source_ts_ms"), F.col("_e.source.gtid").alias("gtid"),
    )
    return changes, flagged.where("NOT _valid").select("topic", "partition", "offset", F.col("value").cast("string").alias("raw_value"))


def decode_envelopes(records: DataFrame, image_schema: StructType, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Decode ``{before, after, source, op, ts_ms}`` envelopes from topic records.

    ``records`` has the broker row layout (binary ``value``, ``topic``, ``partition``,
    ``offset``). Returns ``(changes, rejects)``:

    * changes: one row per image, ``c``/``r`` -> ``+I`` from after, ``u`` -> ``-U`` from before
      and ``+U`` from after, ``d`` -> ``-D`` from before; columns are the image fields (read by
      name; an integer field holding text reads as null, a decimal field takes a decimal
      string or number), ``change_op``, ``source_file``, ``source_pos``, ``source_ts_ms``,
      ``op`` and the ``keep`` columns.
    * rejects: non-null values that are not a valid envelope (not JSON, not an object, an
      unknown op, or missing the image the op needs), with topic, partition, offset and the
      raw value. Null values (tombstones) are in neither.

    The text is parsed once, with Spark's JSON reader and a declared envelope schema.
    """
    wire = StructType([StructField(f.name, _wire_type(f.dataType), True) for f in image_schema.fields])
    envelope = (
        StructType()
        .add("before", wire)
        .add("after", wire)
        .add("op", StringType())
        .add("source", StructType().add("file", StringType()).add("pos", LongType()).add("ts_ms", LongType()))
    )
    ids = [c for c in ("topic", "partition", "offset") if c in records.columns]
    parsed = records.where(F.col("value").isNotNull()).select(
        *[F.col(c) for c in ids], *[F.col(c) for c in keep], F.col("value"), _whole_json("value", envelope).alias("_e")
    )
    op = F.col("_e.op")
    before, after = F.col("_e.before"), F.col("_e.after")
    valid = (op.isin("c", "r") & after.isNotNull()) | ((op == "u") & before.isNotNull() & after.isNotNull()) | ((op == "d") & before.isNotNull())
    flagged = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))

    rejects = flagged.where(~F.col("_valid")).select(*ids, F.col("value").cast("string").alias("raw_value"))

    images = (
        F.when(op.isin("c", "r"), F.array(F.struct(F.lit("+I").alias("k"), after.alias("img"))))
        .when(op == "u", F.array(F.struct(F.lit("-U").alias("k"), before.alias("img")), F.struct(F.lit("+U").alias("k"), after.alias("img"))))
        .otherwise(F.array(F.struct(F.lit("-D").alias("k"), before.alias("img"))))
    )
    exploded = flagged.where("_valid").select(
        *[F.col(c) for c in ids], *[F.col(c) for c in keep], op.alias("op"),
        F.col("_e.source.file").alias("source_file"), F.col("_e.source.pos").alias("source_pos"),
        F.col("_e.source.ts_ms").alias("source_ts_ms"), F.inline(images),
    )
    fields = [_from_wire(F.col(f"img.{f.name}"), f.dataType).alias(f.name) for f in image_schema.fields]
    changes = exploded.select(
        *fields, F.col("k").alias("change_op"), "source_file", "source_pos", "source_ts_ms", "op", *ids, *keep
    )
    return changes, rejects


def distinct_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (key, position, change_op): repeated deliveries of a change count once."""
    return changes.dropDuplicates([*keys, "source_file", "source_pos", "change_op"])


def materialize(changes: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The current table: per key, the image of the change with the greatest position;
    keys whose last change is a delete are absent. An update sets the row of its new image and
    leaves other keys alone, as the streams do.

    ``max_by`` aggregates partially on the map side, so a hot key costs one row per task
    before the shuffle.
    """
    img = F.struct(*[F.col(c) for c in payload], F.col("change_op"))
    rank = F.struct(position(), F.when(F.col("change_op").isin(*POSITIVE), 1).otherwise(0).alias("w"))
    last = changes.where(F.col("change_op") != "-U").groupBy(*keys).agg(F.max_by(img, rank).alias("_last"))
    return last.where(F.col("_last.change_op").isin(*POSITIVE)).select(
        *[F.col(k) for k in keys], *[F.col(f"_last.{c}").alias(c) for c in payload if c not in keys]
    )


def filter_changes(changes: DataFrame, predicate: Column) -> DataFrame:
    """A filter on a changing table. Applied to each image separately, so an update whose old
    image matched and whose new one does not leaves a ``-U`` (the row leaves the result), and
    the reverse leaves a ``+U`` (the row enters it)."""
    return changes.where(predicate)


def diff_tables(old: DataFrame, new: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Changes from ``old`` to ``new`` as changelog rows.

    Per key: present in both and different in any ``compare`` column (null equals null) gives
    ``-U`` (old) and ``+U`` (new); only in old gives ``-D``; only in new ``+I``.
    """
    cols = [*keys, *[c for c in compare if c not in keys]]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    cond = None
    for k in keys:
        e = F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}"))
        cond = e if cond is None else cond & e
    joined = o.join(n, cond, "full_outer")
    same = None
    for c in compare:
        e = F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        same = e if same is None else same & e
    old_img = F.struct(*[F.col(f"o_{c}").alias(c) for c in cols])
    new_img = F.struct(*[F.col(f"n_{c}").alias(c) for c in cols])
    rows = (
        F.when(F.col("_in_old").isNull(), F.array(F.struct(new_img.alias("r"), F.lit("+I").alias("change_op"))))
        .when(F.col("_in_new").isNull(), F.array(F.struct(old_img.alias("r"), F.lit("-D").alias("change_op"))))
        .when(~same, F.array(F.struct(old_img.alias("r"), F.lit("-U").alias("change_op")), F.struct(new_img.alias("r"), F.lit("+U").alias("change_op"))))
        .otherwise(F.array())
    )
    return joined.select(F.inline(rows)).select("r.*", "change_op")


def weight(op_col: str = "change_op") -> Column:
    """+1 for ``+I``/``+U`` rows, -1 for ``-U``/``-D`` rows."""
    return F.when(F.col(op_col).isin(*POSITIVE), F.lit(1)).otherwise(F.lit(-1))


def retracting_sum(changes: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Sum of ``value`` per key over a changelog in which every retraction matches an earlier
    addition. A key whose row weight nets to zero is gone; a key whose non-null weight nets
    to zero sums to null."""
    w = weight()
    agg = changes.groupBy(*keys).agg(
        F.sum(F.when(F.col(value).isNotNull(), w * F.col(value))).alias("_s"),
        F.sum(w).alias("_rows"),
        F.sum(F.when(F.col(value).isNotNull(), w)).alias("_nonnull"),
    )
    return agg.where(F.col("_rows") > 0).select(
        *keys, F.when(F.col("_nonnull") > 0, F.col("_s")).alias(out)
    )


def to_data_op_json(changes: DataFrame, payload: list[str]) -> Column:
    """``{"data": image, "op": change_op}`` messages (nulls written as null)."""
    return F.to_json(
        F.struct(F.struct(*[F.col(c) for c in payload]).alias("data"), F.col("change_op").alias("op")),
        {"ignoreNullFields": "false"},
    )


def from_data_op_json(text, image_schema: StructType) -> Column:
    """Read ``{"data": ..., "op": ...}`` messages back into a struct of data fields and op."""
    schema = StructType().add("data", image_schema).add("op", "string")
    return F.from_json(text if isinstance(text, Column) else F.col(text), schema)


def encode_envelope(image_cols: list[Column]) -> Column:
    """Changelog row to an envelope: positive rows as ``c`` with the image in ``after``,
    negative rows as ``d`` with it in ``before``. Null fields are written as null."""
    img = F.struct(*image_cols)
    positive = F.col("change_op").isin(*POSITIVE)
    return F.to_json(
        F.struct(
            F.when(~positive, img).alias("before"),
            F.when(positive, img).alias("after"),
            F.when(positive, F.lit("c")).otherwise(F.lit("d")).alias("op"),
        ),
        {"ignoreNullFields": "false"},
    )
