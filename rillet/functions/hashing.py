"""Hash helpers, written as Spark higher-order expressions so they stay in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_hex(text) -> Column:
    """MD5 of the UTF-8 text in lower-case hex without leading zeros (at least one digit)."""
    return md5_rounds(text, 1)


def md5_rounds(text, rounds: int) -> Column:
    """``md5_hex`` applied ``rounds`` times, each round hashing the previous hex text.

    Zeros are taken off the previous hash and not off a call of ``md5``, which would be made
    twice: once to compare its result and once to return it."""
    if rounds < 1:
        return _col(text)
    bare = "if(startswith(acc, '0'), coalesce(nullif(ltrim('0', acc), ''), '0'), acc)"
    return F.expr(
        f"aggregate(sequence(1, {int(rounds) - 1}, 1), md5(cast({_sql(text)} as string)), (acc, i) -> md5({bare}), acc -> {bare})"
        if rounds > 1
        else f"aggregate(array(md5(cast({_sql(text)} as string))), '', (acc, hash) -> hash, acc -> {bare})"
    )


def hash_code(text, factor: int = 12) -> Column:
    """Polynomial string hash over UTF-16 code units (31 as base), times ``factor``,
    in signed 32-bit wrap-around arithmetic, returned as decimal text; null stays null.
    """
    s = _sql(text)
    units = f"regexp_extract_all(hex(encode({s}, 'UTF-16BE')), '[0-9A-F]{{4}}', 0)"
    body = (
        f"aggregate({units}, cast(0 as bigint), "
        f"(h, u) -> pmod(h * 31 + cast(conv(u, 16, 10) as bigint), 4294967296L))"
    )
    wrapped = f"pmod(({body}) * {int(factor)}, 4294967296L)"
    signed = f"(CASE WHEN {wrapped} >= 2147483648L THEN {wrapped} - 4294967296L ELSE {wrapped} END)"
    return F.expr(f"CASE WHEN {s} IS NULL THEN NULL WHEN {s} = '' THEN '0' ELSE cast({signed} as string) END")


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("hash helpers take a column name")
