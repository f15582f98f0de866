"""Date and time helpers built on Spark's datetime functions.

Times are rendered in the session time zone; the jobs pin it to UTC (see
``rillet.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default text layout of formatted times.
DEFAULT_PATTERN = "yyyy/MM/dd HH:mm:ss"

_UNITS = {"minute": "MINUTE", "hour": "HOUR", "day": "DAY", "month": "MONTH", "year": "YEAR"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_time(ts, pattern: str = DEFAULT_PATTERN, null_as_empty: bool = True) -> Column:
    """Format a timestamp; a null time gives the empty string unless ``null_as_empty`` is off."""
    out = F.date_format(_col(ts), pattern)
    return F.coalesce(out, F.lit("")) if null_as_empty else out


def parse_time(text, pattern: str) -> Column:
    """Parse text as a time without zone; text that does not fit the pattern gives null."""
    return F.try_to_timestamp(_col(text), F.lit(pattern)).cast("timestamp_ntz")


def parse_instant(text, pattern: str) -> Column:
    """Parse text as an instant in the session zone; null where it does not fit."""
    return F.try_to_timestamp(_col(text), F.lit(pattern))


def add_time(ts, unit: str, amount: int) -> Column:
    """Add minutes, hours, days, months or years, keeping the time of day.

    Calendar units clamp to the last day of a shorter month (Jan 31 + 1 month is Feb 28/29).
    """
    unit_sql = _UNITS[unit.lower().rstrip("s")]
    return F.timestamp_add(unit_sql, F.lit(amount), _col(ts))


def day_interval(a, b) -> Column:
    """Absolute number of whole 24-hour periods between two instants."""
    diff = F.abs(F.unix_millis(_col(a)) - F.unix_millis(_col(b)))
    return F.floor(diff / F.lit(86_400_000)).cast("bigint")


def build_date(year, month, day) -> Column:
    """Date from parts, letting months and days beyond their range roll over.

    January 1 of ``year`` plus ``month - 1`` months plus ``day - 1`` days.
    """
    start = F.make_date(_col(year), F.lit(1), F.lit(1))
    return F.date_add(F.add_months(start, _col(month) - 1), _col(day) - 1)


def format_epoch_ms(ms, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds as text; sub-second digits are dropped."""
    return F.date_format(F.timestamp_millis(_col(ms)), pattern)


def floor_to(ts_long, size) -> Column:
    """Round a long down to a multiple of ``size`` (a non-negative remainder)."""
    c = _col(ts_long)
    return c - F.pmod(c, F.lit(size))
