"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def utc_midnight(date_col: str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return expr(f"timestamp_seconds(unix_date({date_col}) * 86400L)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def start_of_utc_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)
