"""Arithmetic on timezone-naive timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone
and give incorrect results around DST transitions. These expressions avoid that conversion.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, unix_micros, window


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used as the default load time."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date | None) -> Column:
    """Return ``day`` as a date literal. Unlike ``lit``, this also works for the earliest years."""
    return lit(day and day.isoformat()).cast("date")


def is_in_dates(column: str, dates: Collection[date | str]) -> Column:
    """Like ``isin``, but built in one call to Spark instead of several per date."""
    return expr(f"{column} IN ({_format_sql_dates(dates)})") if dates else lit(False)


def min_date_literal(dates: Collection[date | str]) -> Column:
    """Return the earliest of ``dates`` as a literal."""
    return expr(f"array_min(array({_format_sql_dates(dates)}))")


def _format_sql_dates(dates: Collection[date | str]) -> str:
    return ", ".join(f"DATE '{day}'" for day in dates)


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return time_literal(datetime(1970, 1, 1)) + unix_micros(timestamp) * lit(
        timedelta.resolution
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def period_start(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes`` since midnight.

    This is a tumbling window, so it can be used only once per projection and drops rows with a
    null timestamp.
    """
    return window(timestamp, f"{minutes} minutes")["start"]
