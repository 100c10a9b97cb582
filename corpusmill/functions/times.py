"""ISO 8601 timestamp parsing and formatting in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    regexp_replace,
    timestamp_add,
    to_timestamp_ntz,
    unix_micros,
    when,
)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def _to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = to_timestamp_ntz(lit("1970-01-01"))
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def iso_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2026-01-31T08:00:00.000000+00:00``."""
    return date_format(_to_utc_ntz(timestamp), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def utc_date(iso_time: Column) -> Column:
    """Parse an ISO 8601 string to a UTC date, or null if invalid. The offset defaults to UTC."""
    # Spark only parses an offset when the time includes seconds.
    with_seconds = regexp_replace(iso_time, r"^(.{16})(?=[Z+-])", "$1:00")
    utc_timestamp = _to_utc_ntz(with_seconds.try_cast("timestamp"))
    return (
        when(iso_time.rlike(f"^{_DATE}{_TIME}{_OFFSET}$"), utc_timestamp)
        .when(
            iso_time.rlike(f"^{_DATE}({_TIME})?$"), iso_time.try_cast("timestamp_ntz")
        )
        .cast("date")
    )
