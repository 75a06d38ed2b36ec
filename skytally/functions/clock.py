"""UTC timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from skytally.functions import ColumnOrName

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Epoch-second bounds of the years 1 to 9999.
EARLIEST_SECOND = -62_135_596_800
LATEST_SECOND = 253_402_300_799

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_TIME_WITHOUT_SECONDS = r"(T\d\d:\d\d)(?!:)"


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-length period."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC with minute precision, such as `2025-03-15 01:07`."""
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return substring_index(utc_ntz.cast("string"), ":", 2)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds, which may be negative, to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(
        seconds.between(EARLIEST_SECOND, LATEST_SECOND), timestamp_seconds(seconds)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset, returning null for any other string.

    A plain cast would also accept a bare year, and would treat a timestamp without a zone as local time.
    """
    with_seconds = regexp_replace(text, _TIME_WITHOUT_SECONDS, "$1:00")
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
