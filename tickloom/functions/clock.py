"""Timestamp arithmetic, formatting and parsing. All functions use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    nullif,
    pmod,
    replace,
    substr,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex fragments for ISO-8601 timestamps.
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_DATETIME_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_DATETIME_SECOND_PATTERN = _DATETIME_MINUTE_PATTERN + r":\d\d([.,]\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_micros(span: timedelta) -> int:
    """Convert `span` to microseconds."""
    return span // timedelta(microseconds=1)


def format_duration(span: timedelta) -> str:
    """Format `span` as a duration string for Spark windows, watermarks and triggers."""
    return f"{to_micros(span)} microseconds"


def shift(timestamp: Column | str, span: timedelta) -> Column:
    """Shift `timestamp` by exactly `span`. Adding an interval instead would be affected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(span))


def floor_timestamp(timestamp: Column | str, period: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `period` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def periods_since_epoch(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned `period` that contains `timestamp`."""
    return call_function(
        "div", unix_micros(floor_timestamp(timestamp, period)), lit(to_micros(period))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return micros_between(start, end) / 1e6


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", periods_since_epoch(timestamp, SECOND), epoch).cast(
        "string"
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` in the wire format `yyyy-MM-ddTHH:mm:ss.SSSSSS`, without a time zone."""
    fraction = pmod(unix_micros(timestamp), lit(to_micros(SECOND))).cast("string")
    return concat(
        replace(format_utc_timestamp(timestamp), lit(" "), lit("T")),
        lit("."),
        lpad(fraction, 6, "0"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 `text` as a timestamp, assuming UTC unless it has an offset. Return null if it is invalid.

    The format is validated first because a plain cast would parse `12:30:00` as today and `2025` as January 1.
    """
    zone_after_minute = coalesce(nullif(substr(text, lit(17)), lit("")), lit("Z"))
    normalized = (
        when(text.rlike(_DATETIME_SECOND_PATTERN + r"\z"), concat(text, lit("Z")))
        .when(text.rlike(_DATETIME_SECOND_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
        .when(
            text.rlike(_DATETIME_MINUTE_PATTERN + _UTC_OFFSET_PATTERN + r"?\z"),
            concat(text.substr(1, 16), lit(":00"), zone_after_minute),
        )
        .when(text.rlike(_DATE_PATTERN + r"\z"), concat(text, lit("T00:00:00Z")))
    )
    return replace(normalized, lit(","), lit(".")).try_cast("timestamp")
