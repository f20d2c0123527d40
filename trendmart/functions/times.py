"""ISO 8601 timestamp and duration parsing, and UTC date arithmetic."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    substr,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from trendmart.functions.text import default_if_empty

# Spark's casts also accept "2026" or "T09:00", so the full string is validated against a pattern first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
_UTC_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\dZ\z"

# A duration in days, hours, minutes and seconds, and the number of seconds per unit.
_DURATION_PATTERN = r"^P(?:(\d++)D)?T?(?:(\d++)H)?(?:(\d++)M)?(?:(\d++)S)?\z"
_UNIT_SECONDS = (86400, 3600, 60, 1)

_MICROS_PER_SECOND = 1_000_000


def try_local_date(text: Column) -> Column:
    """Return the local date of a timestamp string, without converting to UTC; null if it cannot be parsed."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))


def snapshot_date(as_of: datetime) -> Column:
    """Return the date of ``run_timestamp_utc``, falling back to the UTC date of ``as_of`` if it cannot be parsed."""
    return coalesce(
        try_local_date(col("run_timestamp_utc")),
        lit(as_of.astimezone(timezone.utc).date()),
    )


def try_parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string; null if it is invalid. The offset defaults to UTC and the time to midnight."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp")).when(
        text.rlike(_TIMESTAMP_PATTERN), _parse_timestamp(text)
    )


def _parse_timestamp(text: Column) -> Column:
    """Pad the local time to include seconds, parse it as UTC and subtract the offset.

    Spark's cast would default to the session time zone, and it rejects an offset after a time without seconds.
    """
    local_time = regexp_extract(text, r"^.{10}[T \d:.]*", 0)
    parsed_as_utc = concat(
        local_time, substr(lit(" 00:00:00"), length(local_time) - 9), lit("Z")
    ).try_cast("timestamp")
    return parsed_as_utc - default_if_empty(
        regexp_extract(text, rf"[+-]{_HOUR_MINUTE_PATTERN}", 0), "00:00"
    ).cast("interval hour to minute")


def try_period_seconds(text: Column) -> Column:
    """Convert a duration such as "PT4M7S" to seconds; null for other formats or on 32-bit overflow."""
    delimited = when(
        text.rlike(_DURATION_PATTERN),
        regexp_replace(text, _DURATION_PATTERN, "0$1,0$2,0$3,0$4"),
    )
    components = split(delimited, ",").try_cast("array<int>")
    return sum(
        components[index].cast("bigint") * unit
        for index, unit in enumerate(_UNIT_SECONDS)
    ).try_cast("int")


def _units_since_epoch(timestamp: Column | str, unit_seconds: int) -> Column:
    """Return the number of whole units since the Unix epoch, rounded down."""
    micros = unix_micros(timestamp)
    unit_micros = lit(unit_seconds * _MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(_units_since_epoch(timestamp, 86400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(_units_since_epoch(timestamp, 3600) * 3600)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to whole seconds, e.g. 2026-02-03T04:05:06+00:00."""
    utc_ntz = lit("1970-01-01").cast("timestamp_ntz") + _units_since_epoch(
        timestamp, 1
    ).cast("interval second")
    return concat(replace(utc_ntz.cast("string"), lit(" "), lit("T")), lit("+00:00"))


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return trunc(day, "week")


def date_range(start_date: date, end_date: date) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return sequence(lit(start_date), lit(end_date))
