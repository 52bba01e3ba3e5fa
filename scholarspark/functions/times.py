"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    size,
    split_part,
    timestamp_add,
    timestamp_micros,
    translate,
    trim,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

from scholarspark.functions.numbers import floor_divide

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Accepted ISO 8601 formats: a date, a date and time, or a date and time with a time zone.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, defaulting to UTC. Return null for invalid input."""
    trimmed = trim(text)
    suffix = (
        when(
            trimmed.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), ""
        )
        .when(trimmed.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), "Z")
        .when(trimmed.rlike(rf"\A{_DATE_PATTERN}\z"), "T00:00:00Z")
    )
    return concat(trimmed, suffix).try_cast("timestamp")


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return timestamp_micros(lit((moment - _EPOCH) // timedelta(microseconds=1)))


def utc_midnight(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time(), UTC))


def _to_utc_timestamp_ntz(moment: Column | str) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(moment), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_date(moment: Column | str) -> Column:
    return _to_utc_timestamp_ntz(moment).cast("date")


def iso_text(moment: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, omitting fractional seconds when they are zero."""
    return concat(
        translate(_to_utc_timestamp_ntz(moment).cast("string"), " ", "T"), lit("Z")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole seconds."""
    return floor_divide(micros_between(start, end), MICROS_PER_SECOND)


def date_from_parts(parts: Column) -> Column:
    """Build a date from an array of year, month and day strings. A missing month or day defaults to 1.

    Return null if any part is null or non-numeric, or if the date is invalid or outside the years 1 to 9999.
    """
    padded_parts = F.slice(concat(parts, lit(["1", "1"])), 1, 3)
    date_string = when(size(parts) > 0, array_join(padded_parts, "-", "?"))
    normalized = regexp_extract(date_string, r"\A0*([1-9]\d{0,3}-\d+-\d+)\z", 1)
    year, month, day = (
        split_part(normalized, lit("-"), lit(n)).try_cast("int") for n in (1, 2, 3)
    )
    return try_make_timestamp_ntz(year, month, day, lit(0), lit(0), lit(0)).cast("date")
