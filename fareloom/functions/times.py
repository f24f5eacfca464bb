"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`timestampdiff`, `date_trunc` and `lit(datetime)` convert through a time zone and give incorrect results around
daylight saving time transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    expr,
    hour,
    lit,
    regexp_extract,
    replace,
    substring,
    trunc,
    upper,
    when,
    year,
)

from fareloom.functions.numbers import integer_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_ORIGIN = date.min

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00)"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_ISO_TIMESTAMP_PATTERN = rf"\A{_PADDING_PATTERN}({_DATE_PATTERN}(?:[ Tt]{_TIME_PATTERN}(?:[Zz]|{_OFFSET_PATTERN})?)?){_PADDING_PATTERN}\z"


def instant(moment: datetime | date | None) -> Column:
    """Build a UTC `timestamp_ntz` literal. Dates map to midnight, and naive datetimes are treated as UTC."""
    if isinstance(moment, datetime) and moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date, or a datetime with an optional offset, into a UTC timestamp.

    Return null for anything else, including other formats, invalid dates and timestamps outside years 1 to 9999.
    """
    iso_text = upper(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1))
    # The cast drops the UTC offset, so parse it separately as an integer (-05:30 becomes -530).
    offset = when(
        iso_text.rlike(rf"{_OFFSET_PATTERN}\z"),
        replace(substring(iso_text, -6, 6), lit(":")).cast("int"),
    ).otherwise(0)
    offset_minutes = (offset / 100).cast("int") * 60 + offset % 100
    utc_timestamp = iso_text.try_cast("timestamp_ntz") - offset_minutes * expr(
        "interval 1 minute"
    )
    return when(year(utc_timestamp).between(1, 9999), utc_timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, truncated toward zero."""
    return (end - start).cast("interval minute").cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(end.cast("date"), start.cast("date")).cast("bigint")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01. Arithmetic is much faster on integers than timestamps."""
    return integer_divide(timestamp - instant(_ORIGIN), expr("interval 1 microsecond"))


def from_micros(micros: Column) -> Column:
    """Convert microseconds since 0001-01-01 to a timestamp. Inverse of `to_micros`."""
    return instant(_ORIGIN) + micros * expr("interval 1 microsecond")


def floor_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + hours_interval(
        hour(timestamp)
    )


def ceil_hour(timestamp: Column) -> Column:
    """Round a timestamp up to the hour, leaving exact hours unchanged."""
    return floor_hour(timestamp + expr("interval '59:59.999999' minute to second"))


def floor_month(timestamp: Column) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return trunc(timestamp.cast("date"), "month")


def hours_interval(hours: int | Column) -> Column:
    """Return an interval of the given number of hours."""
    return expr("interval 1 hour") * hours
