"""Parsing for the supported timestamp formats, and UTC date arithmetic.

All functions are independent of the session and system time zones.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_millis,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

# Epoch values at or above this threshold are milliseconds; smaller values are seconds.
_MIN_EPOCH_MILLIS = 10**12
_END_OF_YEAR_9999_MILLIS = 253_402_300_800_000

_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_MINUTE = rf"{_ISO_DATE}[T ]\d\d:\d\d"
_ISO_SECOND = rf"{_ISO_MINUTE}:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z| UTC|[+-]\d\d:\d\d)"
_SLASH_DATE = r"^\d\d?/\d\d?/\d{4}(?: \d\d?:\d\d(?::\d\d)?)?$"
_MONTH_NAME_DATE = r"(?i)^[a-z]{3} \d\d? \d{4} \d\d?:\d\d[ap]m$"


def parse_timestamp(text: Column) -> Column:
    """Parse already stripped text as a timestamp; return null for unsupported formats.

    Supports ISO dates and times with an optional time zone, epoch seconds and milliseconds,
    ``yyyyMMdd``, ``M/d/yyyy`` with an optional time, and values like ``Mar 4 2025 5:30PM``.
    The time zone defaults to UTC. Formats are checked first because Spark's cast is too lenient:
    it parses ``2025`` as a year and assigns today's date to ``10:30:00``.
    """
    month_name_timestamp = try_to_timestamp(
        concat(text, lit("Z")), lit("MMM d yyyy h:mmaX")
    )
    return coalesce(
        _as_zoned_iso(text).try_cast("timestamp"),
        when(text.rlike(r"^\d{10,}$"), _from_epoch(text.try_cast("long"))),
        when(text.rlike(_MONTH_NAME_DATE), month_name_timestamp),
    )


def within_years(timestamp: Column, min_year: int, max_year: int) -> Column:
    """Check whether the UTC year is between ``min_year`` and ``max_year``, inclusive."""
    epoch = date(1970, 1, 1)
    epoch_days = (date(min_year, 1, 1) - epoch).days, (
        date(max_year, 12, 31) - epoch
    ).days + 1
    start, end = (timestamp_seconds(lit(day * SECONDS_PER_DAY)) for day in epoch_days)
    return (timestamp >= start) & (timestamp < end)


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def epoch_hour_to_timestamp(hours_since_epoch: Column) -> Column:
    """Return the start timestamp of an ``epoch_hour``."""
    return timestamp_seconds(hours_since_epoch.cast("long") * SECONDS_PER_HOUR)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(HOURS_PER_DAY)).cast("int")


def _as_zoned_iso(text: Column) -> Column:
    """Normalize numeric dates to ISO with seconds and a time zone, most common format first."""
    midnight = "T00:00:00Z"
    return (
        when(text.rlike(f"^{_ISO_SECOND}$"), concat(text, lit("Z")))
        .when(text.rlike(f"^{_ISO_SECOND}{_ZONE}$"), text)
        .when(text.rlike(_SLASH_DATE), _slash_date_as_iso(text))
        .when(
            text.rlike(f"^{_ISO_MINUTE}{_ZONE}$"),
            regexp_replace(text, "^.{16}", "$0:00"),
        )
        .when(text.rlike(f"^{_ISO_MINUTE}$"), concat(text, lit(":00Z")))
        .when(
            text.rlike(rf"^(?:{_ISO_DATE}|\d{{8}})$"),
            regexp_replace(text, r"^(\d{4})-?(\d\d)-?(\d\d)", f"$1-$2-$3{midnight}"),
        )
    )


def _slash_date_as_iso(text: Column) -> Column:
    """Convert a slash-separated date to ISO, month first unless the first number exceeds 12."""
    month_first = regexp_replace(text, r"^(0?\d|1[0-2])/(\d+)/(\d+)", "$3-$1-$2")
    iso_text = regexp_replace(month_first, r"^(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    suffix = (
        when(text.like("%:%:%"), "Z")
        .when(text.contains(":"), ":00Z")
        .otherwise(" 00:00:00Z")
    )
    return concat(iso_text, suffix)


def _from_epoch(epoch: Column) -> Column:
    return when(epoch < _MIN_EPOCH_MILLIS, timestamp_seconds(epoch)).when(
        epoch < _END_OF_YEAR_9999_MILLIS, timestamp_millis(epoch)
    )
