"""Parsing for timestamps in natural language or non-standard formats.

The input is split into a time of day, a time zone and a date. The date is normalized to
space-separated tokens and matched against a short list of formats. Any unrecognized text makes
the result null, so the parser never guesses at malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    get,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    rpad,
    split,
    struct,
    timestamp_micros,
    transform,
    trim,
    try_element_at,
    unix_date,
    when,
)

from feedsieve.functions.timestamps import SECONDS_PER_DAY, SECONDS_PER_HOUR

_MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# UTC offsets in minutes. Ambiguous abbreviations resolve to the supported countries' time zones.
ZONE_OFFSETS = {
    "z": 0,
    "utc": 0,
    "gmt": 0,
    "bst": 60,
    "cet": 60,
    "cest": 120,
    "eet": 120,
    "eest": 180,
    "ist": 330,
    "jst": 540,
    "est": -300,
    "edt": -240,
    "cst": -360,
    "cdt": -300,
    "mst": -420,
    "mdt": -360,
    "pst": -480,
    "pdt": -420,
    "akst": -540,
    "akdt": -480,
    "hst": -600,
}

# Collapse whitespace and add separators to compact ISO timestamps such as 20250304T173000.
_NORMALIZATION_RULES = (
    (r"(?U)\s+", " "),
    (r"^ ?(\d{4})(\d\d)(\d\d)(?=[t ,])", "$1-$2-$3"),
    (r"(?<=\d[t ]\d\d)(\d\d)(\d\d)(?!\d)", ":$1:$2"),
    (r"(?<=\dt\d\d)(\d\d)", ":$1"),
)

_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_FILLER = rf"\b(?:{_WEEKDAY}|the|of|at|on)\b|(?<=\d)(?:st|nd|rd|th)\b"
_TIME_OF_DAY = (
    r"(?:(?<=\d)t|(?<![\w:]))(\d\d?)(?=:\d\d| ?[ap]\.?m\b|(?<=t\d\d))"
    r"(?::(\d\d)(?::(\d\d)(?:[.,](\d+))?)?)?(?: ?([ap])\.?m\b\.?)?"
)
_ZONE_NAME = rf"(?<![a-z])({'|'.join(ZONE_OFFSETS)})\b"
_TIME_WITH_OFFSET = rf"{_TIME_OF_DAY}(?: ?(?:utc|gmt)?([+-])(\d\d?):?(\d\d)?\b)?"
_TIME_FIELDS = (
    "hour",
    "minute",
    "second",
    "fraction",
    "half",
    "sign",
    "hours_off",
    "minutes_off",
)

_NAME = "([a-z]{3,9})"
_SHORT = r"(\d\d?)"
_YEAR = r"(\d{4}|\d\d)"

# Date token patterns, each rewritten as year|month|day. The first match is used.
_DATE_FORMATS = (
    (r"(\d{4}) (\d\d?|[a-z]{3,9}) (\d\d?)", "$1|$2|$3"),
    (f"{_SHORT} {_NAME} {_YEAR}", "$3|$2|$1"),
    (f"{_NAME} {_SHORT} {_YEAR}", "$3|$1|$2"),
    (rf"(0?\d|1[0-2]) {_SHORT} {_YEAR}", "$3|$1|$2"),
    (f"{_SHORT} {_SHORT} {_YEAR}", "$3|$2|$1"),
    (r"(\d\d?|[a-z]{3,9}) (\d{4})", "$2|$1|"),
    (r"(\d{4}) (\d\d?|[a-z]{3,9})", "$1|$2|"),
    (f"{_SHORT} {_NAME}", "|$2|$1"),
    (f"{_NAME} {_SHORT}", "|$1|$2"),
)


def parse_freeform_timestamp(text: Column, ingest_date: Column) -> Column:
    """Parse text into a struct of ``instant`` (null if unparseable) and ``precision``.

    Precision is the finest unit in the input: month, day, hour, minute or second. A missing day
    defaults to the first of the month. A missing year or century is inferred to give the date
    closest to ``ingest_date``, so the result does not depend on when the job runs.
    """

    def build_result(parts: Column) -> Column:
        timestamp = _build_timestamp(parts, ingest_date).alias("instant")
        return struct(timestamp, _infer_precision(parts).alias("precision"))

    # Transforming a single-element array evaluates each step once, however often it is referenced.
    return transform(
        transform(array(_normalize_text(text)), _extract_time_parts), build_result
    )[0]


def _normalize_text(text: Column) -> Column:
    normalized = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return trim(normalized)


def _extract_time_parts(normalized: Column) -> Column:
    """Extract the timestamp components into a struct; missing components are empty strings."""
    time_parts = [
        regexp_extract(normalized, _TIME_WITH_OFFSET, group).alias(field)
        for group, field in enumerate(_TIME_FIELDS, start=1)
    ]
    zone = regexp_extract(normalized, _ZONE_NAME, 1).alias("zone")
    return struct(*time_parts, zone, _extract_date_parts(normalized).alias("date"))


def _build_timestamp(parts: Column, ingest_date: Column) -> Column:
    seconds = (
        unix_date(_build_date(parts["date"], ingest_date)).cast("long")
        * SECONDS_PER_DAY
        + _second_of_day(parts)
        - _offset_minutes(parts) * 60
    )
    micros = rpad(parts["fraction"], 6, "0").cast("long")
    return timestamp_micros(seconds * 1_000_000 + micros)


def _infer_precision(parts: Column) -> Column:
    return (
        when(parts["second"] != "", "second")
        .when(parts["minute"] != "", "minute")
        .when(parts["hour"] != "", "hour")
        .when(get(parts["date"], 2) != "", "day")
        .otherwise("month")
    )


def _extract_date_parts(normalized: Column) -> Column:
    """Return ``[year, month, day]`` as strings, or a single element if no format matches."""
    date_text = regexp_replace(
        normalized, f"{_TIME_WITH_OFFSET}|{_ZONE_NAME}|{_FILLER}", " "
    )
    separator_pattern = r"[ ,./()|-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"
    tokens = trim(regexp_replace(date_text, separator_pattern, " "))
    for pattern, replacement in _DATE_FORMATS:
        tokens = regexp_replace(tokens, f"^{pattern}$", replacement)
    return split(tokens, r"\|")


def _build_date(parts: Column, ingest_date: Column) -> Column:
    year_text, month_text, day_text = (get(parts, index) for index in range(3))
    month_numbers = {
        alias: number
        for number, name in enumerate(_MONTHS, start=1)
        for alias in (name, name[:3])
    }
    month_from_name = _map_lookup(month_numbers | {"sept": 9}, month_text)
    month = coalesce(month_text.try_cast("int"), month_from_name)
    parsed_year = year_text.try_cast("int")
    ingest_year = F.year(ingest_date)
    year = (
        when(length(year_text) == 4, parsed_year)
        .when(
            length(year_text) == 2,
            parsed_year + 100 * F.round((ingest_year - parsed_year) / 100),
        )
        .when(
            year_text == "", ingest_year + F.round((F.month(ingest_date) - month) / 12)
        )
    )
    day = when(day_text == "", 1).otherwise(day_text.try_cast("int"))
    return format_string("%04d-%02d-%02d", year.cast("int"), month, day).try_cast(
        "date"
    )


def _second_of_day(parts: Column) -> Column:
    hour, minute, second = (
        _digits_to_int(parts[field]) for field in ("hour", "minute", "second")
    )
    hour_of_day = when(parts["half"] == "", hour).when(
        hour <= 12, hour % 12 + when(parts["half"] == "p", 12).otherwise(0)
    )
    is_valid = (hour < 24) & (minute < 60) & (second < 60)
    return when(is_valid, hour_of_day * SECONDS_PER_HOUR + minute * 60 + second)


def _offset_minutes(parts: Column) -> Column:
    """Return the UTC offset in minutes.

    A numeric offset takes precedence over a zone name. ``GMT+3`` is three hours ahead of UTC.
    """
    hours = _digits_to_int(parts["hours_off"])
    minutes = _digits_to_int(parts["minutes_off"])
    abs_offset = when((hours < 24) & (minutes < 60), hours * 60 + minutes)
    return (
        when(parts["sign"] == "+", abs_offset)
        .when(parts["sign"] == "-", -abs_offset)
        .otherwise(coalesce(_map_lookup(ZONE_OFFSETS, parts["zone"]), lit(0)))
    )


def _digits_to_int(digits: Column) -> Column:
    return lpad(digits, 2, "0").cast("int")


def _map_lookup(mapping: dict[str, int], key: Column) -> Column:
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup, key)
