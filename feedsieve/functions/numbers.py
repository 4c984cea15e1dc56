"""Numeric parsing and safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, replace, try_divide, when

from feedsieve.functions.text import strip

# Possessive quantifiers prevent backtracking, keeping matching linear on multi-kilobyte values.
_DIGITS = "[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_NUMBER = rf"^(?U:\s*+)(?i:[+-]?(?:{_DECIMAL}|inf|infinity))(?U:\s*+)$"


def parse_number(text: Column) -> Column:
    """Parse a decimal or infinity as a double. Any other input returns null, never NaN.

    A plain cast would accept ``NaN``, ``2.5f`` and hexadecimal, and would reject ``1_000``.
    """
    return when(text.rlike(_NUMBER), replace(strip(text), lit("_")).try_cast("double"))


def as_double(value: Column) -> Column:
    """Cast to double, replacing NaN with null because Spark orders NaN above all other values."""
    return nanvl(value.try_cast("double"), lit(None))


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN; return null for null input."""
    return F.abs(value) < math.inf


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching the condition; return 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))
