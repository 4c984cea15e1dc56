"""String helpers for whitespace, null tokens and placeholder values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    substring,
    when,
)

from feedsieve.functions.memo import memoize_per_context

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets and export tools use to represent null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Strings treated as missing values, regardless of case or surrounding whitespace.
PLACEHOLDERS = ("nan", "none", "null")

_BLANK_OR_PLACEHOLDER = rf"(?iU)^\s*+(?:{'|'.join(PLACEHOLDERS)})?\s*+$"


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces.

    Nearly all values start and end with visible ASCII, so a much cheaper check is the fast path.
    """
    text = text.cast("string")
    last_byte = substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_stripped, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_text(text: Column) -> Column:
    """Strip and lowercase text for comparison."""
    return lower(strip(text))


def null_if_token(cell: Column) -> Column:
    """Replace null tokens with null. Matching is case- and whitespace-sensitive."""
    return when(~cell.isin(*_null_token_literals()), cell)


def is_missing(text: Column) -> Column:
    """Check whether the value is null, blank or a placeholder. Never returns null."""
    return coalesce(text.rlike(_BLANK_OR_PLACEHOLDER), lit(True))


def is_missing_fast(column: str) -> Column:
    """Evaluate ``is_missing`` with a short circuit for hot paths.

    All placeholders start with "n", so the first character is often enough to skip the regex.
    """
    text = col(column).cast("string")
    starts_with_other_letter = text.between("a", "n") | text.between("o", "z")
    return when(starts_with_other_letter, False).otherwise(is_missing(text))


def concat_matching_names(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the names of the true conditions in order; return null if none are true.

    Avoids ``nullif``, which would make a filter on the result evaluate every condition twice.
    """
    names = concat_ws(
        separator, *(when(condition, name) for name, condition in conditions.items())
    )
    return get(array_remove(array(names), ""), 0)


@memoize_per_context
def _null_token_literals() -> tuple[Column, ...]:
    return tuple(lit(token) for token in NULL_TOKENS)
