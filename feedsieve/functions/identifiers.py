"""Parsing and validation for customer IDs and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_substr, substring

from feedsieve.functions.text import strip

# Canonical customer ID format and the number of possible IDs.
CUSTOMER_ID_PATTERN = "c[0-9]{5}"
CUSTOMER_ID_COUNT = 100_000

# Requires exactly one @, no whitespace, and a dot inside the domain.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"


def extract_customer_id(text: Column) -> Column:
    """Extract the first customer ID in the text, lowercased; return null if there is none."""
    return regexp_substr(lower(text), lit(CUSTOMER_ID_PATTERN))


def is_customer_id(text: Column) -> Column:
    """Check whether the entire string is a customer ID, ignoring case and surrounding whitespace."""
    return strip(text).rlike(f"(?i)^{CUSTOMER_ID_PATTERN}$")


def customer_id_to_number(canonical_id: Column) -> Column:
    """Return the numeric part of a canonical ID as an integer below ``CUSTOMER_ID_COUNT``."""
    return substring(canonical_id, 2, 5).cast("int")


def is_valid_email(text: Column) -> Column:
    """Check whether the stripped text is a well-formed email address; return false for null."""
    return coalesce(strip(text).rlike(EMAIL_PATTERN), lit(False))
