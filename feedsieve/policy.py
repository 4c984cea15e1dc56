"""Configuration for standardization and validation."""

from dataclasses import dataclass, field
from datetime import datetime, timezone

from feedsieve.functions import categories
from feedsieve.functions.categories import Vocabulary


def _default_year_range() -> tuple[int, int]:
    return 1900, datetime.now(timezone.utc).year + 1


@dataclass(frozen=True)
class Policy:
    """Settings that define valid values and enable optional checks."""

    countries: Vocabulary = categories.COUNTRIES
    platforms: Vocabulary = categories.PLATFORMS
    currencies: Vocabulary = categories.CURRENCIES
    order_statuses: Vocabulary = categories.ORDER_STATUSES
    customer_statuses: tuple[str, ...] = categories.CUSTOMER_STATUSES

    similarity_threshold: float = 0.80
    """Minimum similarity for fuzzy-matching a misspelling to a known value."""

    years: tuple[int, int] = field(default_factory=_default_year_range)
    """Inclusive range of valid UTC years for timestamps. Defaults to 1900 through next year."""

    max_duration_ms: float = 86_400_000

    check_claimed_date: bool = False
    """Quarantine rows whose claimed date differs from their delivery date."""

    keep_keyless_rows: bool = False
    """Quarantine every row without a record id instead of deduplicating them to one per day."""

    freeform_times: bool = False
    """Also parse timestamps outside the declared formats, such as ``Fri, 28 April 2023 12:33``."""
