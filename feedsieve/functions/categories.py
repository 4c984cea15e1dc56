"""Controlled vocabularies for categorical columns, with their known aliases."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, replace, try_element_at

from feedsieve.functions.text import normalize_text


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Canonical values and their aliases.

    Matching ignores case and surrounding whitespace. Set ``ignore_spaces`` to also ignore
    internal spaces.
    """

    spellings: Mapping[str, tuple[str, ...]]
    ignore_spaces: bool = False

    @property
    def values(self) -> list[str]:
        """Sorted canonical values."""
        return sorted(self.spellings)

    @property
    def by_spelling(self) -> dict[str, str]:
        """Mapping of lowercase alias to canonical value, ordered by canonical value."""
        return {
            alias.lower(): value
            for value in self.values
            for alias in self.spellings[value]
        }

    def canonical(self, text: Column) -> Column:
        """Map text to its canonical value, or null if it matches no alias."""
        key, alias_map = normalize_text(text), self.by_spelling
        if self.ignore_spaces:
            key = replace(key, lit(" "))
            alias_map = {
                alias.replace(" ", ""): value for alias, value in alias_map.items()
            }
        lookup = map_from_arrays(lit(list(alias_map)), lit(list(alias_map.values())))
        return try_element_at(lookup, key)


# Aliases known to appear in the source feeds.
COUNTRIES = Vocabulary(
    {
        "US": ("us", "usa", "united states"),
        "GB": ("gb", "uk", "united kingdom", "great britain"),
        "IN": ("in", "india"),
    }
)
PLATFORMS = Vocabulary(
    {"ios": ("ios", "iphone"), "android": ("android", "and"), "web": ("web", "browser")}
)
CURRENCIES = Vocabulary(
    {"USD": ("usd", "$", "us$"), "EUR": ("eur", "€")}, ignore_spaces=True
)
ORDER_STATUSES = Vocabulary(
    {
        "paid": ("paid", "succeeded"),
        "failed": ("failed",),
        "refunded": ("refunded",),
        "chargeback": ("chargeback",),
    }
)

# Valid customer statuses; misspellings are corrected by fuzzy matching.
CUSTOMER_STATUSES = ("active", "inactive", "banned")
