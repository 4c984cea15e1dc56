"""Schemas, standardization expressions and validation rules for the three feeds.

This module is declarative. ``plans.ingest`` applies the definitions the same way for each feed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CLAIMED_DATE_COL,
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    EXTRAS_COL,
    FEED_COL,
)
from feedsieve.functions.identifiers import (
    extract_customer_id,
    is_customer_id,
    is_valid_email,
)
from feedsieve.functions.memo import memoize_per_context
from feedsieve.functions.numbers import as_double, parse_number
from feedsieve.functions.similarity import accepted_label, closest_label
from feedsieve.functions.text import normalize_text, is_missing_fast, strip
from feedsieve.functions.timestamps import within_years
from feedsieve.operators.parents import HAS_PARENT
from feedsieve.operators.rules import Rules
from feedsieve.policy import Policy

ORPHAN_RULE = "orphan_customer_id"


class Feed(ABC):
    """Base class for daily feed definitions."""

    name: str
    key: str
    """Record ID column, used as the deduplication key within each ingest date."""

    time: str
    """Raw timestamp string column. The parsed timestamp is added as a separate column."""

    columns: tuple[str, ...]
    """Required source columns. A delivery may also include ``ingest_date`` and extra columns."""

    standard_types: Mapping[str, str]
    """Standardized column names and their SQL types."""

    required: tuple[str, ...]
    """Standardized columns required for validation."""

    @property
    def time_utc(self) -> str:
        return f"{self.time}_utc"

    @property
    def is_fact(self) -> bool:
        """Whether this is a fact feed that references the customer dimension."""
        return self.key != CUSTOMER_ID_COL

    @property
    def value_types(self) -> dict[str, str]:
        """SQL types of all value columns in a standardized row, including the raw timestamp."""
        return {**dict.fromkeys(self.columns, "string"), **self.standard_types}

    @property
    def standard_columns(self) -> list[str]:
        """Row identifier columns followed by the standardized columns."""
        return [ARRIVAL_NO_COL, INGEST_DATE_COL, *self.standard_types]

    @property
    def schema(self) -> str:
        """DDL schema of standardized rows."""
        metadata_types = {
            CLAIMED_DATE_COL: "string",
            EXTRAS_COL: "map<string, string>",
            INGEST_DATE_COL: "date",
        }
        types = {ARRIVAL_NO_COL: "bigint", **self.value_types, **metadata_types}
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    @abstractmethod
    def standard_values(self, policy: Policy) -> Mapping[str, Column]:
        """Return expressions that standardize the raw columns. Timestamps are parsed separately."""

    @abstractmethod
    def preferences(self) -> Mapping[str, Column]:
        """Return the deduplication ranking criteria in priority order; higher values rank first."""

    def rank(self) -> Column:
        """Combine the ranking criteria into a struct; deduplication keeps the maximum per key."""
        return struct(
            *(criterion.alias(name) for name, criterion in self.preferences().items())
        )

    @abstractmethod
    def rules(self, policy: Policy) -> Rules:
        """Return the validation rules for standardized rows. Fact feeds may use ``has_parent``."""

    def date_rules(self) -> Rules:
        """Return the optional validation rules for the claimed date, compared as a string."""
        return {"ingest_date_mismatch": has_claimed_date_mismatch()}

    def __repr__(self) -> str:
        return self.name


class Customers(Feed):
    """Daily full snapshot of customer accounts."""

    name = "customers"
    key = CUSTOMER_ID_COL
    time = "created_at"
    columns = (CUSTOMER_ID_COL, "email", "created_at", "country", "status")
    standard_types = {
        CUSTOMER_ID_COL: "string",
        "email": "string",
        "email_valid": "boolean",
        "created_at_utc": "timestamp",
        "country": "string",
        "status": "string",
    }
    required = (
        CUSTOMER_ID_COL,
        "email",
        "email_valid",
        "created_at_utc",
        "status",
        "country",
    )

    @memoize_per_context
    def standard_values(self, policy: Policy) -> Mapping[str, Column]:
        status_match = closest_label(
            normalize_text(col("status")), policy.customer_statuses
        )
        return {
            CUSTOMER_ID_COL: extract_customer_id(col(CUSTOMER_ID_COL)),
            "email": strip(col("email")),
            "email_valid": is_valid_email(col("email")),
            "country": policy.countries.canonical(col("country")),
            "status": accepted_label(status_match, policy.similarity_threshold),
        }

    @memoize_per_context
    def preferences(self) -> Mapping[str, Column]:
        return {
            "has_time": isnotnull(self.time_utc),
            "later_time": col(self.time_utc),
            "valid_email": col("email_valid"),
            "arrival": col(ARRIVAL_NO_COL),
        }

    @memoize_per_context
    def rules(self, policy: Policy) -> Rules:
        missing_id = is_missing_fast(CUSTOMER_ID_COL)
        missing_email = is_missing_fast("email")
        status = col("status")
        return {
            "missing_customer_id": missing_id,
            "invalid_customer_id": ~missing_id & ~is_customer_id(col(CUSTOMER_ID_COL)),
            "missing_created_at": isnull(self.time_utc),
            "created_at_out_of_range": ~within_years(col(self.time_utc), *policy.years),
            "missing_email": missing_email,
            "invalid_email": ~missing_email & ~col("email_valid").eqNullSafe(True),
            "invalid_status": status.isNull() | ~status.isin(*policy.customer_statuses),
            "invalid_country": isnull("country"),
        }

    def date_rules(self) -> Rules:
        missing_date = is_missing_fast(CLAIMED_DATE_COL)
        return {
            "missing_ingest_date": missing_date,
            "ingest_date_mismatch": ~missing_date & has_claimed_date_mismatch(),
        }


class Events(Feed):
    """Customer activity events; by far the largest feed."""

    name = "events"
    key = "event_id"
    time = "event_time"
    columns = (
        "event_id",
        CUSTOMER_ID_COL,
        "event_time",
        "event_type",
        "platform",
        "session_id",
        "duration_ms",
    )
    standard_types = {
        "event_id": "string",
        CUSTOMER_ID_COL: "string",
        "event_time_utc": "timestamp",
        "event_type": "string",
        "platform": "string",
        "session_id": "string",
        "duration_ms": "double",
    }
    required = ("event_id", CUSTOMER_ID_COL, "event_time_utc", "event_type", "platform")

    @memoize_per_context
    def standard_values(self, policy: Policy) -> Mapping[str, Column]:
        return {
            "event_id": strip(col("event_id")),
            CUSTOMER_ID_COL: extract_customer_id(col(CUSTOMER_ID_COL)),
            "event_type": normalize_text(col("event_type")),
            "platform": policy.platforms.canonical(col("platform")),
            "session_id": strip(col("session_id")),
            "duration_ms": parse_number(col("duration_ms")),
        }

    @memoize_per_context
    def preferences(self) -> Mapping[str, Column]:
        return {
            "has_time": isnotnull(self.time_utc),
            "has_customer": isnotnull(CUSTOMER_ID_COL),
            "has_event_type": ~is_missing_fast("event_type"),
            "has_platform": isnotnull("platform"),
            "has_session": ~is_missing_fast("session_id"),
            "has_duration": isnotnull("duration_ms"),
            "later_time": col(self.time_utc),
            "arrival": col(ARRIVAL_NO_COL),
        }

    @memoize_per_context
    def rules(self, policy: Policy) -> Rules:
        duration = as_double(col("duration_ms"))
        return {
            "missing_event_id": is_missing_fast("event_id"),
            "missing_customer_id": is_missing_fast(CUSTOMER_ID_COL),
            "missing_event_type": is_missing_fast("event_type"),
            "missing_platform": isnull("platform"),
            "invalid_event_time": isnull(self.time_utc),
            "negative_duration": duration < 0,
            "duration_exceeds_max": duration > policy.max_duration_ms,
            ORPHAN_RULE: is_orphan(),
        }


class Orders(Feed):
    """Payments, refunds and chargebacks. Amounts are non-negative and never currency-converted."""

    name = "orders"
    key = "order_id"
    time = "order_time"
    columns = (
        "order_id",
        CUSTOMER_ID_COL,
        "order_time",
        "amount",
        "currency",
        "status",
    )
    standard_types = {
        "order_id": "string",
        CUSTOMER_ID_COL: "string",
        "order_time_utc": "timestamp",
        "amount": "double",
        "currency": "string",
        "status": "string",
    }
    required = (
        "order_id",
        CUSTOMER_ID_COL,
        "order_time_utc",
        "amount",
        "currency",
        "status",
    )

    @memoize_per_context
    def standard_values(self, policy: Policy) -> Mapping[str, Column]:
        return {
            "order_id": strip(col("order_id")),
            CUSTOMER_ID_COL: extract_customer_id(col(CUSTOMER_ID_COL)),
            "amount": parse_number(col("amount")),
            "currency": policy.currencies.canonical(col("currency")),
            "status": policy.order_statuses.canonical(col("status")),
        }

    @memoize_per_context
    def preferences(self) -> Mapping[str, Column]:
        return {
            "has_time": isnotnull(self.time_utc),
            "has_customer": isnotnull(CUSTOMER_ID_COL),
            "has_amount": isnotnull("amount"),
            "has_currency": isnotnull("currency"),
            "has_status": isnotnull("status"),
            "later_time": col(self.time_utc),
            "arrival": col(ARRIVAL_NO_COL),
        }

    @memoize_per_context
    def rules(self, policy: Policy) -> Rules:
        amount = as_double(col("amount"))
        status = normalize_text(col("status"))
        is_reversal = status.isin("refunded", "chargeback")
        return {
            "missing_order_id": is_missing_fast("order_id"),
            "missing_customer_id": is_missing_fast(CUSTOMER_ID_COL),
            "invalid_order_time": isnull(self.time_utc),
            "unknown_currency": isnull("currency"),
            "missing_amount": amount.isNull(),
            "negative_amount": amount < 0,
            "paid_requires_positive_amount": (status == "paid") & (amount <= 0),
            "failed_should_not_have_positive_amount": (status == "failed")
            & (amount > 0),
            "refund_requires_positive_amount": is_reversal & (amount <= 0),
            "missing_status": is_missing_fast("status"),
            ORPHAN_RULE: is_orphan(),
        }


CUSTOMERS = Customers()
EVENTS = Events()
ORDERS = Orders()
FEEDS = (CUSTOMERS, EVENTS, ORDERS)
FACT_FEEDS = (EVENTS, ORDERS)

FeedTables = Mapping[Feed, DataFrame]
"""One DataFrame per feed, all at the same pipeline stage."""


def is_orphan() -> Column:
    """Flag rows whose customer ID has no matching customer. A separate rule covers missing IDs."""
    return ~col(HAS_PARENT) & ~is_missing_fast(CUSTOMER_ID_COL)


def has_claimed_date_mismatch() -> Column:
    """Return true unless the stripped claimed date equals the ingest date as ``YYYY-MM-DD``."""
    return ~strip(col(CLAIMED_DATE_COL)).eqNullSafe(col(INGEST_DATE_COL).cast("string"))


def get_fact_tables(tables: FeedTables) -> FeedTables:
    """Return only the fact feed tables."""
    return {feed: df for feed, df in tables.items() if feed.is_fact}


def get_feed_names(feeds: FeedTables | Sequence[Feed]) -> list[str]:
    """Return the feed names as they appear in the ``feed`` column."""
    return [feed.name for feed in feeds]


def union_feeds(
    tables: FeedTables, transform: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    """Transform each table to a common schema, add a ``feed`` column and union the results."""
    labelled_dfs = [
        transform(feed, df).select(lit(feed.name).alias(FEED_COL), "*")
        for feed, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def union_feed_columns(tables: FeedTables, *columns: str | Column) -> DataFrame:
    """Select columns shared by all feeds and combine them with ``union_feeds``."""
    return union_feeds(tables, lambda _, df: df.select(*columns))
