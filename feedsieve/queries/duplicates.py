"""Deduplication queries: deduplicated feeds, audits of dropped rows, and duplicate metrics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsieve.analytics import losses
from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CLAIMED_DATE_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import (
    CUSTOMERS,
    EVENTS,
    FACT_FEEDS,
    FEEDS,
    ORDERS,
    Feed,
    get_feed_names,
    union_feeds,
)
from feedsieve.functions.text import is_missing
from feedsieve.metrics.quality import (
    compute_duplicate_rates,
    compute_duplicate_rate_by_columns,
)
from feedsieve.operators.days import fill_missing_days
from feedsieve.plans.ingest import Deliveries
from feedsieve.plans.store import Store
from feedsieve.session import run_concurrently
from feedsieve.sources.staging import staging


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest standardized row per customer and day."""
    return _load_deduped(spark, data_dir, CUSTOMERS).select(*CUSTOMERS.standard_columns)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete standardized row per event ID and day."""
    return _load_deduped(spark, data_dir, EVENTS).select(*EVENTS.standard_columns)


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete standardized row per order ID and day."""
    return _load_deduped(spark, data_dir, ORDERS).select(*ORDERS.standard_columns)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers prepared for validation, including the raw timestamp and claimed date."""
    return _load_validation_input(spark, data_dir, CUSTOMERS)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events prepared for validation, including the raw timestamp and claimed date."""
    return _load_validation_input(spark, data_dir, EVENTS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders prepared for validation, including the raw timestamp and claimed date."""
    return _load_validation_input(spark, data_dir, ORDERS)


def dedupe_full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last row and row count for each group of identical standardized fact rows."""
    return losses.group_exact_duplicates(
        Deliveries.from_tables(spark, data_dir, *FACT_FEEDS).standardized
    )


def dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped duplicate with the retained row and the deciding criterion."""
    return losses.audit_dedupe(Deliveries.from_tables(spark, data_dir).standardized)


def duplicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duplicate ID and full-row duplicate rates per day and feed, before deduplication."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    rates_df = compute_duplicate_rates(deliveries.standardized)
    return fill_missing_days(rates_df, deliveries.days, feed=get_feed_names(FEEDS))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation report's daily row and key duplicate counts, before deduplication."""
    return duplicate_rates(spark, data_dir).select(
        INGEST_DATE_COL, FEED_COL, "row_duplicates", "keyed_duplicates"
    )


def duplicate_id_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of fact rows with a non-unique ID, or 0 for empty days."""
    return _compute_fact_rates(
        spark,
        data_dir,
        lambda feed, df: compute_duplicate_rate_by_columns(df, [feed.key]),
    )


def duplicate_row_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of fact rows with an exact duplicate, or 0 for empty days."""
    return _compute_fact_rates(
        spark, data_dir, lambda _, df: compute_duplicate_rate_by_columns(df)
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input rows by outcome: dropped (missing key or duplicate), quarantined or clean."""
    return losses.reconcile(Deliveries.from_tables(spark, data_dir))


def quarantine_keyless_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with a missing record ID and flag those that deduplication would drop.

    Replaces existing keyless rows in the affected quarantine partitions and preserves other rows.
    """
    deliveries = Deliveries.from_tables(spark, data_dir)
    store = Store.at(spark, output_dir)
    days = deliveries.days
    keyless_by_feed = losses.validate_keyless_rows(deliveries)

    def replace_keyless_rows(feed: Feed) -> DataFrame:
        table = store.quarantine(feed)
        is_key_missing = is_missing(col(feed.key))
        with staging(spark) as stage:
            keyed_df = stage(table.read(days, all_columns=True).filter(~is_key_missing))
            table.replace(
                keyed_df.unionByName(keyless_by_feed[feed], allowMissingColumns=True),
                days,
            )
        return table.read(days).filter(is_key_missing)

    quarantined_dfs = run_concurrently(
        spark, *(partial(replace_keyless_rows, feed) for feed in FEEDS)
    )
    return union_feeds(
        dict(zip(FEEDS, quarantined_dfs)),
        lambda feed, df: losses.flag_dropped_duplicates(df, feed).select(
            ARRIVAL_NO_COL, INGEST_DATE_COL, REJECT_REASON_COL, "lost_in_dedupe"
        ),
    )


def _compute_fact_rates(
    spark: SparkSession,
    data_dir: str,
    compute_rates: Callable[[Feed, DataFrame], DataFrame],
) -> DataFrame:
    deliveries = Deliveries.from_tables(spark, data_dir, *FACT_FEEDS)
    rates_df = union_feeds(deliveries.standardized, compute_rates)
    return fill_missing_days(
        rates_df, deliveries.days, feed=get_feed_names(FACT_FEEDS)
    ).select(*rates_df.columns)


def _load_deduped(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return Deliveries.from_tables(spark, data_dir, feed).deduped[feed]


def _load_validation_input(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _load_deduped(spark, data_dir, feed).select(
        *feed.standard_columns, feed.time, CLAIMED_DATE_COL
    )
