"""Queries for daily and hourly metrics, validation reports, and their stored history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first

from feedsieve.columns import (
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import (
    CUSTOMERS,
    EVENTS,
    FACT_FEEDS,
    FEEDS,
    get_fact_tables,
    get_feed_names,
    union_feed_columns,
)
from feedsieve.metrics import quality, report, volumes
from feedsieve.metrics.alerts import AlertLimits, flag_types
from feedsieve.metrics.consistency import check_consistency
from feedsieve.metrics.daily import ROW_COUNTS, build_daily_metrics
from feedsieve.operators.days import get_spanning_days, fill_missing_days, on_days
from feedsieve.operators.quantiles import exact_percentiles
from feedsieve.plans.audit import refresh_stale_days
from feedsieve.plans.daily import publish
from feedsieve.plans.ingest import Deliveries
from feedsieve.plans.replay import release_orphans
from feedsieve.plans.store import Store
from feedsieve.queries.inputs import load_clean_events_and_days, ingest_all_feeds
from feedsieve.session import materialize
from feedsieve.sources.tables import read_table


def volume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, clean and quarantined rows per day and feed, after deduplication."""
    return _compute_row_counts(spark, data_dir).drop("quarantine_rate")


def quarantine_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of deduplicated rows quarantined per day and feed."""
    return _compute_row_counts(spark, data_dir).select(
        INGEST_DATE_COL, FEED_COL, "quarantine_rate"
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by day, feed and full reject reason."""
    return volumes.count_quarantined_by_reason(
        Deliveries.from_tables(spark, data_dir).judged
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per day, separately for clean events and clean orders."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    days = deliveries.days
    facts_df = union_feed_columns(
        get_fact_tables(deliveries.judged),
        INGEST_DATE_COL,
        CUSTOMER_ID_COL,
        REJECT_REASON_COL,
    )
    counts_df = facts_df.groupBy(INGEST_DATE_COL, FEED_COL).agg(
        volumes.active_customer_count()
    )
    return fill_missing_days(counts_df, days, feed=get_feed_names(FACT_FEEDS))


def hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean events per ingest date and UTC hour, omitting hours with no events."""
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS, EVENTS)
    return volumes.count_hourly_events(deliveries.clean[EVENTS])


def category_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's clean events by type and by platform, and clean orders by status."""
    return volumes.count_rows_by_category(Deliveries.from_tables(spark, data_dir).clean)


def numeric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily p50 and p95 of clean durations and amounts, as in the daily metrics.

    Infinite amounts sort last. Days with no values are zero-filled.
    """
    deliveries = Deliveries.from_tables(spark, data_dir)
    days = deliveries.days
    percentiles_df = exact_percentiles(
        volumes.stack_measures(deliveries.clean), [INGEST_DATE_COL, "measure"], "value"
    )
    return fill_missing_days(
        percentiles_df, days, measure=list(volumes.MEASURES.values())
    )


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of null or unparseable values in key columns over all deduplicated rows."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    return quality.compute_null_rates(deliveries.deduped, deliveries.days)


def invalid_timestamp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of deduplicated fact rows without a parseable timestamp."""
    deliveries = Deliveries.from_tables(spark, data_dir, *FACT_FEEDS)
    timestamp_columns = {feed: [feed.time_utc] for feed in FACT_FEEDS}
    rates_df = quality.compute_null_rates(
        deliveries.deduped, deliveries.days, timestamp_columns
    )
    return rates_df.select(
        INGEST_DATE_COL, FEED_COL, col("null_rate").alias("invalid_time_rate")
    )


def orphan_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orphan rates and unmatched customer ID counts for deduplicated fact rows."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    days = deliveries.days
    flagged_by_feed = {
        feed: deliveries.mark_customers(deliveries.deduped[feed]) for feed in FACT_FEEDS
    }
    return fill_missing_days(
        quality.compute_orphan_rates(flagged_by_feed),
        days,
        feed=get_feed_names(FACT_FEEDS),
    )


def orphan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the event and order orphan rates into one row per day."""
    rates_by_day = orphan_rates(spark, data_dir).groupBy(INGEST_DATE_COL)
    return rates_by_day.pivot(FEED_COL, get_feed_names(FACT_FEEDS)).agg(
        first("orphan_rate")
    )


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily JSON validation reports and return them in flattened form."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    store = Store.at(spark, output_dir)
    days = deliveries.days
    stats_df = report.compute_validation_stats(deliveries.judged, days)
    store.validation_reports.replace(report.build_report_documents(stats_df), days)
    return report.flatten_report_documents(store.validation_reports.read(days))


def sink_json_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all outputs and return daily feed totals and alert types from the JSON reports."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    store = Store.at(spark, output_dir)
    publish(deliveries, store)
    total_columns = [
        col(name)["total"].alias(f"{name}_total") for name in get_feed_names(FEEDS)
    ]
    reports_df = store.validation_reports.read().join(
        store.alerts.read(), INGEST_DATE_COL
    )
    return reports_df.select(INGEST_DATE_COL, *total_columns, flag_types())


def daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 34 daily metrics and return them without the three breakdown maps."""
    table = Store.at(spark, output_dir).daily_metrics
    deliveries = Deliveries.from_tables(spark, data_dir)
    days = deliveries.days
    with deliveries.staged() as validated_by_feed:
        table.replace(build_daily_metrics(validated_by_feed, days), days)
    return table.read(days).drop(*volumes.BREAKDOWN_NAMES)


def upsert_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily metrics into ``daily_history``, overwriting only the processed dates.

    The upsert is idempotent and runs twice to simulate a retry.
    """
    store = Store.at(spark, output_dir)
    store.import_history(daily=read_table(spark, data_dir, "daily_history"))
    metrics_df, days = _compute_daily_metrics(spark, data_dir)
    for _ in range(2):
        store.daily_metrics.replace(metrics_df, days)
    return store.daily_metrics.read().select(
        INGEST_DATE_COL,
        *ROW_COUNTS,
        "active_customers_events",
        "quarantine_rate_events",
    )


def scan_metrics_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily metrics and return the volume alert input: ``events_clean`` per stored date."""
    store = Store.at(spark, output_dir)
    store.import_history(daily=read_table(spark, data_dir, "daily_history"))
    store.daily_metrics.replace(*_compute_daily_metrics(spark, data_dir))
    return store.volume_history(
        store.daily_metrics.stored_days(), AlertLimits().trailing_days
    )


def upsert_hourly_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert hourly counts into ``hourly_history``, fully overwriting each processed date.

    The upsert is idempotent and runs twice to simulate a retry.
    """
    store = Store.at(spark, output_dir)
    store.import_history(hourly=read_table(spark, data_dir, "hourly_history"))
    events_df, days = load_clean_events_and_days(spark, data_dir)
    hourly_counts_df = materialize(volumes.count_hourly_events(events_df))
    for _ in range(2):
        store.hourly_events.replace(hourly_counts_df, days)
    return store.hourly_events.read()


def rebuild_metrics_from_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean and quarantine tables, then compute quality metrics solely from them."""
    return volumes.compute_feed_quality_metrics(
        ingest_all_feeds(spark, data_dir, output_dir).judged()
    )


def refresh_metrics_after_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all outputs, release orphans from quarantine, and refresh the affected days.

    Returns the stored metrics that a replay can change, with a ``refreshed`` flag per day. After
    the refresh, orphan rates represent the fraction of clean rows released from quarantine.
    """
    deliveries = Deliveries.from_tables(spark, data_dir)
    store = Store.at(spark, output_dir)
    publish(deliveries, store)
    release_orphans(store)
    is_refreshed = on_days(refresh_stale_days(store, deliveries.days)).alias(
        "refreshed"
    )
    templates = (
        "{}_clean",
        "{}_quarantine",
        "active_customers_{}",
        "orphan_customer_rate_{}",
    )
    affected_columns = [
        template.format(feed.name) for feed in FACT_FEEDS for template in templates
    ]
    return store.daily_metrics.read(deliveries.days).select(
        INGEST_DATE_COL, *affected_columns, is_refreshed
    )


def audit_stored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ``_stored`` metrics, hourly counts and reports against stored rows per day and feed."""
    validated_by_feed = {
        feed: read_table(spark, data_dir, f"{feed.name}_stored") for feed in FEEDS
    }
    table_names = ("daily_stored", "hourly_stored", "reports_stored")
    metric_dfs = [read_table(spark, data_dir, name) for name in table_names]
    return check_consistency(
        validated_by_feed,
        *metric_dfs,
        get_spanning_days(*validated_by_feed.values(), *metric_dfs),
    )


def _compute_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = Deliveries.from_tables(spark, data_dir)
    days = deliveries.days
    return fill_missing_days(
        volumes.count_rows_by_feed(deliveries.judged), days, feed=get_feed_names(FEEDS)
    )


def _compute_daily_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequence[date]]:
    deliveries = Deliveries.from_tables(spark, data_dir)
    days = deliveries.days
    with deliveries.staged() as validated_by_feed:
        return materialize(build_daily_metrics(validated_by_feed, days)), days
