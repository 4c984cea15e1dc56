"""Status summaries for selected days, read directly from a store's outputs."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    first,
    get,
    lit,
    map_entries,
    sort_array,
    transform,
    when,
)

from feedsieve.columns import (
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    EXTRAS_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import EVENTS, FEEDS, get_feed_names, union_feeds
from feedsieve.metrics.alerts import COVERAGE_FLAG, VOLUME_FLAG, flag_types
from feedsieve.metrics.volumes import MEASURES, count_rows_by_feed
from feedsieve.operators.days import fill_missing_days, on_days
from feedsieve.operators.lookup import lookup_join
from feedsieve.plans.daily import RunResult
from feedsieve.plans.store import Store
from feedsieve.session import run_concurrently


def read_stored_counts(store: Store, days: Sequence[date]) -> DataFrame:
    """Return the stored total, clean and quarantined row counts per day and feed."""
    return fill_missing_days(
        count_rows_by_feed(store.judged(days=days)), days, feed=get_feed_names(FEEDS)
    )


def build_day_overview(store: Store, days: Sequence[date]) -> DataFrame:
    """Return one row per day with row counts per feed, hour coverage and an alert summary."""
    counts_df, hourly_df, alerts_df = run_concurrently(
        store.spark,
        partial(read_stored_counts, store, days),
        partial(store.hourly_events.read, days),
        partial(store.alerts.read, days),
    )
    pivoted_df = (
        counts_df.groupBy(INGEST_DATE_COL)
        .pivot(FEED_COL, get_feed_names(FEEDS))
        .agg(first("clean").alias("clean"), first("quarantine").alias("quarantine"))
    )
    coverage_df = hourly_df.groupBy(INGEST_DATE_COL).agg(
        count("*").alias("hours_present")
    )
    flags_df = alerts_df.select(
        INGEST_DATE_COL,
        _get_flag(COVERAGE_FLAG)["severity"].alias("coverage_severity"),
        _get_flag(VOLUME_FLAG)["details"]["drop_ratio"].alias("drop_ratio"),
    )
    return (
        pivoted_df.join(coverage_df, INGEST_DATE_COL, "left")
        .fillna(0)
        .join(flags_df, INGEST_DATE_COL, "left")
    )


def build_feed_overview(store: Store, days: Sequence[date]) -> DataFrame:
    """Return the stored row counts and feed-level metrics per day and feed."""
    daily_metrics_df = store.daily_metrics.read(days)
    feed_metrics_df = union_feeds(
        dict.fromkeys(MEASURES, daily_metrics_df),
        lambda feed, df: df.select(
            INGEST_DATE_COL,
            col(f"active_customers_{feed.name}").alias("active_customers"),
            col(f"{MEASURES[feed]}_p50").alias("p50"),
        ),
    )
    coverage_df = (
        store.hourly_events.read(days)
        .groupBy(INGEST_DATE_COL, lit(EVENTS.name).alias(FEED_COL))
        .count()
    )
    coverage_df = fill_missing_days(
        coverage_df.withColumnRenamed("count", "hours_present"),
        days,
        feed=[EVENTS.name],
    )
    counts_df = read_stored_counts(store, days).select(
        INGEST_DATE_COL, FEED_COL, "clean", "quarantine"
    )
    return counts_df.join(feed_metrics_df, [INGEST_DATE_COL, FEED_COL], "left").join(
        coverage_df, [INGEST_DATE_COL, FEED_COL], "left"
    )


def read_stored_rows(store: Store, days: Sequence[date]) -> DataFrame:
    """Read all feeds' rows for ``days``, with extra fields as ``name=value`` pairs sorted by name."""
    entries = sort_array(map_entries(EXTRAS_COL))
    formatted_extras = transform(
        entries, lambda entry: concat(entry["key"], lit("="), entry["value"])
    )
    return union_feeds(
        store.judged(days=days),
        lambda feed, df: df.select(
            col(feed.key).alias("record_id"),
            INGEST_DATE_COL,
            CUSTOMER_ID_COL,
            col(feed.time_utc).alias("time_utc"),
            REJECT_REASON_COL,
            concat_ws("|", formatted_extras).alias(EXTRAS_COL),
        ),
    )


def read_rows_with_alerts(store: Store, days: Sequence[date]) -> DataFrame:
    """Read all feeds' rows for ``days``, joined with each day's alert types."""
    rows_df = read_stored_rows(store, days).drop(EXTRAS_COL)
    flags_df = store.alerts.read(days).select(INGEST_DATE_COL, flag_types())
    joined_df = lookup_join(rows_df, flags_df, [INGEST_DATE_COL], spread_by="record_id")
    return joined_df.select(*rows_df.columns, "alert_types")


def summarize_run(store: Store, result: RunResult) -> DataFrame:
    """Return a run's ``failed`` flag and row counts per day and feed. Failed days have null counts."""
    is_failed = on_days(result.failed)
    count_cols = [
        when(~is_failed, col(name)).alias(name)
        for name in ("total", "clean", "quarantine")
    ]
    counts_df = read_stored_counts(
        store, [*result.written, *result.already_finished, *result.failed]
    )
    return counts_df.select(
        INGEST_DATE_COL, FEED_COL, is_failed.alias("failed"), *count_cols
    )


def _get_flag(flag_type: str) -> Column:
    return get(F.filter("flags", lambda flag: flag["type"] == flag_type), 0)
