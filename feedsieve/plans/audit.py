"""Reconcile a store's metrics and reports with its rows, and refresh stale ones.

Outputs go stale when rows change without a full run of the daily job: after an orphan replay,
during streaming ingestion, or when a run fails between writes. Stale days are detected from the
stored data, even if the job that changed them crashed before reporting it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    isnull,
    lit,
    shiftright,
)

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import EVENTS, FEEDS, get_feed_names, union_feed_columns
from feedsieve.functions.text import concat_matching_names
from feedsieve.metrics.alerts import AlertLimits, volume_history
from feedsieve.metrics.volumes import row_count_aggregates
from feedsieve.operators.days import collect_distinct_days, fill_missing_days
from feedsieve.plans.daily import refresh_metrics
from feedsieve.plans.store import Store

DUPLICATE_ROWS_FAULT = "doubled_rows"

_COUNTS = ("total", "clean", "quarantine")


def audit_days(store: Store, days: Sequence[date]) -> DataFrame:
    """Return stored row counts and failed checks (``faults``, null if none) per day and feed.

    An output is stale if it is missing or its counts do not match the stored rows. Alerts are only
    checked for existence, since their baseline may legitimately change after they are raised.
    """
    # Count distinct arrival numbers with a bitmap, so up to 64 of them share a shuffled row.
    bit_position = col(ARRIVAL_NO_COL).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_position)
    stored_counts_df = (
        union_feed_columns(
            store.judged(days=days), INGEST_DATE_COL, ARRIVAL_NO_COL, REJECT_REASON_COL
        )
        .groupBy(INGEST_DATE_COL, FEED_COL, shiftright(ARRIVAL_NO_COL, 6))
        .agg(*row_count_aggregates(), bit_count(bit_or(bit_mask)).alias("arrivals"))
        .groupBy(INGEST_DATE_COL, FEED_COL)
        .agg(*(F.sum(name).alias(name) for name in (*_COUNTS, "arrivals")))
    )
    metrics_df = _extract_reported_counts(
        store.daily_metrics.read(days), "_", "in_metrics"
    )
    reports_df = _extract_reported_counts(
        store.validation_reports.read(days), ".", "in_report"
    )
    hourly_totals_df = volume_history(store.hourly_events.read(days), days)

    actual_counts = array(*_COUNTS)
    has_hourly_mismatch = (col(FEED_COL) == EVENTS.name) & (
        col("events_clean") != col("clean")
    )
    fault_conditions = {
        DUPLICATE_ROWS_FAULT: col("arrivals") < col("total"),
        "stale_daily_metrics": ~actual_counts.eqNullSafe(col("in_metrics")),
        "stale_hourly_events": has_hourly_mismatch,
        "stale_validation_report": ~actual_counts.eqNullSafe(col("in_report")),
        "missing_alerts": isnull("flags"),
    }
    return (
        fill_missing_days(stored_counts_df, days, feed=get_feed_names(FEEDS))
        .join(metrics_df, [INGEST_DATE_COL, FEED_COL], "left")
        .join(reports_df, [INGEST_DATE_COL, FEED_COL], "left")
        .join(hourly_totals_df, INGEST_DATE_COL)
        .join(store.alerts.read(days), INGEST_DATE_COL, "left")
        .select(
            INGEST_DATE_COL,
            FEED_COL,
            *_COUNTS,
            concat_matching_names(fault_conditions, "|").alias("faults"),
        )
    )


def refresh_stale_days(
    store: Store, days: Sequence[date], limits: AlertLimits = AlertLimits()
) -> list[date]:
    """Recompute metrics, reports and alerts for days that fail the audit, and return those days.

    Days with duplicate rows are skipped to avoid double counting. To fix them, finish the
    interrupted replay or rerun the day.
    """
    has_duplicates = bool_or(col("faults").contains(DUPLICATE_ROWS_FAULT)).alias(
        "doubled"
    )
    failed_days_df = (
        audit_days(store, days)
        .dropna(subset="faults")
        .groupBy(INGEST_DATE_COL)
        .agg(has_duplicates)
    )
    stale_days = collect_distinct_days(failed_days_df.filter(~col("doubled")))
    if stale_days:
        refresh_metrics(store, stale_days, limits)
    return stale_days


def _extract_reported_counts(
    summary_df: DataFrame, separator: str, output_col: str
) -> DataFrame:
    """Unpivot per-feed count columns into one array of counts per day and feed."""

    def build_counts_array(feed_name: str) -> Column:
        return array(
            *(f"{feed_name}{separator}{count_name}" for count_name in _COUNTS)
        ).alias(feed_name)

    feed_names = get_feed_names(FEEDS)
    return summary_df.select(
        INGEST_DATE_COL, *map(build_counts_array, feed_names)
    ).unpivot(INGEST_DATE_COL, feed_names, FEED_COL, output_col)
