"""Queries that detect partial loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from feedsieve.analytics import coverage
from feedsieve.columns import INGEST_DATE_COL
from feedsieve.metrics import alerts
from feedsieve.metrics.alerts import AlertLimits
from feedsieve.metrics.volumes import count_hourly_events
from feedsieve.operators.days import get_spanning_days, build_date_spine
from feedsieve.operators.quantiles import with_trailing_median
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.queries.inputs import load_clean_events_and_days
from feedsieve.session import materialize
from feedsieve.sources.tables import read_table


def detect_partial_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Write each day's JSON alerts document and return the underlying metrics."""
    hourly_df, history_df, days = _load_alert_inputs(spark, data_dir)
    metrics_df = materialize(
        alerts.compute_alert_metrics(hourly_df, history_df, days, limits)
    )
    Store.at(spark, output_dir).alerts.replace(
        alerts.build_alert_documents(metrics_df, limits), days
    )
    return metrics_df.drop("zero_hours")


def alerts_from_stored_metrics(
    spark: SparkSession, data_dir: str, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Compute alert flags from the stored metric history alone, one row per date and flag."""
    daily_df = read_table(spark, data_dir, "daily_history")
    hourly_df = read_table(spark, data_dir, "hourly_history")
    metrics_df = alerts.compute_alert_metrics(
        hourly_df, daily_df, get_spanning_days(daily_df, hourly_df), limits
    )
    is_coverage_flag = col("flag_type") == alerts.COVERAGE_FLAG
    return alerts.flatten_alert_flags(
        alerts.build_alert_documents(metrics_df, limits)
    ).select(
        INGEST_DATE_COL,
        "flag_type",
        "severity",
        when(is_coverage_flag, coalesce("zero_hours", lit(0))).alias("zero_hours"),
        "missing_hours",
        "trailing_days_used",
        col("trailing_median_events_clean").alias("trailing_median"),
        "drop_ratio",
    )


def alert_empty_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with no clean events."""
    return _compute_coverage(spark, data_dir).filter("coverage_severity = 'high'")


def alert_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that have clean events but insufficient hour coverage."""
    return _compute_coverage(spark, data_dir).filter("coverage_severity = 'medium'")


def alert_volume_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered days whose clean event count is too far below the trailing median."""
    _, history_df, days = _load_alert_inputs(spark, data_dir)
    drops_df = (
        alerts.detect_volume_drops(history_df).filter("volume_drop").drop("volume_drop")
    )
    return drops_df.join(build_date_spine(spark, days), INGEST_DATE_COL, "left_semi")


def trailing_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume alert's trailing-median baseline for every stored or delivered date."""
    _, history_df, _ = _load_alert_inputs(spark, data_dir)
    return with_trailing_median(history_df, "events_clean", AlertLimits().trailing_days)


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a grid of alert thresholds, counting the days each would have flagged."""
    return coverage.backtest_alert_thresholds(*_load_alert_inputs(spark, data_dir))


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive hours with no on-time clean events."""
    return coverage.find_hourly_gaps(*load_clean_events_and_days(spark, data_dir))


def platform_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume drops per platform to catch outages masked by the daily total."""
    events_df, days = load_clean_events_and_days(spark, data_dir)
    return coverage.detect_volume_drops_by_platform(
        events_df, days, Policy().platforms.values
    )


def hourly_volume_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's hourly volume with its daily level and typical hour-of-day share."""
    events_df, days = load_clean_events_and_days(spark, data_dir)
    return coverage.median_polish_hourly_counts(
        events_df, days, Policy().platforms.values
    )


def _compute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    events_df, days = load_clean_events_and_days(spark, data_dir)
    return alerts.compute_hour_coverage(count_hourly_events(events_df), days).drop(
        "zero_hours"
    )


def _load_alert_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Sequence[date]]:
    """Return the hourly counts, the volume history extended with them, and the days they cover."""
    events_df, days = load_clean_events_and_days(spark, data_dir)
    hourly_df = materialize(count_hourly_events(events_df))
    stored_history_df = read_table(spark, data_dir, "daily_history")
    return hourly_df, alerts.volume_history(hourly_df, days, stored_history_df), days
