"""Hourly coverage and volume alerts that distinguish partial event loads from low-traffic days."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.operators.days import fill_missing_days, build_date_spine
from feedsieve.operators.quantiles import with_trailing_median

COVERAGE_FLAG = "missing_hour_coverage"
VOLUME_FLAG = "volume_drop_vs_trailing_median"

# Detail fields that a flag can report. Alert documents omit those that do not apply.
_DETAIL_TYPES = {
    "reason": "string",
    "zero_hours": "bigint",
    "missing_hours": "bigint",
    "total_bad_hours": "bigint",
    "threshold": "bigint",
    "expected_hours": "bigint",
    "today_events_clean": "double",
    "trailing_days_used": "bigint",
    "trailing_median_events_clean": "double",
    "drop_ratio": "double",
    "threshold_drop_pct": "double",
}

# Reason reported in the alert document when a day has no hourly counts.
_NO_HOURS_REASON = "hourly_events is empty for ingest_date"

ALERTS_SCHEMA = (
    f"{INGEST_DATE_COL} date, flags array<struct<type: string, severity: string, details: struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in _DETAIL_TYPES.items())
    + ">>>"
)


@dataclass(frozen=True)
class AlertLimits:
    """Alert thresholds. Each alert fires only when its threshold is strictly exceeded."""

    missing_hours: int = 4
    expected_hours: int = 24
    trailing_days: int = 7
    volume_drop: float = 0.5
    least_history: int = 1
    """Minimum number of prior days in the baseline before a volume drop can be flagged."""


def compute_hour_coverage(
    hourly_df: DataFrame, days: Sequence[date], limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Count each day's present, zero-event and missing hours, and add ``coverage_severity``.

    Every distinct hour counts as present, even if it falls on a different date.
    """
    hour_counts = hourly_df.groupBy(INGEST_DATE_COL).agg(
        count_distinct("hour_utc").alias("hours_present"),
        count_if(coalesce("event_count", lit(0)) == 0).alias("zero_hours"),
    )
    missing_hours = greatest(limits.expected_hours - col("hours_present"), lit(0))
    return (
        fill_missing_days(hour_counts, days)
        .withColumn("missing_hours", missing_hours)
        .withColumn("coverage_severity", coverage_severity(lit(limits.missing_hours)))
    )


def coverage_severity(max_bad_hours: Column) -> Column:
    """Return high if no hours are present, medium if too many are zero or missing, else null."""
    bad_hours = col("zero_hours") + col("missing_hours")
    return when(col("hours_present") == 0, "high").when(
        bad_hours > max_bad_hours, "medium"
    )


def drop_ratio(median: Column) -> Column:
    """Return the relative drop of ``events_clean`` from the median; null unless ``median > 0``."""
    return when(median > 0, try_divide(median - col("events_clean"), median))


def detect_volume_drops(
    history_df: DataFrame, limits: AlertLimits = AlertLimits(), by: Sequence[str] = ()
) -> DataFrame:
    """Flag drops in ``events_clean`` against the trailing median of prior rows in each series."""
    has_enough_history = col("trailing_days_used") >= limits.least_history
    is_volume_drop = has_enough_history & (col("drop_ratio") > limits.volume_drop)
    series_df = history_df.select(INGEST_DATE_COL, *by, "events_clean")
    return (
        with_trailing_median(series_df, "events_clean", limits.trailing_days, by)
        .withColumn("drop_ratio", drop_ratio(col("trailing_median")))
        .withColumn("volume_drop", coalesce(is_volume_drop, lit(False)))
    )


def volume_history(
    hourly_df: DataFrame, days: Sequence[date], stored_df: DataFrame | None = None
) -> DataFrame:
    """Return daily ``events_clean``, using hourly counts for ``days`` and stored values otherwise."""
    current_df = fill_missing_days(
        hourly_df.groupBy(INGEST_DATE_COL).agg(
            F.sum("event_count").alias("events_clean")
        ),
        days,
    )
    if stored_df is None:
        return current_df
    other_days_df = stored_df.join(
        build_date_spine(stored_df.sparkSession, days), INGEST_DATE_COL, "left_anti"
    )
    return current_df.unionByName(other_days_df.select(INGEST_DATE_COL, "events_clean"))


def compute_alert_metrics(
    hourly_df: DataFrame,
    history_df: DataFrame | None,
    days: Sequence[date],
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Compute the hourly coverage and volume metrics for each day.

    A day's volume is checked only if ``history_df`` includes that day's own ``events_clean``.
    """
    if history_df is None or not {INGEST_DATE_COL, "events_clean"} <= set(
        history_df.columns
    ):
        history_df = volume_history(hourly_df, [])
    coverage_df = compute_hour_coverage(hourly_df, days, limits)
    return coverage_df.join(
        detect_volume_drops(history_df, limits), INGEST_DATE_COL, "left"
    ).fillna({"volume_drop": False})


def build_alert_documents(
    metrics_df: DataFrame, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Build one alert document per day. ``flags`` lists coverage first and is empty if healthy."""
    severity = col("coverage_severity")
    hour_details = {
        "missing_hours": col("missing_hours"),
        "expected_hours": limits.expected_hours,
    }
    no_coverage_flag = _build_flag(
        COVERAGE_FLAG, "high", reason=_NO_HOURS_REASON, **hour_details
    )
    low_coverage_flag = _build_flag(
        COVERAGE_FLAG,
        "medium",
        zero_hours=col("zero_hours"),
        total_bad_hours=col("zero_hours") + col("missing_hours"),
        threshold=limits.missing_hours,
        **hour_details,
    )
    low_volume_flag = _build_flag(
        VOLUME_FLAG,
        "high",
        today_events_clean=col("events_clean"),
        trailing_days_used=col("trailing_days_used"),
        trailing_median_events_clean=col("trailing_median"),
        drop_ratio=col("drop_ratio"),
        threshold_drop_pct=limits.volume_drop,
    )
    flags = array(
        when(severity == "high", no_coverage_flag).when(
            severity == "medium", low_coverage_flag
        ),
        when(col("volume_drop"), low_volume_flag),
    )
    return metrics_df.select(INGEST_DATE_COL, array_compact(flags).alias("flags"))


def flag_types() -> Column:
    """Return a document's comma-separated flag types as ``alert_types``; empty if it has none."""
    return array_join("flags.type", ",").alias("alert_types")


def flatten_alert_flags(alerts_df: DataFrame) -> DataFrame:
    """Flatten alert documents to one row per day and flag, with a column for each detail."""
    flags_df = alerts_df.select(INGEST_DATE_COL, inline("flags"))
    return flags_df.select(
        INGEST_DATE_COL, col("type").alias("flag_type"), "severity", "details.*"
    )


def _build_flag(kind: str, severity: str, **details: Column | str | float) -> Column:
    detail_cols = [
        lit(details.get(name)).cast(dtype).alias(name)
        for name, dtype in _DETAIL_TYPES.items()
    ]
    return struct(
        lit(kind).alias("type"),
        lit(severity).alias("severity"),
        struct(*detail_cols).alias("details"),
    )
