"""Detect outages that the daily alerts miss, and backtest alert thresholds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    map_from_arrays,
    median,
    row_number,
    unix_date,
)

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.feeds import EVENTS
from feedsieve.functions.timestamps import (
    HOURS_PER_DAY,
    epoch_hour_to_timestamp,
    utc_date,
    utc_hour_of_day,
)
from feedsieve.metrics import alerts
from feedsieve.operators.days import fill_missing_days, cross_join_labels
from feedsieve.operators.quantiles import with_trailing_median
from feedsieve.session import materialize

HOUR_COL = "hour_of_day"


def count_on_time_events_by_hour(
    clean_events: DataFrame, days: Sequence[date], **labels: Sequence
) -> DataFrame:
    """Return ``event_count`` for every day, ``hour_of_day`` and label, including zero counts.

    Only events ingested on their event date are counted, so late arrivals cannot mask a gap.
    """
    event_time = col(EVENTS.time_utc)
    counts = (
        clean_events.filter(utc_date(event_time) == col(INGEST_DATE_COL))
        .groupBy(INGEST_DATE_COL, utc_hour_of_day(event_time).alias(HOUR_COL), *labels)
        .agg(count("*").alias("event_count"))
    )
    return fill_missing_days(counts, days, **{HOUR_COL: range(HOURS_PER_DAY)}, **labels)


def calendar_epoch_hour() -> Column:
    """Return hours since the Unix epoch for a ``count_on_time_events_by_hour`` row."""
    return unix_date(INGEST_DATE_COL).cast("long") * HOURS_PER_DAY + col(HOUR_COL)


def find_hourly_gaps(clean_events: DataFrame, days: Sequence[date]) -> DataFrame:
    """Find maximal runs of consecutive hours with no on-time events. Gaps can span midnight.

    The unpartitioned window only receives empty hours, so the date range bounds its size
    regardless of event volume.
    """
    hour = col("hour")
    empty_hours = count_on_time_events_by_hour(clean_events, days).filter(
        "event_count = 0"
    )
    return (
        empty_hours.select(calendar_epoch_hour().alias("hour"))
        .withColumn("run", hour - row_number().over(Window.orderBy(hour)))
        .groupBy("run")
        .agg(
            epoch_hour_to_timestamp(F.min(hour)).alias("gap_start"),
            epoch_hour_to_timestamp(F.max(hour) + 1).alias("gap_end"),
            count("*").alias("hours"),
        )
        .drop("run")
    )


def detect_volume_drops_by_platform(
    clean_events: DataFrame,
    days: Sequence[date],
    platforms: Sequence[str],
    limits: alerts.AlertLimits = alerts.AlertLimits(),
) -> DataFrame:
    """Detect volume drops in each platform's daily series, counting days with no events as zero."""
    counts = clean_events.groupBy(INGEST_DATE_COL, "platform").agg(
        count("*").alias("events_clean")
    )
    series = fill_missing_days(counts, days, platform=platforms)
    return alerts.detect_volume_drops(series, limits, by=["platform"]).drop(
        "trailing_days_used"
    )


def backtest_alert_thresholds(
    hourly: DataFrame,
    history: DataFrame,
    days: Sequence[date],
    missing_hours: Sequence[int] = (2, 4, 6),
    trailing_days: Sequence[int] = (3, 7, 14),
    drop_percents: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Count how many of ``days`` each combination of alert thresholds would flag."""
    for window_days in trailing_days:
        history = with_trailing_median(history, "events_clean", window_days)
        history = history.withColumn(
            f"ratio_{window_days}", alerts.drop_ratio(col("trailing_median"))
        )
    ratios = map_from_arrays(
        lit(list(trailing_days)),
        array(*(f"ratio_{window_days}" for window_days in trailing_days)),
    )
    drop_ratios = history.select(INGEST_DATE_COL, ratios.alias("ratios"))
    signals = alerts.compute_hour_coverage(hourly, days).join(
        drop_ratios, INGEST_DATE_COL
    )

    # An all-null row triggers no alerts and keeps every combination in the output if days is empty.
    placeholder_row = hourly.sparkSession.range(1, numPartitions=1).select()
    param_grid = {
        "missing_hours_threshold": missing_hours,
        "trailing_days": trailing_days,
        "drop_percent": drop_percents,
    }
    has_coverage_alert = alerts.coverage_severity(
        col("missing_hours_threshold")
    ).isNotNull()
    has_volume_alert = col("ratios")[col("trailing_days")] > col("drop_percent") / 100
    return (
        cross_join_labels(
            signals.unionByName(placeholder_row, allowMissingColumns=True), **param_grid
        )
        .groupBy(*param_grid)
        .agg(
            count_if(has_coverage_alert).alias("coverage_days"),
            count_if(has_volume_alert).alias("volume_days"),
            count_if(has_coverage_alert | has_volume_alert).alias("flagged_days"),
        )
    )


def median_polish_hourly_counts(
    clean_events: DataFrame,
    days: Sequence[date],
    platforms: Sequence[str],
    iterations: int = 10,
) -> DataFrame:
    """Compare each platform's hourly counts with those expected from day and hour-of-day effects.

    Uses Tukey's median polish on log counts. ``ratio`` is 1 for a typical hour and below 1 for a
    low-volume hour. Medians keep outages from biasing the baseline downward.
    """
    hourly_counts = materialize(
        count_on_time_events_by_hour(clean_events, days, platform=platforms)
    )
    hourly_counts = hourly_counts.withColumn("rest", log(col("event_count") + 1))
    for dimension in (INGEST_DATE_COL, HOUR_COL) * iterations:
        effect = median("rest").over(Window.partitionBy("platform", dimension))
        hourly_counts = hourly_counts.withColumn("rest", col("rest") - effect)
    return hourly_counts.select(
        "platform", INGEST_DATE_COL, HOUR_COL, "event_count", exp("rest").alias("ratio")
    )
