"""Multivariate anomaly detection on daily metrics, using robust z-scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnull,
    lit,
    log1p,
    median,
    nullif,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from feedsieve.analytics.coverage import HOUR_COL
from feedsieve.columns import INGEST_DATE_COL, FEED_COL, REJECT_REASON_COL
from feedsieve.feeds import EVENTS, ORPHAN_RULE, FeedTables, Feed, union_feeds
from feedsieve.functions.categories import ORDER_STATUSES
from feedsieve.functions.numbers import is_finite, sum_if
from feedsieve.functions.timestamps import HOURS_PER_DAY, utc_date, utc_hour_of_day
from feedsieve.metrics.daily import build_daily_metrics
from feedsieve.metrics.volumes import MEASURES
from feedsieve.operators.days import fill_missing_days, build_date_spine
from feedsieve.operators.rules import is_clean
from feedsieve.session import materialize

# Convert the median and mean absolute deviation to a standard deviation, assuming normality.
_MEDIAN_DEVIATION_SCALE = 1.4826
_MEAN_DEVIATION_SCALE = 1.2533


def build_daily_features(
    validated_tables: FeedTables, days: Sequence[date], platforms: Sequence[str]
) -> DataFrame:
    """Build anomaly detection features, with one row per day and ``feature``.

    Features cover volumes, error rates, active customers, durations, amounts, category shares and
    the hourly profile. Ratios and percentiles over no rows are null. The input is scanned several
    times and should be staged; the result no longer depends on it.
    """
    counts_df = materialize(union_feeds(validated_tables, _tally))
    count = col("count")
    is_clean_event = (col(FEED_COL) == EVENTS.name) & col("clean")

    def compute_rate(condition: Column, population: Column) -> Column:
        return try_divide(
            sum_if(population & condition, count), sum_if(population, count)
        )

    volumes, rates = {}, {}
    for feed in validated_tables:
        in_feed = col(FEED_COL) == feed.name
        volumes[f"{feed.name}_volume"] = log1p(sum_if(in_feed, count))
        rates[f"{feed.name}_quarantine_rate"] = compute_rate(~col("clean"), in_feed)
        rates[f"{feed.name}_invalid_time_rate"] = compute_rate(col("no_time"), in_feed)
        if feed.is_fact:
            rates[f"{feed.name}_orphan_rate"] = compute_rate(col("orphan"), in_feed)
    rates["error_share"] = compute_rate(col("error"), is_clean_event)
    rates["off_date_share"] = compute_rate(isnull(HOUR_COL), is_clean_event)
    for platform in platforms:
        rates[f"{platform}_share"] = compute_rate(
            col("platform") == platform, is_clean_event
        )

    features = volumes | rates
    daily_df = counts_df.groupBy(INGEST_DATE_COL).agg(
        *(expr.alias(name) for name, expr in features.items())
    )
    filled_df = (
        build_date_spine(counts_df.sparkSession, days)
        .join(daily_df, INGEST_DATE_COL, "left")
        .fillna(0, list(volumes))
    )
    scalar_features_df = filled_df.unpivot(
        INGEST_DATE_COL, list(features), "feature", "value"
    )
    profile_distance_df = _compute_hourly_profile_distance(
        counts_df.filter(is_clean_event), days
    )
    return scalar_features_df.unionByName(profile_distance_df).unionByName(
        _build_metric_features(validated_tables, days)
    )


def score_days(features_df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compute each day's ``score`` as the root mean square of its features' robust z-scores.

    Each feature is centred on its median, computed separately for weekdays and weekends, and scaled
    by its median absolute deviation, so anomalous days do not shift the baseline. A typical day
    scores about 1. ``top_feature`` is the most extreme feature and ``top_z`` is its z-score.
    """
    feature_window = Window.partitionBy("feature")
    deviation = col("offset")
    z = col("z")
    day_type_window = Window.partitionBy("feature", weekday(INGEST_DATE_COL) >= 5)
    scale = coalesce(
        nullif(_MEDIAN_DEVIATION_SCALE * col("median_offset"), lit(0.0)),
        _MEAN_DEVIATION_SCALE * col("mean_offset"),
    )
    most_extreme = F.max(struct(F.abs(z), "feature", z))
    return (
        features_df.dropna(subset="value")
        .withColumn("offset", col("value") - median("value").over(day_type_window))
        .withColumn("median_offset", median(F.abs(deviation)).over(feature_window))
        .withColumn("mean_offset", avg(F.abs(deviation)).over(feature_window))
        .withColumn("z", F.round(coalesce(try_divide(deviation, scale), lit(0.0)), 6))
        .groupBy(INGEST_DATE_COL)
        .agg(
            F.round(sqrt(avg(z * z)), 6).alias("score"),
            most_extreme["feature"].alias("top_feature"),
            most_extreme["z"].alias("top_z"),
        )
        .withColumn("anomalous", col("score") > threshold)
    )


def _build_metric_features(
    validated_tables: FeedTables, days: Sequence[date]
) -> DataFrame:
    """Derive active customer, duration, amount and order status features from the daily metrics.

    The p95 features are log-transformed so that a few large values do not make a day anomalous.
    """
    features = {}
    for feed, measure in MEASURES.items():
        has_rows = col(f"{feed.name}_clean") > 0
        active_customers_col = f"active_customers_{feed.name}"
        features[active_customers_col] = log1p(active_customers_col)
        features[f"{measure}_p50"] = when(has_rows, col(f"{measure}_p50"))
        features[f"{measure}_p95"] = when(has_rows, log1p(f"{measure}_p95"))
    for status in ORDER_STATUSES.values:
        order_count = coalesce(try_element_at("orders_by_status", lit(status)), lit(0))
        features[f"{status}_share"] = try_divide(order_count, "orders_clean")
    metrics_df = materialize(build_daily_metrics(validated_tables, days)).withColumns(
        features
    )
    return metrics_df.unpivot(
        INGEST_DATE_COL, list(features), "feature", "value"
    ).filter(is_finite(col("value")))


def _tally(feed: Feed, validated_df: DataFrame) -> DataFrame:
    timestamp = col(feed.time_utc)
    is_events = feed is EVENTS
    return validated_df.groupBy(
        INGEST_DATE_COL,
        is_clean().alias("clean"),
        timestamp.isNull().alias("no_time"),
        col(REJECT_REASON_COL).contains(ORPHAN_RULE).alias("orphan"),
        when(
            utc_date(timestamp) == col(INGEST_DATE_COL), utc_hour_of_day(timestamp)
        ).alias(HOUR_COL),
        (col("platform") if is_events else lit(None)).alias("platform"),
        (col("event_type") == "error" if is_events else lit(False)).alias("error"),
    ).count()


def _compute_hourly_profile_distance(
    event_counts_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each day's total variation distance from the median hourly profile of on-time events."""
    hourly_df = event_counts_df.groupBy(INGEST_DATE_COL, HOUR_COL).agg(
        F.sum("count").alias("count")
    )
    share = try_divide(
        "count", F.sum("count").over(Window.partitionBy(INGEST_DATE_COL))
    )
    return (
        fill_missing_days(hourly_df, days, **{HOUR_COL: range(HOURS_PER_DAY)})
        .withColumn("share", share)
        .withColumn("usual", median("share").over(Window.partitionBy(HOUR_COL)))
        .groupBy(INGEST_DATE_COL, lit("hourly_shape").alias("feature"))
        .agg((F.sum(F.abs(col("share") - col("usual"))) / 2).alias("value"))
    )
