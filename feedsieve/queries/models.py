"""Queries that fit baseline models and evaluate them on holdout data where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsieve.analytics.coverage import count_on_time_events_by_hour
from feedsieve.columns import ARRIVAL_NO_COL
from feedsieve.feeds import EVENTS, ORDERS
from feedsieve.metrics.volumes import stack_measures
from feedsieve.models.anomalies import build_daily_features, score_days
from feedsieve.models.durations import predict_durations
from feedsieve.models.forecast import forecast_hours
from feedsieve.models.outliers import compute_sigma_clip_bounds
from feedsieve.models.platforms import predict_platforms
from feedsieve.operators.days import in_last_days
from feedsieve.plans.ingest import Deliveries
from feedsieve.queries.inputs import load_clean_events_and_days


def clipped_numeric_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped bounds for durations by event type and amounts by currency."""
    clean_by_feed = Deliveries.from_tables(spark, data_dir).clean
    measures_df = stack_measures(
        clean_by_feed, {EVENTS: "event_type", ORDERS: "currency"}
    )
    return compute_sigma_clip_bounds(measures_df, ["measure", "segment"])


def forecast_hourly_events(
    spark: SparkSession, data_dir: str, test_days: int = 7
) -> DataFrame:
    """Return actual and forecast hourly on-time event counts for the last ``test_days`` days."""
    events_df, days = load_clean_events_and_days(spark, data_dir)
    return forecast_hours(
        count_on_time_events_by_hour(events_df, days), in_last_days(days, test_days)
    )


def impute_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing event platforms.

    One in five labeled events is held out of training and also scored, so that prediction
    accuracy can be measured from the result.
    """
    deliveries = Deliveries.from_tables(spark, data_dir, EVENTS)
    platforms = deliveries.policy.platforms.values
    is_holdout = col(ARRIVAL_NO_COL) % 5 == 0
    return predict_platforms(deliveries.deduped[EVENTS], platforms, is_holdout)


def learn_expected_duration(
    spark: SparkSession, data_dir: str, test_days: int = 7
) -> DataFrame:
    """Compare durations in the last ``test_days`` days with the baseline for similar events."""
    events_df, days = load_clean_events_and_days(spark, data_dir)
    return predict_durations(events_df, in_last_days(days, test_days))


def score_anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day for anomalies in volume, errors, audience, amounts and hourly distribution."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    days = deliveries.days
    platforms = deliveries.policy.platforms.values
    with deliveries.staged() as validated_by_feed:
        return score_days(build_daily_features(validated_by_feed, days, platforms))
