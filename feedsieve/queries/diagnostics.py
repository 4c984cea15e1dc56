"""Queries for data quality root causes and trends."""

from pyspark.sql import DataFrame, SparkSession

from feedsieve.analytics import quarantine, trends
from feedsieve.metrics.volumes import count_rows_by_category
from feedsieve.plans.ingest import Deliveries


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's rules by the number of rows they reject, in total and as the only failure."""
    return quarantine.rank_rule_failures(Deliveries.from_tables(spark, data_dir).judged)


def quarantine_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's daily quarantine rate against its recent baseline, with the top failing rule."""
    return quarantine.detect_rate_spikes(Deliveries.from_tables(spark, data_dir).judged)


def top_quarantined_customers(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the customers with the most quarantined events and orders each day."""
    return quarantine.get_top_quarantined_customers(
        Deliveries.from_tables(spark, data_dir).judged, top_n
    )


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orphaned facts by root cause: a quarantined, skipped or unknown customer."""
    return quarantine.classify_orphans(Deliveries.from_tables(spark, data_dir).judged)


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of quarantined rows for each feed and reject reason."""
    return quarantine.sample_for_review(
        Deliveries.from_tables(spark, data_dir).judged, sample_size, seed
    )


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, quarantine rate and active customers per feed by week, month and overall."""
    return trends.roll_up_quality(Deliveries.from_tables(spark, data_dir).judged)


def segment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50 and p95 of duration by platform and amount by currency, daily and overall."""
    return trends.compute_percentiles_by_segment(
        Deliveries.from_tables(spark, data_dir).clean
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival lag, in days late or early, of each day's clean facts."""
    return trends.compute_arrival_lag(Deliveries.from_tables(spark, data_dir).clean)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the type, platform and status distributions against the prior week."""
    return trends.compute_category_drift(
        count_rows_by_category(Deliveries.from_tables(spark, data_dir).clean)
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and four-week active customers, and new ones, in clean events and orders."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    days = deliveries.days
    return trends.count_rolling_active_customers(deliveries.clean, days)
