"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min

from feedsieve.analytics import sketches
from feedsieve.feeds import EVENTS
from feedsieve.operators.bloom import build_bloom_filter
from feedsieve.operators.days import get_spanning_days, day_array, on_days
from feedsieve.plans.ingest import Deliveries
from feedsieve.plans.store import Store
from feedsieve.queries.inputs import load_clean_events_and_days
from feedsieve.sources.day_table import DayTable
from feedsieve.sources.tables import read_feed


def approx_active_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct customers, sessions and events."""
    events_df, days = load_clean_events_and_days(spark, data_dir)
    path = f"{Store.at(spark, output_dir).root}/sketches/activity"
    table = DayTable(spark, path, sketches.ACTIVITY_SCHEMA, few_rows_per_day=True)
    table.replace(sketches.build_activity_sketches(events_df), days)
    return sketches.estimate_activity(table.read())


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and overall p50 and p95 of clean durations and amounts."""
    return sketches.estimate_percentiles(Deliveries.from_tables(spark, data_dir).clean)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters in raw event columns with unbounded cardinality."""
    unbounded_columns = [column for column in EVENTS.columns if column != "platform"]
    return sketches.estimate_frequent_values(
        read_feed(spark, data_dir, EVENTS), unbounded_columns
    )


def approx_replayed_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, new_days: int = 7
) -> DataFrame:
    """Write a Bloom filter of historical event IDs and flag likely replays in the latest days."""
    raw_df = read_feed(spark, data_dir, EVENTS)
    latest_days = get_spanning_days(raw_df)[-new_days:]
    ids_df = sketches.extract_event_ids(raw_df)
    is_new = on_days(latest_days)
    cutoff_date = array_min(day_array(latest_days))
    bloom_df = build_bloom_filter(ids_df.filter(~is_new), EVENTS.key).withColumn(
        "before", cutoff_date
    )
    path = f"{Store.at(spark, output_dir).root}/sketches/event_ids"
    bloom_table = DayTable(spark, path, bloom_df.schema, day="before")
    bloom_table.replace(bloom_df, latest_days[:1])
    return sketches.flag_replayed_ids(
        ids_df.filter(is_new), bloom_table.read(latest_days[:1])
    )
