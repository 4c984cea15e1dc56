"""Reconciliation of stored metrics and reports against the underlying stored rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    first,
    get,
    isnull,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    to_json,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
)

from feedsieve.columns import INGEST_DATE_COL, FEED_COL
from feedsieve.feeds import (
    EVENTS,
    FEEDS,
    FeedTables,
    Feed,
    get_feed_names,
    union_feeds,
    union_feed_columns,
)
from feedsieve.functions.text import concat_matching_names
from feedsieve.metrics.daily import build_daily_metrics, get_feed_metric_names
from feedsieve.metrics.quality import DuplicateKeyIndex
from feedsieve.metrics.report import compute_validation_stats
from feedsieve.metrics.volumes import count_hourly_events
from feedsieve.operators.days import fill_missing_days
from feedsieve.operators.rules import filter_clean_rows
from feedsieve.session import materialize

_RELATIVE_TOLERANCE = 1e-6


def check_consistency(
    validated: FeedTables,
    daily_df: DataFrame,
    hourly_df: DataFrame,
    reports_df: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Check that stored metrics and reports match the rows of each feed on each of ``days``.

    Every metric is recomputed from the rows, including duplicates. ``daily_df`` may hold breakdowns
    as maps or as arrays of entries, and ``reports_df`` holds each ``document`` as a JSON string.
    The inputs are not modified.

    ``metrics_state`` and ``report_state`` are one of missing, repeated, unreadable (a report that
    is not a JSON object), differs or ok, and ``wrong_metrics`` lists the mismatched metrics.
    ``repeated_rows`` counts rows with a duplicate id. For events, ``wrong_hours`` counts the hours
    that are stored more than once or whose stored count differs from the clean event count.
    """
    duplicate_index = DuplicateKeyIndex(validated)
    expected_df = materialize(
        build_daily_metrics(validated, days, census=duplicate_index)
    )
    stats_df = compute_validation_stats(validated, days, census=duplicate_index)
    duplicates = {
        feed: df.limit(0) for feed, df in validated.items()
    } | duplicate_index.repeated_rows()
    by_day_and_feed = union_feed_columns(duplicates, INGEST_DATE_COL).groupBy(
        INGEST_DATE_COL, FEED_COL
    )
    duplicate_counts = by_day_and_feed.agg(F.count("*").alias("repeated_rows"))
    is_consistent = (
        (col("metrics_state") == "ok")
        & (col("report_state") == "ok")
        & (col("repeated_rows") + coalesce("wrong_hours", lit(0)) == 0)
    )
    return (
        _with_report_state(stats_df, reports_df)
        .join(
            fill_missing_days(duplicate_counts, days, feed=get_feed_names(FEEDS)),
            [INGEST_DATE_COL, FEED_COL],
        )
        .join(_check_daily_metrics(expected_df, daily_df), [INGEST_DATE_COL, FEED_COL])
        .join(
            _count_mismatched_hours(validated[EVENTS], hourly_df, days),
            [INGEST_DATE_COL, FEED_COL],
            "left",
        )
        .select(
            *(INGEST_DATE_COL, FEED_COL, "clean", "quarantine", "repeated_rows"),
            *("metrics_state", "wrong_metrics", "report_state", "wrong_hours"),
            is_consistent.alias("consistent"),
        )
    )


def _join_stored(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add each day's stored row count as ``copies``, and one of those rows as ``stored``."""
    stored_by_day = stored_df.groupBy(INGEST_DATE_COL).agg(
        F.count("*").alias("copies"), first(struct(*stored_df.columns)).alias("stored")
    )
    return df.join(stored_by_day, INGEST_DATE_COL, "left")


def _missing_or_repeated_state() -> Column:
    return when(isnull("copies"), "missing").when(col("copies") > 1, "repeated")


def _check_daily_metrics(expected_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    expected_dtypes = dict(expected_df.dtypes)
    stored_dtypes = dict(daily_df.dtypes)

    def is_mismatch(name: str) -> Column:
        expected, stored = col(name), col("stored")[name]
        if expected_dtypes[name].startswith("map"):
            stored_entries = (
                map_entries(stored) if stored_dtypes[name].startswith("map") else stored
            )
            expected, stored = (
                _sorted_entries(entries)
                for entries in (map_entries(expected), stored_entries)
            )
        matches = stored == expected
        if expected_dtypes[name] == "double":
            matches |= F.abs(stored - expected) <= _RELATIVE_TOLERANCE * F.abs(expected)
        return ~matches.eqNullSafe(True)

    def check_feed_metrics(feed: Feed, df: DataFrame) -> DataFrame:
        mismatches = concat_matching_names(
            {name: is_mismatch(name) for name in sorted(get_feed_metric_names(feed))},
            ",",
        )
        state = (
            _missing_or_repeated_state()
            .when(isnull("wrong_metrics"), "ok")
            .otherwise("differs")
        )
        checked_df = df.withColumn(
            "wrong_metrics", when(col("copies") == 1, mismatches)
        )
        return checked_df.select(
            INGEST_DATE_COL, state.alias("metrics_state"), "wrong_metrics"
        )

    return union_feeds(
        dict.fromkeys(FEEDS, _join_stored(expected_df, daily_df)), check_feed_metrics
    )


def _with_report_state(stats_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    # The parser stops after one value, so wrap the document in an array to detect trailing content.
    json_array = try_parse_json(concat(lit("["), "stored.document", lit("]")))
    values = json_array.try_cast("array<variant>")
    sections = when(size(values) == 1, _parse_json_object(get(values, 0)))

    def get_field(name: str) -> Column:
        return try_element_at("section", lit(name))

    # Compare as JSON text so that a number does not match a string of the same digits.
    reasons = transform_values(
        _parse_json_object(get_field("by_reason")), lambda _, count: to_json(count)
    )
    matches = _sorted_entries(map_entries(reasons)) == _sorted_entries(
        map_entries("by_reason")
    )
    for name in ("total", "clean", "quarantine"):
        matches &= to_json(get_field(name)) == col(name).cast("string")
    state = (
        _missing_or_repeated_state()
        .when(isnull("sections"), "unreadable")
        .when(matches, "ok")
    )
    return (
        _join_stored(stats_df, reports_df)
        .withColumn("sections", sections)
        .withColumn("section", _parse_json_object(try_element_at("sections", FEED_COL)))
        .withColumn("report_state", state.otherwise("differs"))
    )


def _parse_json_object(value: Column) -> Column:
    """Cast a JSON object to a map, returning null for any other value."""
    return value.try_cast("map<string, variant>")


def _sorted_entries(entries: Column) -> Column:
    return sort_array(entries.cast("array<struct<name: string, count: string>>"))


def _count_mismatched_hours(
    events_df: DataFrame, hourly_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    join_keys = [INGEST_DATE_COL, "hour_utc"]
    expected_df = count_hourly_events(
        filter_clean_rows(events_df).dropna(subset=EVENTS.time_utc)
    )
    stored_df = hourly_df.groupBy(*join_keys).agg(
        F.count("*").alias("copies"), F.max("event_count").alias("said")
    )
    is_mismatch = (col("copies") > 1) | (col("said") != col("event_count"))
    mismatch_counts = (
        expected_df.join(stored_df, join_keys, "full")
        .fillna(0)
        .groupBy(INGEST_DATE_COL, lit(EVENTS.name).alias(FEED_COL))
        .agg(count_if(is_mismatch).alias("wrong_hours"))
    )
    return fill_missing_days(mismatch_counts, days, feed=[EVENTS.name])
