"""Volume metrics: row counts by feed, category and validation result."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from feedsieve.columns import (
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import (
    EVENTS,
    ORDERS,
    FeedTables,
    Feed,
    union_feeds,
    union_feed_columns,
)
from feedsieve.functions.numbers import as_double, safe_divide
from feedsieve.functions.timestamps import epoch_hour, epoch_hour_to_timestamp
from feedsieve.operators.rules import is_clean, filter_quarantined_rows

HOURLY_SCHEMA = f"{INGEST_DATE_COL} date, hour_utc timestamp, event_count bigint"

BREAKDOWNS = {EVENTS: ("event_type", "platform"), ORDERS: ("status",)}
BREAKDOWN_NAMES = tuple(
    f"{feed.name}_by_{column}"
    for feed, columns in BREAKDOWNS.items()
    for column in columns
)

MEASURES = {EVENTS: "duration_ms", ORDERS: "amount"}

NULL_CATEGORY = "NULL"


def count_hourly_events(clean_events_df: DataFrame) -> DataFrame:
    """Count events per ingest date and UTC hour. Late-arriving events keep their ingest date."""
    hour = epoch_hour_to_timestamp(epoch_hour(col(EVENTS.time_utc))).alias("hour_utc")
    return clean_events_df.groupBy(INGEST_DATE_COL, hour).agg(
        count("*").alias("event_count")
    )


def row_count_aggregates() -> list[Column]:
    """Return the ``total``, ``clean`` and ``quarantine`` aggregates for validated rows."""
    return [
        count("*").alias("total"),
        count_if(is_clean()).alias("clean"),
        count(REJECT_REASON_COL).alias("quarantine"),
    ]


def quarantine_rate() -> Column:
    """Return an aggregate for the fraction of validated rows that are quarantined."""
    return safe_divide(count(REJECT_REASON_COL), count("*")).alias("quarantine_rate")


def active_customer_count() -> Column:
    """Return an aggregate that counts distinct customers in rows that passed validation."""
    return count_distinct(when(is_clean(), col(CUSTOMER_ID_COL))).alias(
        "active_customers"
    )


def counts_as_map(key_col: str, count_col: str) -> Column:
    """Aggregate keys and counts into a map ordered by descending count, skipping null keys."""
    entry = when(
        isnotnull(key_col), struct((-col(count_col)).alias("order"), key_col, count_col)
    )
    entries = sort_array(collect_list(entry))
    return map_from_arrays(entries[key_col], entries[count_col])


def count_rows_by_feed(validated_tables: FeedTables) -> DataFrame:
    """Count total, clean and quarantined rows, with the quarantine rate, per non-empty day and feed."""
    results_df = union_feed_columns(
        validated_tables, INGEST_DATE_COL, REJECT_REASON_COL
    )
    return results_df.groupBy(INGEST_DATE_COL, FEED_COL).agg(
        *row_count_aggregates(), quarantine_rate()
    )


def count_rows_by_reason(validated_tables: FeedTables) -> DataFrame:
    """Count rows per day, feed and full ``reject_reason`` string, which is null for clean rows."""
    results_df = union_feed_columns(
        validated_tables, INGEST_DATE_COL, REJECT_REASON_COL
    )
    return results_df.groupBy(INGEST_DATE_COL, FEED_COL, REJECT_REASON_COL).agg(
        count("*").alias("row_count")
    )


def count_quarantined_by_reason(validated_tables: FeedTables) -> DataFrame:
    """Count quarantined rows per day, feed and full ``reject_reason`` string."""
    return filter_quarantined_rows(count_rows_by_reason(validated_tables))


def compute_feed_quality_metrics(validated_tables: FeedTables) -> DataFrame:
    """Compute the main data quality metrics for each day and feed that has rows."""
    combined_df = union_feeds(
        validated_tables,
        lambda feed, df: df.select(
            INGEST_DATE_COL,
            CUSTOMER_ID_COL,
            REJECT_REASON_COL,
            isnull(feed.time_utc).alias("no_time"),
        ),
    )
    return combined_df.groupBy(INGEST_DATE_COL, FEED_COL).agg(
        *row_count_aggregates(),
        quarantine_rate(),
        safe_divide(count_if("no_time"), count("*")).alias("invalid_time_rate"),
        count_distinct(REJECT_REASON_COL).alias("distinct_reasons"),
        active_customer_count(),
    )


def count_rows_by_category(clean_tables: FeedTables) -> DataFrame:
    """Count rows per day, ``breakdown`` and ``category`` in a single pass over each feed.

    Breakdown columns missing from a table are skipped.
    """

    def explode_categories(feed: Feed, df: DataFrame) -> DataFrame:
        present_columns = [
            column for column in BREAKDOWNS[feed] if column in df.columns
        ]
        breakdown_names = lit(
            [f"{feed.name}_by_{column}" for column in present_columns]
        )
        category_map = map_from_arrays(breakdown_names, array(*present_columns)).cast(
            "map<string, string>"
        )
        return df.select(
            INGEST_DATE_COL, explode(category_map).alias("breakdown", "category")
        )

    category = coalesce("category", lit(NULL_CATEGORY)).alias("category")
    categories_df = union_feeds(
        {feed: clean_tables[feed] for feed in BREAKDOWNS if feed in clean_tables},
        explode_categories,
    )
    return categories_df.groupBy(INGEST_DATE_COL, "breakdown", category).agg(
        count("*").alias("row_count")
    )


def stack_measures(
    clean_tables: FeedTables, segment_columns: Mapping[Feed, str] | None = None
) -> DataFrame:
    """Stack durations and amounts in long format: ingest date, ``measure`` and ``value``.

    ``segment_columns`` maps each feed to a column to include as ``segment``.
    """

    def select_measure(feed: Feed, measure: str) -> DataFrame:
        value = col(measure) if measure in clean_tables[feed].columns else lit(None)
        segment = (
            [col(segment_columns[feed]).alias("segment")] if segment_columns else []
        )
        return clean_tables[feed].select(
            INGEST_DATE_COL,
            lit(measure).alias("measure"),
            *segment,
            as_double(value).alias("value"),
        )

    return reduce(
        DataFrame.union,
        (select_measure(*feed_measure) for feed_measure in MEASURES.items()),
    )
