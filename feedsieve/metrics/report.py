"""Daily validation report: clean, quarantined, reject reason and duplicate counts per feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    first,
    lit,
    map_from_arrays,
    struct,
    when,
)

from feedsieve.columns import INGEST_DATE_COL, FEED_COL, REJECT_REASON_COL
from feedsieve.feeds import (
    CUSTOMERS,
    EVENTS,
    FEEDS,
    ORDERS,
    FeedTables,
    Feed,
    get_feed_names,
)
from feedsieve.functions.numbers import sum_if
from feedsieve.metrics.quality import DuplicateKeyIndex, compute_duplicate_rates
from feedsieve.metrics.volumes import counts_as_map, count_rows_by_reason
from feedsieve.operators.days import fill_missing_days
from feedsieve.operators.rules import is_clean
from feedsieve.session import create_empty_df

# Report field names for each feed's full-row duplicate and duplicate id counts.
_DUPLICATE_ENTRIES = {
    CUSTOMERS: ("full_row_dupes_rows_involved", "customer_id_dupes_rows_involved"),
    EVENTS: ("full_row", "event_id"),
    ORDERS: ("full_row", "order_id"),
}
_ROW_ENTRIES = ("total", "clean", "quarantine")
_DUPLICATES_SCHEMA = f"{INGEST_DATE_COL} date, {FEED_COL} string, row_duplicates bigint, keyed_duplicates bigint"

REPORT_SCHEMA = f"{INGEST_DATE_COL} date, " + ", ".join(
    f"{feed.name} struct<total: bigint, clean: bigint, quarantine: bigint, "
    f"by_reason: map<string, bigint>, duplicates: struct<{row_field}: bigint, {id_field}: bigint>>"
    for feed, (row_field, id_field) in _DUPLICATE_ENTRIES.items()
)


def compute_validation_stats(
    validated_tables: FeedTables,
    days: Sequence[date],
    *,
    census: DuplicateKeyIndex | None = None,
) -> DataFrame:
    """Compute row counts, ``by_reason`` and both duplicate counts per day and feed.

    Pass ``census`` to share a duplicate key index with other outputs. It must cover the same rows.
    """
    census = census or DuplicateKeyIndex(validated_tables)
    counts_df = census.single_counts()
    duplicate_tables = census.repeated_rows()
    row_count = col("row_count")
    duplicate_counts_df = create_empty_df(counts_df.sparkSession, _DUPLICATES_SCHEMA)
    if duplicate_tables:
        combined_df = counts_df.unionByName(count_rows_by_reason(duplicate_tables))
        counts_df = combined_df.groupBy(
            INGEST_DATE_COL, FEED_COL, REJECT_REASON_COL
        ).agg(F.sum(row_count).alias("row_count"))
        duplicate_counts_df = compute_duplicate_rates(duplicate_tables).select(
            *duplicate_counts_df.columns
        )
    stats_df = (
        counts_df.groupBy(INGEST_DATE_COL, FEED_COL)
        .agg(
            F.sum(row_count).alias("total"),
            sum_if(is_clean(), row_count).alias("clean"),
            sum_if(~is_clean(), row_count).alias("quarantine"),
            counts_as_map(REJECT_REASON_COL, "row_count").alias("by_reason"),
        )
        .join(duplicate_counts_df, [INGEST_DATE_COL, FEED_COL], "left")
    )
    filled_df = fill_missing_days(stats_df, days, feed=get_feed_names(validated_tables))
    return filled_df.withColumn("by_reason", coalesce("by_reason", create_map()))


def build_report_documents(stats_df: DataFrame) -> DataFrame:
    """Pivot ``compute_validation_stats`` output for all three feeds into one document per day."""

    def build_section(feed: Feed) -> Column:
        row_field, id_field = _DUPLICATE_ENTRIES[feed]
        duplicates = struct(
            col("row_duplicates").alias(row_field),
            col("keyed_duplicates").alias(id_field),
        )
        metrics = struct(*_ROW_ENTRIES, "by_reason", duplicates.alias("duplicates"))
        return first(when(col(FEED_COL) == feed.name, metrics), ignorenulls=True)

    return stats_df.groupBy(INGEST_DATE_COL).agg(
        *(build_section(feed).alias(feed.name) for feed in FEEDS)
    )


def flatten_report_documents(documents_df: DataFrame) -> DataFrame:
    """Flatten documents to one row per day, feed, ``section`` and ``entry``."""

    def struct_to_map(metrics: Column, fields: Sequence[str]) -> Column:
        return map_from_arrays(
            lit(list(fields)), array(*(metrics[field] for field in fields))
        )

    def build_sections(feed: Feed) -> Column:
        metrics = col(feed.name)
        return map_from_arrays(
            lit(["rows", "by_reason", "duplicates"]),
            array(
                struct_to_map(metrics, _ROW_ENTRIES),
                metrics["by_reason"],
                struct_to_map(metrics["duplicates"], _DUPLICATE_ENTRIES[feed]),
            ),
        )

    sections_by_feed = map_from_arrays(
        lit(get_feed_names(FEEDS)), array(*map(build_sections, FEEDS))
    )
    return (
        documents_df.select(
            INGEST_DATE_COL, explode(sections_by_feed).alias(FEED_COL, "sections")
        )
        .select(
            INGEST_DATE_COL, FEED_COL, explode("sections").alias("section", "entries")
        )
        .select(
            INGEST_DATE_COL,
            FEED_COL,
            "section",
            explode("entries").alias("entry", "row_count"),
        )
    )
