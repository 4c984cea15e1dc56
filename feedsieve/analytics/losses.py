"""Audit and reconcile the rows dropped by deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from feedsieve.columns import ARRIVAL_NO_COL, INGEST_DATE_COL
from feedsieve.feeds import FeedTables, Feed, get_feed_names, union_feeds
from feedsieve.functions.text import is_missing
from feedsieve.metrics.quality import get_value_columns
from feedsieve.metrics.volumes import row_count_aggregates
from feedsieve.operators.days import fill_missing_days
from feedsieve.operators.dedupe import deduplicate_rows, explain_dropped_duplicates
from feedsieve.plans.ingest import Deliveries, dedupe


def group_exact_duplicates(standardized: FeedTables) -> DataFrame:
    """Collapse identical rows into one, with its last ``arrival_no``, record id and ``copies``."""

    def count_copies(feed: Feed, df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_rows(df, [INGEST_DATE_COL, *get_value_columns(df)])
        return deduplicated.select(
            ARRIVAL_NO_COL, INGEST_DATE_COL, col(feed.key).alias("record_id"), "copies"
        )

    return union_feeds(standardized, count_copies)


def audit_dedupe(standardized: FeedTables) -> DataFrame:
    """Return each dropped duplicate with the row kept instead and the deciding criterion."""

    def get_dropped_duplicates(feed: Feed, df: DataFrame) -> DataFrame:
        return explain_dropped_duplicates(
            df, [feed.key, INGEST_DATE_COL], feed.preferences()
        ).select(
            ARRIVAL_NO_COL,
            INGEST_DATE_COL,
            col(feed.key).alias("record_id"),
            "winner_arrival_no",
            "decided_by",
        )

    return union_feeds(standardized, get_dropped_duplicates)


def validate_keyless_rows(deliveries: Deliveries) -> FeedTables:
    """Validate every standardized row that has no record id, without deduplicating first."""
    return {
        feed: deliveries.judge(df.filter(is_missing(col(feed.key))), feed)
        for feed, df in deliveries.standardized.items()
    }


def flag_dropped_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``lost_in_dedupe`` flag. Joining on the unique arrival number avoids key skew."""
    retained = dedupe(df, feed).select(
        INGEST_DATE_COL, ARRIVAL_NO_COL, lit(False).alias("lost_in_dedupe")
    )
    return df.join(retained, [INGEST_DATE_COL, ARRIVAL_NO_COL], "left").fillna(
        {"lost_in_dedupe": True}
    )


def reconcile(deliveries: Deliveries) -> DataFrame:
    """Break down raw row counts into dropped, quarantined and clean, per day and feed."""

    def reconcile_feed(feed: Feed, validated: DataFrame) -> DataFrame:
        keyless_count = count_if(is_missing(col(feed.key)))
        raw_counts = (
            deliveries.standardized[feed]
            .groupBy(INGEST_DATE_COL)
            .agg(count("*").alias("raw_rows"), keyless_count.alias("raw_keyless"))
        )
        retained_counts = validated.groupBy(INGEST_DATE_COL).agg(
            *row_count_aggregates(), keyless_count.alias("kept_keyless")
        )
        dropped_keyless = col("raw_keyless") - col("kept_keyless")
        return raw_counts.join(retained_counts, INGEST_DATE_COL).select(
            INGEST_DATE_COL,
            "raw_rows",
            dropped_keyless.alias("dropped_keyless"),
            (col("raw_rows") - col("total") - dropped_keyless).alias(
                "dropped_duplicates"
            ),
            "quarantine",
            "clean",
        )

    validated = deliveries.judged
    return fill_missing_days(
        union_feeds(validated, reconcile_feed),
        deliveries.days,
        feed=get_feed_names(validated),
    )
