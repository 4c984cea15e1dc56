"""Queries for row-level validation and the resulting clean and quarantine tables."""

from collections.abc import Callable
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from feedsieve.analytics.policies import diff_validation_outcomes
from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CLAIMED_DATE_COL,
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import (
    CUSTOMERS,
    EVENTS,
    FACT_FEEDS,
    FEEDS,
    ORDERS,
    Feed,
    is_orphan,
    union_feeds,
    union_feed_columns,
)
from feedsieve.functions.identifiers import is_valid_email
from feedsieve.functions.text import strip
from feedsieve.operators import rules
from feedsieve.operators.times import with_utc_time
from feedsieve.plans.ingest import Deliveries, validate
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.queries.inputs import ingest_all_feeds
from feedsieve.sources.day_table import DayTable
from feedsieve.sources.staging import write_scratch_table
from feedsieve.sources.tables import read_feed


def ingest_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantined customers to daily partitions and return their union."""
    return _ingest_feed(spark, data_dir, output_dir, CUSTOMERS)


def ingest_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantined events to daily partitions and return their union."""
    return _ingest_feed(spark, data_dir, output_dir, EVENTS)


def ingest_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantined orders to daily partitions and return their union."""
    return _ingest_feed(spark, data_dir, output_dir, ORDERS)


def ingest_with_freeform_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all feeds with lenient timestamp parsing and diff outcomes against strict parsing."""
    store = Store.at(spark, output_dir)
    lenient_deliveries = Deliveries.from_tables(
        spark, data_dir, policy=Policy(freeform_times=True)
    )
    store.ingest(lenient_deliveries)
    strict_deliveries = Deliveries.from_tables(spark, data_dir)
    return diff_validation_outcomes(
        strict_deliveries.judged, store.judged(days=lenient_deliveries.days)
    )


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with their validation results, without writing output."""
    return _validate_feed(spark, data_dir, CUSTOMERS)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with their validation results, without writing output."""
    return _validate_feed(spark, data_dir, EVENTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders with their validation results, without writing output."""
    return _validate_feed(spark, data_dir, ORDERS)


def tag_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every input row, including duplicates, with the row-level rules it fails."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    return union_feeds(
        deliveries.standardized,
        lambda feed, df: deliveries.judge(df, feed).select(
            ARRIVAL_NO_COL, INGEST_DATE_COL, REJECT_REASON_COL
        ),
    )


def split_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each deduplicated row with its ``destination``: clean or quarantine."""
    validated_df = union_feed_columns(
        Deliveries.from_tables(spark, data_dir).judged,
        ARRIVAL_NO_COL,
        INGEST_DATE_COL,
        REJECT_REASON_COL,
    )
    clean_df, quarantined_df = rules.split_quarantine(write_scratch_table(validated_df))
    return rules.union_clean_and_quarantined(
        clean_df.withColumn("destination", lit("clean")),
        quarantined_df.withColumn("destination", lit("quarantine")),
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deduplicated fact rows that reference a customer with no clean record on that day."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    flagged_by_feed = {
        feed: deliveries.mark_customers(deliveries.deduped[feed]) for feed in FACT_FEEDS
    }
    return union_feed_columns(
        flagged_by_feed,
        ARRIVAL_NO_COL,
        INGEST_DATE_COL,
        CUSTOMER_ID_COL,
        is_orphan().alias("is_orphan"),
    )


def check_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined when the claimed date must also match the ingest date."""
    deliveries = Deliveries.from_tables(
        spark, data_dir, policy=Policy(check_claimed_date=True)
    )
    claimed_date = strip(col(CLAIMED_DATE_COL)).alias(CLAIMED_DATE_COL)
    return rules.filter_quarantined_rows(
        union_feed_columns(
            deliveries.judged,
            ARRIVAL_NO_COL,
            INGEST_DATE_COL,
            claimed_date,
            REJECT_REASON_COL,
        )
    )


def validate_unrepaired_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all customer rules to the raw rows to expose data quality issues in the source."""
    raw_df = read_feed(spark, data_dir, CUSTOMERS)
    customers_df = with_utc_time(
        raw_df, CUSTOMERS.time, CUSTOMERS.time_utc, (MINYEAR, MAXYEAR)
    )
    customers_df = customers_df.withColumn("email_valid", is_valid_email(col("email")))
    validated_df = validate(
        customers_df, CUSTOMERS, policy=Policy(check_claimed_date=True)
    )
    return validated_df.select(ARRIVAL_NO_COL, INGEST_DATE_COL, REJECT_REASON_COL)


def sink_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all feeds and return daily row counts for the clean tables."""
    return _count_stored_rows(ingest_all_feeds(spark, data_dir, output_dir).clean)


def sink_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all feeds and return daily row counts for the quarantine tables."""
    return _count_stored_rows(ingest_all_feeds(spark, data_dir, output_dir).quarantine)


def union_clean_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all feeds and return the union of their clean and quarantine tables."""
    return union_feeds(
        ingest_all_feeds(spark, data_dir, output_dir).judged(),
        lambda feed, df: df.select(
            ARRIVAL_NO_COL,
            INGEST_DATE_COL,
            col(feed.key).alias("record_id"),
            REJECT_REASON_COL,
        ),
    )


def _ingest_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS, feed)
    store = Store.at(spark, output_dir)
    store.ingest(deliveries, feed)
    return store.judged(feed, days=deliveries.days)[feed].select(
        *feed.standard_columns, REJECT_REASON_COL
    )


def _validate_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    validated_df = Deliveries.from_tables(spark, data_dir, CUSTOMERS, feed).judged[feed]
    return validated_df.select(*feed.standard_columns, REJECT_REASON_COL)


def _count_stored_rows(get_table: Callable[[Feed], DayTable]) -> DataFrame:
    stored_df = union_feed_columns(
        {feed: get_table(feed).read() for feed in FEEDS}, INGEST_DATE_COL
    )
    return stored_df.groupBy(INGEST_DATE_COL, FEED_COL).agg(
        count("*").alias("row_count")
    )
