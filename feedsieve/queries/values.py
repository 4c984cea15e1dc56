"""Queries that standardize and profile raw values. No deduplication is applied."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from feedsieve.analytics.profiling import (
    get_categorical_fields,
    profile_columns,
    find_unmapped_values,
)
from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CLAIMED_DATE_COL,
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    FEED_COL,
)
from feedsieve.feeds import (
    CUSTOMERS,
    EVENTS,
    FACT_FEEDS,
    ORDERS,
    Feed,
    union_feeds,
    union_feed_columns,
)
from feedsieve.functions.identifiers import extract_customer_id
from feedsieve.functions.similarity import accepted_label, closest_label
from feedsieve.functions.text import normalize_text, is_missing, concat_matching_names
from feedsieve.metrics.volumes import MEASURES
from feedsieve.operators.times import PRECISION, recover_times, with_utc_time
from feedsieve.plans.ingest import Deliveries
from feedsieve.policy import Policy
from feedsieve.sources.tables import read_feed

_TEXT_FIELDS = {
    CUSTOMERS: ["email"],
    EVENTS: ["event_id", "event_type", "session_id"],
    ORDERS: ["order_id"],
}


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trimmed free-text and ID value with a missing-value flag."""
    values_df = union_feeds(
        Deliveries.from_tables(spark, data_dir).standardized,
        lambda feed, df: df.unpivot(
            ARRIVAL_NO_COL, _TEXT_FIELDS[feed], "field", "text_value"
        ),
    )
    missing_flag = is_missing(col("text_value")).alias("is_missing")
    return values_df.select("field", ARRIVAL_NO_COL, "text_value", missing_flag)


def flag_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw row's null, blank or placeholder columns, or null if there are none."""

    def list_missing_columns(feed: Feed, df: DataFrame) -> DataFrame:
        missing_columns = concat_matching_names(
            {name: is_missing(col(name)) for name in feed.columns}, ","
        )
        return df.select(ARRIVAL_NO_COL, missing_columns.alias("missing_columns"))

    return union_feeds(
        Deliveries.from_tables(spark, data_dir).raw, list_missing_columns
    )


def flag_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row's trimmed email and whether its format is valid."""
    customers_df = Deliveries.from_tables(spark, data_dir, CUSTOMERS).standardized[
        CUSTOMERS
    ]
    return customers_df.select(ARRIVAL_NO_COL, "email", "email_valid")


def standardize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's canonical customer ID and whether the raw value was repaired."""
    raw_ids_df = union_feed_columns(
        Deliveries.from_tables(spark, data_dir).raw,
        ARRIVAL_NO_COL,
        col(CUSTOMER_ID_COL).alias("cell"),
    )
    is_repaired = coalesce(col(CUSTOMER_ID_COL) != col("cell"), lit(False))
    standardized_df = raw_ids_df.withColumn(
        CUSTOMER_ID_COL, extract_customer_id(col("cell"))
    )
    return standardized_df.select(
        FEED_COL, ARRIVAL_NO_COL, CUSTOMER_ID_COL, is_repaired.alias("repaired")
    )


def standardize_categories(
    spark: SparkSession, data_dir: str, policy: Policy | None = None
) -> DataFrame:
    """Map country, platform, currency and order status to canonical values, or null if unknown."""
    field_dfs = [
        _standardize_category(spark, data_dir, field, policy).select(
            lit(field).alias("field"), ARRIVAL_NO_COL, "canonical"
        )
        for field in get_categorical_fields(policy or Policy())
    ]
    return reduce(DataFrame.union, field_dfs)


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and canonical country for each row."""
    return _standardize_category(spark, data_dir, "country")


def standardize_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and canonical platform for each row."""
    return _standardize_category(spark, data_dir, "platform")


def standardize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and canonical currency for each row."""
    return _standardize_category(spark, data_dir, "currency")


def standardize_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and canonical order status for each row."""
    return _standardize_category(spark, data_dir, "order_status")


def fuzzy_standardize_status(
    spark: SparkSession, data_dir: str, policy: Policy | None = None
) -> DataFrame:
    """Fuzzy-match each customer status to the policy's labels and include the best score."""
    policy = policy or Policy()
    best_match = closest_label(normalize_text(col("status")), policy.customer_statuses)
    status = accepted_label(col("match"), policy.similarity_threshold)
    matched_df = read_feed(spark, data_dir, CUSTOMERS).withColumn("match", best_match)
    return matched_df.select(ARRIVAL_NO_COL, status.alias("status"), "match.score")


def standardize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's timestamp to UTC, returning null if no declared format matches."""
    return _parse_timestamps(spark, data_dir).select(
        FEED_COL, ARRIVAL_NO_COL, "time_utc"
    )


def parse_freeform_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamp strings that fail strict parsing, with their lenient parse results."""
    is_unparsed = isnull("time_utc") & ~is_missing(col("time_text"))
    # Drop rows by exploding null, since filter pushdown would evaluate the parser twice.
    unparsed_text = explode(when(is_unparsed, array("time_text")))
    unparsed_df = _parse_timestamps(spark, data_dir).withColumn(
        "time_text", unparsed_text
    )
    recovered_df = recover_times(unparsed_df, "time_text", "time_utc", Policy().years)
    return recovered_df.select(
        FEED_COL, ARRIVAL_NO_COL, INGEST_DATE_COL, "time_text", "time_utc", PRECISION
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast durations and amounts to numbers, returning null for unparseable values."""
    numeric_df = union_feeds(
        Deliveries.from_tables(spark, data_dir, *FACT_FEEDS).standardized,
        lambda feed, df: df.unpivot(ARRIVAL_NO_COL, MEASURES[feed], "field", "number"),
    )
    return numeric_df.select("field", ARRIVAL_NO_COL, "number")


def stamp_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ingest date alongside the date claimed by the source."""
    return union_feed_columns(
        Deliveries.from_tables(spark, data_dir).raw,
        ARRIVAL_NO_COL,
        INGEST_DATE_COL,
        CLAIMED_DATE_COL,
    )


def suggest_synonyms(
    spark: SparkSession, data_dir: str, policy: Policy | None = None
) -> DataFrame:
    """Return unmapped category values with their impact and suggested canonical values."""
    return find_unmapped_values(
        Deliveries.from_tables(spark, data_dir).raw, policy or Policy()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's nulls, placeholders, padding, distinct values and mode."""
    return profile_columns(Deliveries.from_tables(spark, data_dir).raw)


def _standardize_category(
    spark: SparkSession, data_dir: str, field: str, policy: Policy | None = None
) -> DataFrame:
    feed, column, vocabulary = get_categorical_fields(policy or Policy())[field]
    raw_value = col(column)
    return read_feed(spark, data_dir, feed).select(
        ARRIVAL_NO_COL,
        raw_value.alias("cell"),
        vocabulary.canonical(raw_value).alias("canonical"),
    )


def _parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_timestamps_df = union_feeds(
        Deliveries.from_tables(spark, data_dir).raw,
        lambda feed, df: df.select(
            ARRIVAL_NO_COL, INGEST_DATE_COL, col(feed.time).alias("time_text")
        ),
    )
    return with_utc_time(raw_timestamps_df, "time_text", "time_utc", Policy().years)
