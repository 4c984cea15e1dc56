"""Profile raw columns and find unmapped categorical values that cause rows to be rejected."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, struct, when

from feedsieve.columns import CLAIMED_DATE_COL, INGEST_DATE_COL, FEED_COL
from feedsieve.feeds import CUSTOMERS, EVENTS, ORDERS, FeedTables, Feed, union_feeds
from feedsieve.functions.categories import Vocabulary
from feedsieve.functions.numbers import sum_if
from feedsieve.functions.similarity import accepted_label, closest_label
from feedsieve.functions.text import normalize_text, is_missing, strip
from feedsieve.policy import Policy


def get_categorical_fields(policy: Policy) -> dict[str, tuple[Feed, str, Vocabulary]]:
    """Map each categorical field to its feed, column and vocabulary of allowed values."""
    return {
        "country": (CUSTOMERS, "country", policy.countries),
        "platform": (EVENTS, "platform", policy.platforms),
        "currency": (ORDERS, "currency", policy.currencies),
        "order_status": (ORDERS, "status", policy.order_statuses),
    }


def profile_columns(raw: FeedTables) -> DataFrame:
    """Profile each raw column: nulls, placeholders, padding, distinct count, max length and mode.

    Values are grouped and counted first, so the string checks run once per distinct value.
    """

    def count_values(feed: Feed, df: DataFrame) -> DataFrame:
        column_names = [*feed.columns, INGEST_DATE_COL]
        raw_values = df.select(
            *feed.columns, col(CLAIMED_DATE_COL).alias(INGEST_DATE_COL)
        )
        grouped = raw_values.unpivot([], column_names, "column_name", "cell").groupBy(
            "column_name", "cell"
        )
        zero_counts = df.sparkSession.range(1, numPartitions=1).select(
            explode(lit(column_names)), lit(None), lit(0)
        )
        return grouped.count().union(zero_counts)

    value, count = col("cell"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("order"), value))
    )
    return (
        union_feeds(raw, count_values)
        .groupBy(FEED_COL, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_if(value.isNull(), count).alias("null_count"),
            sum_if(value.isNotNull() & is_missing(value), count).alias("placeholders"),
            sum_if(strip(value) != value, count).alias("padded"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["cell"].alias("top_value"),
            coalesce(-most_frequent["order"], lit(0)).alias("top_count"),
        )
    )


def find_unmapped_values(raw: FeedTables, policy: Policy) -> DataFrame:
    """Return each out-of-vocabulary value with its row count and a suggested canonical value."""

    def find_unmapped_for_field(
        field: str, feed: Feed, column: str, vocabulary: Vocabulary
    ) -> DataFrame:
        value = col(column)
        accepted_match = accepted_label(col("match"), policy.similarity_threshold)
        return (
            raw[feed]
            .filter(vocabulary.canonical(value).isNull() & ~is_missing(value))
            .groupBy(lit(field).alias("field"), normalize_text(value).alias("spelling"))
            .agg(
                F.count("*").alias("row_count"),
                F.min(INGEST_DATE_COL).alias("first_day"),
                F.max(INGEST_DATE_COL).alias("last_day"),
            )
            .withColumn(
                "match", closest_label(col("spelling"), list(vocabulary.by_spelling))
            )
            .withColumn("score", col("match.score"))
            .withColumn("suggestion", vocabulary.canonical(accepted_match))
            .drop("match")
        )

    fields = get_categorical_fields(policy)
    return reduce(
        DataFrame.union,
        (find_unmapped_for_field(field, *fields[field]) for field in fields),
    )
