"""Null, duplicate and orphan rates per day and feed."""

import threading
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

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
    ORDERS,
    FeedTables,
    Feed,
    union_feeds,
    union_feed_columns,
)
from feedsieve.functions.numbers import safe_divide, sum_if
from feedsieve.functions.text import is_missing, strip
from feedsieve.operators.days import fill_missing_days
from feedsieve.operators.lookup import lookup_join
from feedsieve.operators.parents import HAS_PARENT
from feedsieve.session import materialize

NULL_CHECK_COLUMNS = {
    CUSTOMERS: ("email", "country", CUSTOMERS.time_utc),
    EVENTS: (EVENTS.time_utc,),
    ORDERS: ("amount", "currency", ORDERS.time_utc),
}


def get_value_columns(df: DataFrame) -> list[str]:
    """Return the columns used to compare rows, excluding the ingest date and pipeline metadata."""
    return [
        name
        for name in df.columns
        if name
        not in (INGEST_DATE_COL, ARRIVAL_NO_COL, CLAIMED_DATE_COL, REJECT_REASON_COL)
    ]


def compute_null_rates(
    tables: FeedTables,
    days: Sequence[date],
    columns: Mapping[Feed, Sequence[str]] = NULL_CHECK_COLUMNS,
) -> DataFrame:
    """Compute ``total``, ``null_count`` and ``null_rate`` of ``columns`` for each of ``days``."""

    def count_nulls(feed: Feed, df: DataFrame) -> DataFrame:
        null_counts = [
            count_if(isnull(column)).alias(column) for column in columns[feed]
        ]
        counts_df = fill_missing_days(
            df.groupBy(INGEST_DATE_COL).agg(count("*").alias("total"), *null_counts),
            days,
        )
        return counts_df.unpivot(
            [INGEST_DATE_COL, "total"], list(columns[feed]), "column_name", "null_count"
        )

    null_rate = safe_divide("null_count", "total").alias("null_rate")
    counts_df = union_feeds(tables, count_nulls)
    return counts_df.select(
        INGEST_DATE_COL, FEED_COL, "column_name", "total", "null_count", null_rate
    )


def compute_duplicate_rates(tables: FeedTables) -> DataFrame:
    """Compute counts and rates of duplicate record ids and full-row duplicates per day and feed.

    Every occurrence is counted and nulls compare equal; ``keyed_duplicates`` excludes null and
    empty ids. Identical rows share an id, so per-id counts are rolled up from full-row counts.
    """

    def count_rows_per_id(feed: Feed, df: DataFrame) -> DataFrame:
        copies, key = col("_copies"), col(feed.key)
        has_key = strip(key) != "" if feed.is_fact else ~is_missing(key)
        return (
            df.groupBy(INGEST_DATE_COL, *get_value_columns(df))
            .agg(count("*").alias("_copies"))
            .groupBy(INGEST_DATE_COL, key)
            .agg(
                F.sum(copies).alias("rows"),
                sum_if(copies > 1, copies).alias("identical"),
            )
            .select(INGEST_DATE_COL, has_key.alias("keyed"), "rows", "identical")
        )

    row_count = col("rows")
    return (
        union_feeds(tables, count_rows_per_id)
        .groupBy(INGEST_DATE_COL, FEED_COL)
        .agg(
            F.sum(row_count).alias("raw_rows"),
            sum_if(row_count > 1, row_count).alias("id_duplicates"),
            sum_if((row_count > 1) & col("keyed"), row_count).alias("keyed_duplicates"),
            F.sum("identical").alias("row_duplicates"),
        )
        .withColumn("id_duplicate_rate", safe_divide("id_duplicates", "raw_rows"))
        .withColumn("row_duplicate_rate", safe_divide("row_duplicates", "raw_rows"))
    )


class DuplicateKeyIndex:
    """Thread-safe index of validated rows whose record id is duplicated within a day.

    Built lazily from a single count per day and id that reads only a few columns. Full rows are
    re-read only for duplicate ids. Null ids compare equal.
    """

    def __init__(self, validated_tables: FeedTables):
        self._judged = validated_tables
        self._counting = threading.Lock()
        self._counted: tuple[DataFrame, FeedTables] | None = None

    def single_counts(self) -> DataFrame:
        """Return the ``row_count`` of rows with a unique id, per day, feed and reject reason."""
        return self._count()[0]

    def repeated_rows(self) -> FeedTables:
        """Return the rows with duplicate ids, omitting feeds that have none."""
        return self._count()[1]

    def _count(self) -> tuple[DataFrame, FeedTables]:
        with self._counting:
            if self._counted is None:
                counts_df = materialize(union_feeds(self._judged, self._tally))
                duplicate_keys_df = counts_df.dropna(subset="_repeated")
                feed_names = {
                    name
                    for (name,) in duplicate_keys_df.select(FEED_COL)
                    .distinct()
                    .collect()
                }
                feeds = [feed for feed in self._judged if feed.name in feed_names]
                unique_counts_df = counts_df.filter(isnull("_repeated")).drop(
                    "_repeated"
                )
                self._counted = unique_counts_df, {
                    feed: self._rows_of(feed, duplicate_keys_df) for feed in feeds
                }
            return self._counted

    @staticmethod
    def _tally(feed: Feed, df: DataFrame) -> DataFrame:
        is_unique = col("copies") == 1
        return (
            df.groupBy(col(feed.key).alias("id"), INGEST_DATE_COL)
            .agg(
                count("*").alias("copies"),
                first(REJECT_REASON_COL).alias(REJECT_REASON_COL),
            )
            .groupBy(
                INGEST_DATE_COL,
                when(is_unique, col(REJECT_REASON_COL)).alias(REJECT_REASON_COL),
                when(~is_unique, struct("id")).alias("_repeated"),
            )
            .agg(count("*").alias("row_count"))
        )

    def _rows_of(self, feed: Feed, duplicate_keys_df: DataFrame) -> DataFrame:
        join_keys = [INGEST_DATE_COL, "_repeated"]
        df = self._judged[feed].withColumn(
            "_repeated", struct(col(feed.key).alias("id"))
        )
        ids_df = duplicate_keys_df.filter(col(FEED_COL) == feed.name).select(*join_keys)
        spread_by = (
            ARRIVAL_NO_COL if ARRIVAL_NO_COL in df.columns else spark_partition_id()
        )
        return lookup_join(df, ids_df, join_keys, how="semi", spread_by=spread_by).drop(
            "_repeated"
        )


def compute_duplicate_rate_by_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the daily duplicate rate on ``columns``, which defaults to all value columns.

    Columns missing from ``df`` are ignored. If none remain, no row counts as a duplicate.
    """
    compare_columns = [
        name for name in columns or get_value_columns(df) if name in df.columns
    ]
    copies = col("_copies")
    is_duplicate = copies > 1 if compare_columns else lit(False)
    return (
        df.groupBy(INGEST_DATE_COL, *compare_columns)
        .agg(count("*").alias("_copies"))
        .groupBy(INGEST_DATE_COL)
        .agg(
            F.sum(copies).alias("total"),
            sum_if(is_duplicate, copies).alias("duplicates"),
        )
        .withColumn("duplicate_rate", safe_divide("duplicates", "total"))
    )


def compute_orphan_rates(flagged_tables: FeedTables) -> DataFrame:
    """Compute orphan rates from the ``has_parent`` flag on fact rows. Null ids count as orphans."""
    is_orphan = ~col(HAS_PARENT)
    return (
        union_feed_columns(flagged_tables, INGEST_DATE_COL, CUSTOMER_ID_COL, HAS_PARENT)
        .groupBy(INGEST_DATE_COL, FEED_COL)
        .agg(
            count("*").alias("total"),
            count_if(is_orphan).alias("orphans"),
            count_distinct(when(is_orphan, col(CUSTOMER_ID_COL))).alias(
                "orphan_customers"
            ),
        )
        .withColumn("orphan_rate", safe_divide("orphans", "total"))
    )
