"""Delete customer data from a store for right-to-be-forgotten requests."""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    max_by,
    regexp_substr,
    struct,
    to_json,
)

from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL, FEED_COL
from feedsieve.feeds import CUSTOMERS, FEEDS, get_feed_names, union_feeds
from feedsieve.functions.identifiers import (
    CUSTOMER_ID_COUNT,
    CUSTOMER_ID_PATTERN,
    extract_customer_id,
    is_customer_id,
)
from feedsieve.operators.days import collect_distinct_days
from feedsieve.operators.lookup import fits_broadcast, lookup_join
from feedsieve.operators.rules import is_clean
from feedsieve.plans.daily import write_metrics_and_reports
from feedsieve.plans.store import Store
from feedsieve.session import materialize, run_concurrently
from feedsieve.sources.day_table import BATCH, DayTable
from feedsieve.sources.files import (
    build_glob_alternation,
    escape_glob,
    list_matching_paths,
)
from feedsieve.sources.staging import staging

_MAX_ID_BYTES = 24 * CUSTOMER_ID_COUNT
_OWNER = "_owner"

# Tables that the streaming, file screening and merge jobs write, relative to the store root.
_OTHER_TABLE_GLOBS = (
    f"{{held_back,distinct,raw}}/{build_glob_alternation(get_feed_names(FEEDS))}",
    f"streams/ingest_*/{build_glob_alternation([*get_feed_names(FEEDS), 'customers_losses'])}",
    f"screened/{{passed,quarantine}}/{build_glob_alternation(get_feed_names(FEEDS))}",
    "{raw,screened}/malformed_lines",
    "current/{customers,orders}",
    "events_by_date",
)


def erase(spark: SparkSession, output_dir: str, customers_df: DataFrame) -> DataFrame:
    """Delete rows with the given ``customer_id`` values from all six clean and quarantine tables.

    Hourly counts, daily metrics and validation reports are recomputed for the affected days.
    Remaining rows are not revalidated, alerts are unchanged, and unaffected partitions are not
    rewritten. Ids are matched regardless of case and padding; invalid ids are ignored.

    The customers are also deleted from other jobs' tables in the store: stream logs, held-back, raw
    and screened rows, malformed lines and current-state tables. Stop the streams while this runs.
    Ids that arrived in a different column are not detected.

    Returns the ``erased`` row count from the six tables per affected day and feed. Metrics are
    written before rows are deleted, so a failed erasure can be completed by rerunning it.
    """
    store = Store(spark, output_dir)
    customer_id = col(CUSTOMER_ID_COL)
    valid_ids_df = customers_df.filter(is_customer_id(customer_id)).select(
        extract_customer_id(customer_id)
    )
    ids = materialize(valid_ids_df.toDF(_OWNER).distinct())
    matched_df = union_feeds(
        store.judged(),
        lambda _, df: _join_on_owner_id(df, ids, "semi").select(
            INGEST_DATE_COL, is_clean().alias("clean")
        ),
    )
    counts_df = materialize(
        matched_df.groupBy(INGEST_DATE_COL, FEED_COL, "clean").count()
    )
    affected_partitions = counts_df.collect()
    if affected_partitions:
        days = sorted({row[INGEST_DATE_COL] for row in affected_partitions})
        stored_tables = store.judged(days=days)
        write_metrics_and_reports(
            store,
            {
                feed: _join_on_owner_id(stored_tables[feed], ids, "anti")
                for feed in FEEDS
            },
            days,
        )
    feed_table_jobs = (
        partial(
            _erase_from_partitions,
            table,
            ids,
            [
                row[INGEST_DATE_COL]
                for row in affected_partitions
                if row[1:3] == (feed.name, is_clean_table)
            ],
        )
        for feed in FEEDS
        for table, is_clean_table in (
            (store.clean(feed), True),
            (store.quarantine(feed), False),
        )
    )
    other_table_jobs = (
        partial(_erase_from_table, table, ids)
        for table in _discover_other_tables(store)
    )
    run_concurrently(spark, *feed_table_jobs, *other_table_jobs)
    return counts_df.groupBy(INGEST_DATE_COL, FEED_COL).agg(
        F.sum("count").alias("erased")
    )


def find_inactive_customers(store: Store) -> DataFrame:
    """Return the ``customer_id`` of each customer whose latest clean record is not active."""
    latest_status_df = (
        store.clean(CUSTOMERS)
        .read()
        .groupBy(CUSTOMER_ID_COL)
        .agg(max_by("status", INGEST_DATE_COL))
    )
    return (
        latest_status_df.toDF(CUSTOMER_ID_COL, "status")
        .filter("status <> 'active'")
        .select(CUSTOMER_ID_COL)
    )


def _extract_owner_id(df: DataFrame) -> Column:
    """Extract a row's customer id. Malformed lines are unparsed, so use the first id-like token."""
    if CUSTOMER_ID_COL in df.columns:
        return extract_customer_id(col(CUSTOMER_ID_COL))
    return regexp_substr(lower("line"), lit(f"(?<![a-z0-9]){CUSTOMER_ID_PATTERN}"))


def _join_on_owner_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    keyed_df = df.withColumn(_OWNER, _extract_owner_id(df))
    spread_by = to_json(struct(*df.columns))
    joined_df = lookup_join(
        keyed_df, ids, [_OWNER], how=how, spread_by=spread_by, most_bytes=_MAX_ID_BYTES
    )
    return joined_df.drop(_OWNER)


def _discover_other_tables(store: Store) -> Iterator[DayTable]:
    """Yield the existing tables written by other jobs, each with its stored schema."""
    spark, root = store.spark, escape_glob(store.root)
    for pattern in _OTHER_TABLE_GLOBS:
        partition_dirs = list_matching_paths(spark, f"{root}/{pattern}/*=????-??-??")
        for path, _, partition_col in {
            partition_dir.rpartition("=")[0].rpartition("/")
            for partition_dir in partition_dirs
        }:
            stored_df = spark.read.parquet(escape_glob(path), mergeSchema=True)
            yield DayTable(spark, path, stored_df.schema, day=partition_col)


def _erase_from_partitions(table: DayTable, ids: DataFrame, days: list[date]) -> None:
    """Rewrite the days' partitions without ``ids``, swapping in new files once all are written."""
    if days:
        remaining_df = _join_on_owner_id(
            table.read(days, all_columns=True), ids, "anti"
        )
        table.replace(
            remaining_df, days, cluster=not fits_broadcast(remaining_df, _MAX_ID_BYTES)
        )


def _erase_from_table(table: DayTable, ids: DataFrame) -> None:
    """Rewrite the affected partitions, keeping micro-batches separate so the stream can resume."""
    matched_df = _join_on_owner_id(table.read(), ids, "semi")
    if BATCH not in matched_df.columns:
        _erase_from_partitions(table, ids, collect_distinct_days(matched_df, table.day))
    elif batches := set(
        map(tuple, matched_df.select(table.day, BATCH).distinct().collect())
    ):
        with staging(table.spark) as stage:
            remaining_df = stage(
                _join_on_owner_id(table.read_batches(batches), ids, "anti")
            )
            table.replace_batches(remaining_df, batches)
