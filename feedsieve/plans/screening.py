"""Parse and screen landed records before standardization."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, when

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CLAIMED_DATE_COL,
    INGEST_DATE_COL,
    EXTRAS_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import (
    FACT_FEEDS,
    FEEDS,
    Feed,
    has_claimed_date_mismatch,
    get_feed_names,
    union_feed_columns,
)
from feedsieve.operators.days import (
    collect_distinct_days,
    fill_missing_days,
    select_days,
)
from feedsieve.operators.lookup import estimate_size_bytes, rows_per_task
from feedsieve.operators.rules import is_clean, split_quarantine
from feedsieve.plans.store import Store
from feedsieve.session import materialize, run_concurrently, materialize_shuffle
from feedsieve.sources import csv_lines
from feedsieve.sources.csv_lines import ROW, SPLIT
from feedsieve.sources.day_table import DayTable
from feedsieve.sources.file_checks import header_reject_reason
from feedsieve.sources.landing import FILE_NAME, Landing, get_header_mapping


def get_malformed_table(store: Store, area: str = "screened") -> DayTable:
    """Return a store area's table of unparseable lines, with their source file and raw text."""
    schema = f"{INGEST_DATE_COL} date, {FEED_COL} string, {FILE_NAME} string, record_no bigint, line string"
    return DayTable(store.spark, f"{store.root}/{area}/malformed_lines", schema)


def select_malformed_lines(records_df: DataFrame) -> DataFrame:
    """Select the malformed records, using the schema of ``get_malformed_table``."""
    return records_df.filter("malformed").select(
        INGEST_DATE_COL, FEED_COL, FILE_NAME, "record_no", "line"
    )


def scan_landed_records(landing: Landing, store: Store) -> DataFrame:
    """Union the records of all feeds as strings, and also write malformed lines to their own table."""
    header_mapping = get_header_mapping(landing.feeds)
    records_df = reduce(
        DataFrame.union,
        (landing.records(feed, header_mapping) for feed in landing.feeds),
    )
    get_malformed_table(store).rebuild(
        select_malformed_lines(landing.malformed_records()), landing.days
    )
    return records_df.drop("line")


def count_landed_rows(
    spark: SparkSession,
    input_dir: str,
    day: date | str | None = None,
    *,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Count records and claimed-date mismatches per day and feed, for one day or a date range.

    Only the selected partitions are read. Raises ``UnreadableDay`` if a file is missing or corrupt.
    """
    landing = Landing(spark, input_dir, select_days(day, start, end))
    claimed_dates_df = union_feed_columns(
        {feed: landing.raw(feed) for feed in FEEDS}, INGEST_DATE_COL, CLAIMED_DATE_COL
    )
    counts_df = claimed_dates_df.groupBy(INGEST_DATE_COL, FEED_COL).agg(
        count("*").alias("row_count"),
        count_if(has_claimed_date_mismatch()).alias("other_claims"),
    )
    return fill_missing_days(counts_df, landing.days, feed=get_feed_names(FEEDS))


class LineTable:
    """CSV files represented as a table with one row per line.

    ``files_df`` has one row per file, with its ``keys`` (including the day and the feed) and the
    ``first_line`` that determines its order within the delivery.
    """

    def __init__(self, files_df: DataFrame, lines_df: DataFrame, keys: Sequence[str]):
        self.files, self.keys = files_df, list(keys)
        # Line numbers may have gaps, so renumber the lines within splits of bounded size.
        split_id = floor(col(ROW) / rows_per_task(lines_df))
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*keys, SPLIT).orderBy(ROW))
            .cast("long")
        )
        content_df = csv_lines.content_lines(lines_df).withColumn(SPLIT, split_id)
        self._lines = materialize_shuffle(content_df.withColumn(ROW, row_number))
        index_df = csv_lines.index_lines(self._lines, keys).join(files_df, self.keys)
        self.index = materialize(
            csv_lines.count_earlier_files(
                index_df, [INGEST_DATE_COL, FEED_COL], "first_line"
            )
        )
        self._index_bytes = estimate_size_bytes(self.index)

    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's well-formed raw rows with their file keys, record number and ``header``."""
        arrival_no = csv_lines.arrival_number().alias(ARRIVAL_NO_COL)
        metadata_cols = (
            arrival_no,
            *self.keys,
            "record_no",
            "malformed",
            "header",
            EXTRAS_COL,
        )
        lines_df = self._lines.filter(col(FEED_COL) == feed.name)
        header_mapping = get_header_mapping([feed])
        records_df = csv_lines.bind_records(
            lines_df,
            self.index,
            self.keys,
            header_mapping,
            metadata_cols,
            self._index_bytes,
        )
        return records_df.filter(~col("malformed")).drop("malformed")


def get_screened_tables(store: Store, feed: Feed) -> tuple[DayTable, DayTable]:
    """Return the passed and quarantine tables of ``screen_headers``, with feed fields as strings."""
    fields_schema = ", ".join(f"{name} string" for name in get_header_mapping([feed]))
    schema = (
        f"{ARRIVAL_NO_COL} bigint, {INGEST_DATE_COL} date, {FEED_COL} string, file_id bigint, record_no bigint, "
        f"header array<string>, {EXTRAS_COL} map<string, string>, {fields_schema}"
    )
    root = f"{store.root}/screened"
    return (
        DayTable(store.spark, f"{root}/passed/{feed.name}", schema),
        DayTable(
            store.spark,
            f"{root}/quarantine/{feed.name}",
            f"{schema}, {REJECT_REASON_COL} string",
        ),
    )


def screen_headers(line_table: LineTable, store: Store) -> DataFrame:
    """Quarantine the rows of each fact file whose header is missing a required column.

    Well-formed records are written to the tables from ``get_screened_tables`` with all their
    fields, so a misnamed column can be repaired later. Returns each file's ``reject_reason`` and
    its ``passed`` and ``quarantined`` record counts.
    """
    files_df = line_table.files.filter(col(FEED_COL).isin(*get_feed_names(FACT_FEEDS)))
    keys = line_table.keys
    days = collect_distinct_days(files_df)
    reject_reason = header_reject_reason(FACT_FEEDS)
    write_tasks = []
    for feed in FACT_FEEDS:
        split_dfs = split_quarantine(
            line_table.raw(feed).withColumn(REJECT_REASON_COL, reject_reason)
        )
        target_tables = get_screened_tables(store, feed)
        write_tasks += [
            partial(table.rebuild, df, days)
            for table, df in zip(target_tables, split_dfs)
        ]
    run_concurrently(store.spark, *write_tasks)

    well_formed_count = col("records") - col("malformed_records")
    return (
        csv_lines.summarize_files(files_df, line_table.index, keys)
        .withColumn(REJECT_REASON_COL, reject_reason)
        .select(
            *keys,
            REJECT_REASON_COL,
            when(is_clean(), well_formed_count).otherwise(0).alias("passed"),
            when(is_clean(), 0).otherwise(well_formed_count).alias("quarantined"),
        )
    )
