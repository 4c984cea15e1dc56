"""Incremental ingestion of CSV files from the landing zone, reading each file once."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL, EXTRAS_COL, FEED_COL
from feedsieve.feeds import FEEDS, Feed, get_feed_names, union_feed_columns
from feedsieve.functions.identifiers import extract_customer_id
from feedsieve.plans.screening import select_malformed_lines, get_malformed_table
from feedsieve.plans.store import Store
from feedsieve.session import run_concurrently
from feedsieve.sources import csv_lines
from feedsieve.sources.csv_lines import FILE
from feedsieve.sources.day_table import DayTable
from feedsieve.sources.files import build_glob_alternation, escape_glob
from feedsieve.sources.landing import (
    FILE_NAME,
    RECORD_COLUMNS,
    get_header_mapping,
    build_file_glob,
    locate,
)
from feedsieve.sources.staging import staging
from feedsieve.streaming.batches import create_file_stream_reader, start

_AREA = "raw"


def get_raw_table(store: Store, feed: Feed) -> DayTable:
    """Return a feed's well-formed records as strings, with extra fields, file and record number."""
    value_fields = ", ".join(f"{name} string" for name in get_header_mapping([feed]))
    extras_field = f"{EXTRAS_COL} map<string, string>"
    schema = f"{INGEST_DATE_COL} date, {FILE_NAME} string, record_no bigint, {value_fields}, {extras_field}"
    return DayTable(store.spark, f"{store.root}/{_AREA}/{feed.name}", schema)


def watch_landing(
    input_dir: str,
    store: Store,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append records from new files to the raw tables and route bad lines to the malformed table.

    A micro-batch contains whole files, so each is parsed with its own header. Files must be fully
    written before being moved into place, since each path is read only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = csv_lines.number_rows(batch_df)
        index_df = locate(csv_lines.index_lines(lines_df, [FILE]))
        additional_cols = (*RECORD_COLUMNS, EXTRAS_COL)
        records_df = csv_lines.bind_records(
            lines_df, index_df, [FILE], get_header_mapping(FEEDS), additional_cols
        )
        text_if_malformed = when(col("malformed"), col("line"))
        with staging(store.spark) as stage:
            _write_records(
                stage(records_df.withColumn("line", text_if_malformed)), store, batch_id
            )

    feed_glob = build_glob_alternation(get_feed_names(FEEDS))
    pattern = f"{escape_glob(input_dir)}/{INGEST_DATE_COL}=????-??-??/{build_file_glob(feed_glob)}"
    text_df = create_file_stream_reader(store.spark, files_per_batch).text(
        pattern, lineSep="\n"
    )
    content_df = csv_lines.content_lines(csv_lines.text_lines(text_df))
    return start(content_df, process_batch, store, "landing", every)


def summarize_ingested_files(store: Store) -> DataFrame:
    """Count well-formed records, malformed records and records with a customer ID per file."""
    raw_dfs = {feed: get_raw_table(store, feed).read() for feed in FEEDS}
    records_df = union_feed_columns(
        raw_dfs, INGEST_DATE_COL, FILE_NAME, CUSTOMER_ID_COL
    )
    return (
        records_df.unionByName(
            get_malformed_table(store, _AREA).read(), allowMissingColumns=True
        )
        .groupBy(INGEST_DATE_COL, FEED_COL, FILE_NAME)
        .agg(
            count_if(isnull("line")).alias("records"),
            count("line").alias("malformed_records"),
            count(extract_customer_id(col(CUSTOMER_ID_COL))).alias("with_customer"),
        )
    )


def _write_records(records_df: DataFrame, store: Store, batch_id: int) -> None:
    outputs = {get_malformed_table(store, _AREA): select_malformed_lines(records_df)}
    for feed in FEEDS:
        feed_df = records_df.filter(~col("malformed") & (col(FEED_COL) == feed.name))
        columns = (
            INGEST_DATE_COL,
            FILE_NAME,
            "record_no",
            *get_header_mapping([feed]),
            _merge_extra_columns(feed),
        )
        outputs[get_raw_table(store, feed)] = feed_df.select(*columns)
    writes = (partial(table.add_batch, df, batch_id) for table, df in outputs.items())
    run_concurrently(store.spark, *writes)


def _merge_extra_columns(feed: Feed) -> Column:
    """Merge non-null values of other feeds' columns into this feed's extras map.

    Records are parsed against the columns of all feeds, so these are not yet among the extras.
    """
    other_feed_cols = [
        name
        for name in get_header_mapping(FEEDS)
        if name not in get_header_mapping([feed])
    ]
    fields = map_from_arrays(lit(other_feed_cols), array(*other_feed_cols))
    non_null_fields = map_filter(fields, lambda _, value: value.isNotNull())
    fallback_extras = when(size(non_null_fields) > 0, non_null_fields)
    return coalesce(map_concat(EXTRAS_COL, non_null_fields), fallback_extras).alias(
        EXTRAS_COL
    )
