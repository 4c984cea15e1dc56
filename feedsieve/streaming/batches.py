"""Helpers for reading streams of raw rows and processing them with ``foreachBatch``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.feeds import Feed
from feedsieve.operators.lookup import fits_broadcast, lookup_join
from feedsieve.plans.store import Store
from feedsieve.session import limit_scan_partition_size, materialize
from feedsieve.sources.day_table import BATCH, DayBatch, DayTable
from feedsieve.sources.tables import to_raw_rows, table_schema

_BYTES_PER_HASH_ROW = 16


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader limited to ``files_per_batch`` new files per trigger, if given."""
    limit_scan_partition_size(spark)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.options(recursiveFileLookup=True, **options)


def stream_feed(
    spark: SparkSession, source_dir: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw rows from Parquet files arriving in ``source_dir``, using the feed's schema."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        table_schema(feed)
    )
    return to_raw_rows(reader.parquet(source_dir), feed)


def get_batch_log(store: Store, job: str, name: str, schema: str) -> DayTable:
    """Return a table for a streaming job's per-row state, partitioned by day and batch."""
    return DayTable(
        store.spark, f"{store.root}/streams/{job}/{name}", f"{schema}, {BATCH} bigint"
    )


def prefilter_by_key_hash(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose keys may match a batch row, treating nulls as equal.

    The batch's key hashes are broadcast if they fit. However large a day's log grows, only its few
    candidate matches are then shuffled for exact comparison. For larger batches, the hashes of both
    sides are first intersected in a hash-only shuffle, and only the shared hashes are looked up.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    batch_hashes = batch_df.select(key_hash).distinct()
    size_bytes = batch_df.count() * _BYTES_PER_HASH_ROW
    if not fits_broadcast(existing_df, size_bytes):
        existing_hashes = existing_df.select(key_hash).distinct()
        batch_hashes = batch_hashes.join(
            existing_hashes.hint("merge"), "_key_hash", "semi"
        )
    batch_hashes = materialize(batch_hashes)
    if not fits_broadcast(existing_df, size_bytes):
        size_bytes = batch_hashes.count() * _BYTES_PER_HASH_ROW
    hashed_df = existing_df.select("*", key_hash)
    partition_id = spark_partition_id()
    return lookup_join(
        hashed_df,
        batch_hashes,
        batch_hashes.columns,
        how="semi",
        spread_by=partition_id,
        most_bytes=size_bytes,
    ).drop("_key_hash")


def collect_day_batches(df: DataFrame) -> set[DayBatch]:
    """Collect the distinct (day, batch ID) pairs in ``df``."""
    return set(map(tuple, df.select(INGEST_DATE_COL, BATCH).distinct().collect()))


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    job: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming job, checkpointing its progress in the store.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available data and then terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/streams/{job}/progress")
        .trigger(**trigger)
        .start()
    )
