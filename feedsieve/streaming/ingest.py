"""Streaming ingestion into the clean and quarantine tables."""

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL, FEED_COL
from feedsieve.feeds import CUSTOMERS, FeedTables, Feed
from feedsieve.operators.days import collect_distinct_days, on_days
from feedsieve.operators.layout import deduplicate_and_partition_by_day
from feedsieve.operators.lookup import (
    plan_broadcast_batches,
    fits_broadcast,
    lookup_join,
)
from feedsieve.operators.parents import max_bitmap_bytes
from feedsieve.operators.rules import split_quarantine
from feedsieve.plans.ingest import apply_rules, clean_feed, validate_facts, standardize
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.session import run_concurrently
from feedsieve.sources.day_table import BATCH, DayBatch, DayTable
from feedsieve.sources.staging import staging
from feedsieve.streaming.batches import (
    get_batch_log,
    collect_day_batches,
    prefilter_by_key_hash,
    start,
)

_ROW_HASH = "row_hash"

_log = logging.getLogger(__name__)


class _DeduplicationState:
    """Tracks a feed's deduplicated rows per batch and which are superseded by another batch.

    Both logs are append-only, and a retried batch rewrites the same entries, so the stored rows
    of any batch can be rebuilt from them no matter when a job fails.
    """

    def __init__(self, store: Store, job_name: str, feed: Feed):
        self._feed = feed
        self._keys = [feed.key, INGEST_DATE_COL]
        self._rows = get_batch_log(store, job_name, feed.name, feed.schema)
        superseded_schema = (
            f"{feed.key} string, from_batch bigint, {INGEST_DATE_COL} date"
        )
        self._losses = get_batch_log(
            store, job_name, f"{feed.name}_losses", superseded_schema
        )

    def enter(
        self, deduped_df: DataFrame, days: Sequence[date], batch_id: int
    ) -> set[DayBatch]:
        """Log a batch for ``days``. Return its partitions and earlier ones with rows it supersedes.

        Rows are written without repartitioning, so they should be deduplicated with ``by_day``.
        """
        self._rows.add_batch(deduped_df, batch_id, cluster=False)
        entry = struct(self._feed.rank().alias("rank"), BATCH).alias("entry")
        ranks_df = self._rows.read(days).select(*self._keys, BATCH, entry)
        incoming_df = ranks_df.filter(col(BATCH) == batch_id)
        candidates_df = prefilter_by_key_hash(
            ranks_df.filter(col(BATCH) < batch_id), incoming_df, self._keys
        )
        is_new = col(BATCH) == batch_id
        superseded_df = (
            incoming_df.unionByName(candidates_df)
            .groupBy(*self._keys)
            .agg(
                F.max(when(is_new, col("entry"))).alias("new"),
                F.max(when(~is_new, col("entry"))).alias("standing"),
            )
            .dropna(subset=["new", "standing"])
            .select(*self._keys, least("new", "standing")[BATCH].alias("from_batch"))
        )
        self._losses.add_batch(superseded_df, batch_id)
        stale_df = (
            self._losses.read(days)
            .filter(is_new)
            .select(INGEST_DATE_COL, col("from_batch").alias(BATCH))
        )
        return collect_day_batches(stale_df) | {(day, batch_id) for day in days}

    def lots(
        self, batches: Collection[DayBatch]
    ) -> Iterator[tuple[list[DayBatch], int]]:
        """Yield batch groups whose superseded keys fit in a broadcast, with the keys' byte size."""
        days = {day for day, _ in batches}
        for day_group, size_bytes in plan_broadcast_batches(self._lost(days), days):
            yield [
                (day, batch_id) for day, batch_id in batches if day in day_group
            ], size_bytes

    def winners(
        self, batches: Collection[DayBatch], superseded_bytes: int | None = None
    ) -> DataFrame:
        """Return the rows of the given batches that have not been superseded."""
        superseded_df = self._lost({day for day, _ in batches}).drop(INGEST_DATE_COL)
        df = self._rows.read_batches(batches).select("*", self._identity(BATCH))
        return lookup_join(
            df, superseded_df, ["_row"], how="anti", most_bytes=superseded_bytes
        ).drop("_row")

    def batches_naming(
        self, customers_df: DataFrame, days: Sequence[date]
    ) -> set[DayBatch]:
        """Return the batches that reference any of the customers on the same ingest date."""
        keys = [CUSTOMER_ID_COL, INGEST_DATE_COL]
        return collect_day_batches(
            prefilter_by_key_hash(
                self._rows.read(days).select(*keys, BATCH), customers_df, keys
            )
        )

    def _lost(self, days: Collection[date]) -> DataFrame:
        return self._losses.read(days).select(
            INGEST_DATE_COL, self._identity("from_batch")
        )

    def _identity(self, batch_col: str) -> Column:
        return struct(*self._keys, col(batch_col).alias(BATCH)).alias("_row")


def ingest_streams(
    raw_streams: FeedTables,
    store: Store,
    *,
    policy: Policy | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Standardize, deduplicate and validate raw streams, and write them to the store.

    Facts are validated against the store's clean customers, which may also be in ``raw_streams``.
    Each micro-batch's deduplicated rows get their own directory within each day partition. An
    earlier batch's directory is rewritten only if one of its rows is superseded by a higher-ranked
    duplicate, or if a customer it references has just been inserted or updated. The day's other
    rows are scanned for duplicates, but neither shuffled nor written. All feeds run as one query,
    which gives the tables a single writer.

    The stream owns a feed's day partition until a batch job overwrites it in full, as the daily
    job, a replay or an erasure does. Later rows for that day could only duplicate or revert what
    the job wrote, so they go to the deferred table (see ``get_deferred_table``), with a warning.
    """
    policy = policy or Policy()
    job_name = "ingest_" + "_".join(feed.name for feed in raw_streams)
    dedup_states = {
        feed: _DeduplicationState(store, job_name, feed) for feed in raw_streams
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_day_pairs = (
            batch_df.select(FEED_COL, INGEST_DATE_COL).dropna().distinct().collect()
        )
        days_by_feed = {
            feed: [day for name, day in feed_day_pairs if name == feed.name]
            for feed in raw_streams
        }

        def upsert_feed(
            feed: Feed, customers_df: DataFrame | None = None
        ) -> set[DayBatch]:
            feed_df = batch_df.filter(col(FEED_COL) == feed.name).select(
                *raw_streams[feed].columns
            )
            state, stale_batches = dedup_states[feed], set()
            finalized_days = _get_fully_written_days(
                store, feed, [day for _, day in feed_day_pairs]
            )
            if late_days := finalized_days.intersection(days_by_feed[feed]):
                _log.warning(
                    "held back %s for %s",
                    feed.name,
                    ", ".join(map(str, sorted(late_days))),
                )
                deferred_df = clean_feed(
                    feed_df.filter(on_days(late_days)), feed, policy
                )
                get_deferred_table(store, feed).add_batch(deferred_df, batch_id)
            if open_days := sorted(set(days_by_feed[feed]) - finalized_days):
                deduped_df = clean_feed(
                    feed_df.filter(on_days(open_days)), feed, policy, by_day=True
                )
                stale_batches |= state.enter(deduped_df, open_days, batch_id)
            if customers_df is not None:
                stale_batches |= state.batches_naming(
                    customers_df, sorted(set(days_by_feed[CUSTOMERS]) - finalized_days)
                )
            if stale_batches:
                for batch_group, superseded_bytes in state.lots(stale_batches):
                    current_df = state.winners(batch_group, superseded_bytes)
                    needs_clustering = not fits_broadcast(current_df, superseded_bytes)
                    _write_batches(
                        store, feed, current_df, batch_group, policy, needs_clustering
                    )
            return stale_batches

        changed_customers_df = None
        if days_by_feed.get(CUSTOMERS):
            new_batches = [
                (day, written_id)
                for day, written_id in upsert_feed(CUSTOMERS)
                if written_id == batch_id
            ]
            changed_customers_df = dedup_states[CUSTOMERS].winners(new_batches)
        run_concurrently(
            store.spark,
            *(
                partial(upsert_feed, feed, changed_customers_df)
                for feed in raw_streams
                if feed.is_fact
            ),
        )

    labelled_dfs = (
        df.withColumn(FEED_COL, lit(feed.name)) for feed, df in raw_streams.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return start(combined_df, process_batch, store, job_name, every)


def get_deferred_table(store: Store, feed: Feed) -> DayTable:
    """Return the table of standardized, deduplicated late rows deferred by ``ingest_streams``."""
    return DayTable(store.spark, f"{store.root}/held_back/{feed.name}", feed.schema)


def get_distinct_table(store: Store, feed: Feed) -> DayTable:
    """Return the output table of ``pass_distinct_rows``, including each row's ``batch_id``."""
    value_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in feed.value_types.items()
    )
    schema = f"{INGEST_DATE_COL} date, {value_fields}, {BATCH} bigint"
    return DayTable(store.spark, f"{store.root}/distinct/{feed.name}", schema)


def pass_distinct_rows(
    raw_df: DataFrame,
    feed: Feed,
    store: Store,
    *,
    policy: Policy | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write each distinct standardized row once to an append-only table.

    The output doubles as the deduplication state and stores a hash with each row. A batch reads
    only those hashes, then compares full rows only where the hashes match. ``dropDuplicates``
    would keep every row in state indefinitely and send all duplicates of a row to one task.

    Each batch is shuffled once, by day. Previously emitted rows are removed with a broadcast
    anti join, processing as many days at a time as fit in a broadcast.
    """
    table = get_distinct_table(store, feed)
    columns = [*feed.value_types, INGEST_DATE_COL]
    output_table = replace(table, schema=f"{table.schema}, {_ROW_HASH} bigint")

    def emit_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        with staging(store.spark) as stage:
            standardized_df = standardize(batch_df, feed, policy)
            distinct_df = deduplicate_and_partition_by_day(
                standardized_df, columns, lambda df, keys: df.select(*keys).distinct()
            )
            incoming_df = stage(distinct_df.withColumn(_ROW_HASH, xxhash64(*columns)))
            days = collect_distinct_days(incoming_df)
            existing_df = output_table.read(days).filter(col(BATCH) < batch_id)
            hashes_df = existing_df.select(INGEST_DATE_COL, BATCH, _ROW_HASH)
            matches_df = stage(
                prefilter_by_key_hash(hashes_df, incoming_df, [_ROW_HASH])
            )
            candidates_df = prefilter_by_key_hash(
                output_table.read_batches(collect_day_batches(matches_df)),
                matches_df,
                [_ROW_HASH],
            )
            # Compare rows as a single struct for null-safe equality.
            row_struct = struct(*columns, _ROW_HASH).alias("row")
            candidate_structs_df = stage(
                candidates_df.select(INGEST_DATE_COL, row_struct)
            )
            for day_group, size_bytes in plan_broadcast_batches(
                candidate_structs_df, days
            ):
                group_df = incoming_df.filter(
                    on_days(day_group) | isnull(INGEST_DATE_COL)
                ).select(row_struct, _ROW_HASH)
                seen_df = candidate_structs_df.filter(on_days(day_group)).drop(
                    INGEST_DATE_COL
                )
                new_df = lookup_join(
                    group_df,
                    seen_df,
                    ["row"],
                    how="anti",
                    spread_by=_ROW_HASH,
                    most_bytes=size_bytes,
                )
                needs_clustering = not fits_broadcast(group_df, size_bytes)
                output_table.add_batch(
                    new_df.select("row.*"), batch_id, cluster=needs_clustering
                )

    return start(raw_df, emit_new_rows, store, f"distinct_{feed.name}", every)


def _get_fully_written_days(
    store: Store, feed: Feed, days: Sequence[date]
) -> set[date]:
    tables = (store.clean(feed), store.quarantine(feed))
    return {day for table in tables for day in table.days_written_whole(set(days))}


def _write_batches(
    store: Store,
    feed: Feed,
    df: DataFrame,
    batches: Collection[DayBatch],
    policy: Policy,
    needs_clustering: bool,
) -> None:
    """Validate and write logged rows, reclustering by day and batch only after a shuffle join."""
    tables = (store.clean(feed), store.quarantine(feed))
    days = {day for day, _ in batches}
    if feed.is_fact:
        validated_df = validate_facts(
            df, feed, store.clean(CUSTOMERS).read(days), len(days), policy
        )
        needs_clustering |= not fits_broadcast(df, max_bitmap_bytes(len(days)))
    else:
        validated_df = apply_rules(df, feed, policy)
    outputs = zip(tables, split_quarantine(validated_df))
    writes = (
        partial(table.replace_batches, output_df, batches, cluster=needs_clustering)
        for table, output_df in outputs
    )
    run_concurrently(store.spark, *writes)
