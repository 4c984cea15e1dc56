"""Streaming metrics: failure counts per rule and clean event counts per hour."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.feeds import CUSTOMERS, EVENTS, ORPHAN_RULE, Feed
from feedsieve.functions.numbers import safe_divide
from feedsieve.functions.timestamps import epoch_hour, epoch_hour_to_timestamp
from feedsieve.metrics.volumes import HOURLY_SCHEMA
from feedsieve.operators.days import collect_distinct_days
from feedsieve.operators.rules import is_clean
from feedsieve.plans.ingest import clean_feed, validate_facts, standardize
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.session import create_empty_df
from feedsieve.sources.day_table import BATCH, DayTable
from feedsieve.sources.staging import staging
from feedsieve.streaming.batches import get_batch_log, prefilter_by_key_hash, start


def get_rule_counters_table(store: Store, feed: Feed) -> DayTable:
    """Return the table of counters maintained by ``count_rule_failures``."""
    schema = f"{INGEST_DATE_COL} date, rule string, rows_seen bigint, failures bigint, failure_rate double"
    path = f"{store.root}/metrics/rule_failures/{feed.name}"
    return DayTable(store.spark, path, schema, few_rows_per_day=True)


def count_rule_failures(
    raw_df: DataFrame,
    feed: Feed,
    store: Store,
    *,
    policy: Policy | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Count failing input rows per day for each rule that does not depend on another feed.

    Duplicates are included in the counts. The streaming state is one row of counters per day.
    """
    policy, table = policy or Policy(), get_rule_counters_table(store, feed)
    rules = {
        name: condition
        for name, condition in feed.rules(policy).items()
        if name != ORPHAN_RULE
    }
    failure_counts = [
        count_if(condition).alias(name) for name, condition in rules.items()
    ]
    standardized_df = standardize(raw_df, feed, policy)
    counters_df = standardized_df.groupBy(INGEST_DATE_COL).agg(
        count("*").alias("rows_seen"), *failure_counts
    )

    def write_updated_days(batch_df: DataFrame, _batch_id: int) -> None:
        with staging(store.spark) as stage:
            updated_df = stage(batch_df)
            per_rule_df = updated_df.unpivot(
                [INGEST_DATE_COL, "rows_seen"], list(rules), "rule", "failures"
            )
            rates_df = per_rule_df.withColumn(
                "failure_rate", safe_divide("failures", "rows_seen")
            )
            table.replace(rates_df, collect_distinct_days(updated_df))

    return start(
        counters_df, write_updated_days, store, f"rules_{feed.name}", every, "update"
    )


class EventContributionLog:
    """A per-batch log of each deduplicated event's potential contribution to the hourly counts.

    An entry holds the event ID, its deduplication ``rank``, and its hour if it passed validation.
    No other event fields are needed to maintain the counts.
    """

    def __init__(self, store: Store, job_name: str, policy: Policy | None = None):
        self._store = store
        self._policy = policy or Policy()
        self._rank = EVENTS.rank().alias("rank")
        rank_type = (
            create_empty_df(store.spark, EVENTS.schema).select(self._rank).dtypes[0][1]
        )
        schema = f"{EVENTS.key} string, rank {rank_type}, hour_utc timestamp, {INGEST_DATE_COL} date"
        self.log = get_batch_log(store, job_name, "claims", schema)

    def add(self, raw_events_df: DataFrame, batch_id: int) -> list[date]:
        """Validate a batch against the stored customers, log it, and return its ingest dates."""
        days = collect_distinct_days(raw_events_df)
        customers_df = self._store.clean(CUSTOMERS).read(days)
        deduped_df = clean_feed(raw_events_df, EVENTS, self._policy)
        validated_df = validate_facts(
            deduped_df, EVENTS, customers_df, len(days), self._policy
        )
        hour = when(
            is_clean(), epoch_hour_to_timestamp(epoch_hour(col(EVENTS.time_utc)))
        ).alias("hour_utc")
        self.log.add_batch(
            validated_df.select(EVENTS.key, self._rank, hour, INGEST_DATE_COL), batch_id
        )
        return days

    def counts(self, days: Sequence[date]) -> DataFrame:
        """Compute hourly counts for the given days from each event's highest-ranked entry."""
        return (
            self.log.read(days)
            .groupBy(EVENTS.key, INGEST_DATE_COL)
            .agg(max_by("hour_utc", "rank").alias("hour_utc"))
            .dropna(subset="hour_utc")
            .groupBy(INGEST_DATE_COL, "hour_utc")
            .agg(count("*").alias("event_count"))
        )

    def changes(self, days: Sequence[date], batch_id: int) -> DataFrame:
        """Compute a batch's count deltas: +1 per new top-ranked entry, -1 per superseded entry."""
        entries_df = self.log.read(days).filter(isnotnull(EVENTS.key))
        incoming_df = entries_df.filter(col(BATCH) == batch_id)
        existing_df = (
            prefilter_by_key_hash(
                entries_df.filter(col(BATCH) < batch_id),
                incoming_df,
                [EVENTS.key, INGEST_DATE_COL],
            )
            .groupBy(EVENTS.key, INGEST_DATE_COL)
            .agg(F.max(struct("rank", "hour_utc")).alias("standing"))
        )
        deltas = array(
            struct("hour_utc", lit(1).alias("change")),
            struct(col("standing.hour_utc"), lit(-1).alias("change")),
        )
        return (
            incoming_df.join(existing_df, [EVENTS.key, INGEST_DATE_COL], "left")
            .filter(isnull("standing") | (col("rank") > col("standing.rank")))
            .select(INGEST_DATE_COL, inline(deltas))
            .dropna(subset="hour_utc")
            .groupBy(INGEST_DATE_COL, "hour_utc")
            .agg(F.sum("change").alias("event_count"))
        )


def count_hourly_events(
    raw_events_df: DataFrame,
    store: Store,
    *,
    policy: Policy | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the store's hourly counts, validating against its clean customers.

    Only the events in a micro-batch are re-ranked. Their deltas are logged by batch ID and then
    summed, which makes retries idempotent.
    """
    job_name = "hourly_events"
    contribution_log = EventContributionLog(store, job_name, policy)
    delta_log = get_batch_log(store, job_name, "changes", HOURLY_SCHEMA)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        days = contribution_log.add(batch_df, batch_id)
        delta_log.add_batch(contribution_log.changes(days, batch_id), batch_id)
        deltas_by_hour = delta_log.read(days).groupBy(INGEST_DATE_COL, "hour_utc")
        counts_df = deltas_by_hour.agg(F.sum("event_count").alias("event_count"))
        store.hourly_events.replace(counts_df.filter("event_count > 0"), days)

    return start(raw_events_df, update_counts, store, job_name, every)
