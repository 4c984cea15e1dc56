"""Ingestion stages: standardize raw rows, deduplicate by id and apply validation rules.

Every stage is keyed by ``ingest_date``, so the plan is the same for any number of days. Each feed
is scanned once and shuffled once, for deduplication.

Raw rows contain the feed's fields as strings, ``ingest_date``, ``arrival_no`` and, optionally,
``claimed_date``. Other columns pass through every stage.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CLAIMED_DATE_COL,
    INGEST_DATE_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import CUSTOMERS, FEEDS, FeedTables, Feed, get_fact_tables
from feedsieve.functions.text import is_missing
from feedsieve.operators.days import get_spanning_days, stamp_ingest_date
from feedsieve.operators.dedupe import deduplicate_by_key
from feedsieve.operators.layout import deduplicate_and_partition_by_day
from feedsieve.operators.parents import HAS_PARENT, mark_customers, add_has_parent
from feedsieve.operators.rules import (
    filter_clean_rows,
    missing_columns_reason,
    tag_reject_reasons,
)
from feedsieve.operators.times import PRECISION, recover_times, with_utc_time
from feedsieve.policy import Policy
from feedsieve.session import run_concurrently, materialize_shuffle
from feedsieve.sources.staging import staging
from feedsieve.sources.tables import read_feed


def delivered_on(df: DataFrame, day: date) -> DataFrame:
    """Build one day's raw rows by adding ``ingest_date`` and an ``arrival_no`` in row order."""
    return stamp_ingest_date(df, day).withColumn(
        ARRIVAL_NO_COL, monotonically_increasing_id()
    )


def standardize(
    raw_df: DataFrame, feed: Feed, policy: Policy | None = None
) -> DataFrame:
    """Normalize column values, setting unparseable ones to null. Keeps the raw timestamp string."""
    policy = policy or Policy()
    missing_cols = [name for name in feed.columns if name not in raw_df.columns]
    if missing_cols:
        raise ValueError(f"the {feed.name} lack the columns {', '.join(missing_cols)}")
    df = raw_df.withColumns(feed.standard_values(policy))
    df = with_utc_time(df, feed.time, feed.time_utc, policy.years)
    if policy.freeform_times:
        df = recover_times(df, feed.time, feed.time_utc, policy.years).drop(PRECISION)
    return df


def dedupe(
    standardized_df: DataFrame,
    feed: Feed,
    policy: Policy | None = None,
    *,
    by_day: bool = False,
) -> DataFrame:
    """Keep the highest-ranked row per day and record id.

    Exact duplicates share an id, so they are removed without a separate pass. With ``by_day``, the
    result is partitioned by day and can be written without another shuffle.
    """
    # Put the id first: Spark sorts on a prefix of the first key, and dates have low cardinality.
    keys = [col(feed.key), col(INGEST_DATE_COL)]
    if policy and policy.keep_keyless_rows:
        keys.append(when(is_missing(col(feed.key)), col(ARRIVAL_NO_COL)))
    deduplicate = partial(deduplicate_by_key, preferences=feed.preferences().values())
    return (
        deduplicate_and_partition_by_day(standardized_df, keys, deduplicate)
        if by_day
        else deduplicate(standardized_df, keys)
    )


def clean_feed(
    raw_df: DataFrame, feed: Feed, policy: Policy | None = None, *, by_day: bool = False
) -> DataFrame:
    """Standardize and deduplicate a raw feed."""
    return dedupe(standardize(raw_df, feed, policy), feed, policy, by_day=by_day)


def validate(
    df: DataFrame,
    feed: Feed,
    customers_df: DataFrame | None = None,
    policy: Policy | None = None,
) -> DataFrame:
    """Add ``reject_reason`` to standardized rows from any source.

    ``customers_df`` holds the clean customers that facts may reference. If a required column is
    missing, every row is rejected with only that reason. Missing optional columns count as null.
    """
    reason = missing_columns_reason(df.columns, feed.required)
    if reason:
        return df.withColumn(REJECT_REASON_COL, lit(reason))
    placeholder_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in feed.value_types.items()
        if name not in df.columns
    }
    flagged_df = add_has_parent(df, customers_df) if feed.is_fact else df
    return apply_rules(
        flagged_df.withColumns(placeholder_cols), feed, policy or Policy()
    ).drop(*placeholder_cols)


def apply_rules(df: DataFrame, feed: Feed, policy: Policy) -> DataFrame:
    """Add ``reject_reason`` to standardized rows with all columns; facts need ``has_parent``."""
    rules = feed.rules(policy)
    if policy.check_claimed_date and CLAIMED_DATE_COL in df.columns:
        rules = {**rules, **feed.date_rules()}
    return tag_reject_reasons(df, rules).drop(HAS_PARENT)


def validate_facts(
    standardized_df: DataFrame,
    feed: Feed,
    customers_df: DataFrame,
    day_count: int,
    policy: Policy,
) -> DataFrame:
    """Validate standardized facts against clean customers covering ``day_count`` days."""
    return apply_rules(
        mark_customers(standardized_df, customers_df, day_count), feed, policy
    )


class Deliveries:
    """A set of related raw feeds, with a lazy DataFrame per feed for each ingestion stage.

    ``days``, if given, must cover all rows; it avoids a scan to find the date range.
    """

    def __init__(
        self,
        raw: FeedTables,
        policy: Policy | None = None,
        days: Sequence[date] | None = None,
    ):
        self.raw = dict(raw)
        self.policy = policy or Policy()
        self._days = days

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        *feeds: Feed,
        policy: Policy | None = None,
    ) -> "Deliveries":
        """Load the given feeds (all three by default) from a directory of Parquet tables."""
        return cls(
            {feed: read_feed(spark, data_dir, feed) for feed in feeds or FEEDS}, policy
        )

    @property
    def days(self) -> Sequence[date]:
        """The supplied days, or every date from the earliest to the latest ingest date."""
        if self._days is None:
            self._days = get_spanning_days(*self.raw.values())
        return self._days

    @cached_property
    def standardized(self) -> FeedTables:
        """All raw rows with normalized values."""
        return {
            feed: standardize(df, feed, self.policy) for feed, df in self.raw.items()
        }

    @cached_property
    def deduped(self) -> FeedTables:
        """Standardized rows, deduplicated by day and record id."""
        return {
            feed: dedupe(df, feed, self.policy)
            for feed, df in self.standardized.items()
        }

    @cached_property
    def judged(self) -> FeedTables:
        """Deduplicated, validated rows with ``reject_reason``. Requires the customers feed."""
        validated_facts = {
            feed: self.judge(df, feed)
            for feed, df in get_fact_tables(self.deduped).items()
        }
        return {CUSTOMERS: self.judged_customers, **validated_facts}

    @cached_property
    def clean(self) -> FeedTables:
        """Validated rows that pass every rule."""
        return {feed: filter_clean_rows(df) for feed, df in self.judged.items()}

    @contextmanager
    def staged(self) -> Iterator[FeedTables]:
        """Materialize ``judged`` in staging tables so multiple outputs can reuse it."""
        spark = self.raw[CUSTOMERS].sparkSession
        with staging(spark) as stage:
            staged_dfs = run_concurrently(
                spark, *(partial(stage, df) for df in self.judged.values())
            )
            yield dict(zip(self.judged, staged_dfs))

    def judged_by_day(self, feed: Feed) -> DataFrame:
        """Return a feed's validated rows, partitioned by day during deduplication."""
        return self.judge(
            clean_feed(self.raw[feed], feed, self.policy, by_day=True), feed
        )

    def judge(self, standardized_df: DataFrame, feed: Feed) -> DataFrame:
        """Add ``reject_reason`` to any standardized rows, using these deliveries' customers."""
        flagged_df = (
            self.mark_customers(standardized_df) if feed.is_fact else standardized_df
        )
        return apply_rules(flagged_df, feed, self.policy)

    def mark_customers(self, facts_df: DataFrame) -> DataFrame:
        """Add ``has_parent``: whether a standardized fact has a clean customer on the same day."""
        return mark_customers(
            facts_df, filter_clean_rows(self.judged_customers), self._snapshot_count
        )

    @cached_property
    def judged_customers(self) -> DataFrame:
        """Validated customers, standardized and deduplicated once if several feeds need them."""
        validated_df = apply_rules(self.deduped[CUSTOMERS], CUSTOMERS, self.policy)
        return (
            materialize_shuffle(validated_df)
            if len(get_fact_tables(self.raw)) > 1
            else validated_df
        )

    @cached_property
    def _snapshot_count(self) -> int:
        """Upper bound on the number of daily customer snapshots, without scanning the facts."""
        return len(self._days or get_spanning_days(self.raw[CUSTOMERS]))
