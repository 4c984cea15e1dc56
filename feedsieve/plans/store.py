"""The output directory, in which every table is partitioned by day.

::

    clean/<feed>/ingest_date=D/             Parquet
    quarantine/<feed>/ingest_date=D/        Parquet, with reject_reason
    metrics/hourly_events/ingest_date=D/    Parquet
    metrics/daily_metrics/ingest_date=D/    Parquet
    reports/validation/report_date=D/       one JSON document
    reports/alerts/report_date=D/           one JSON document
    journal/                                Parquet

Only one job may write to an output directory at a time.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsieve.columns import ARRIVAL_NO_COL, INGEST_DATE_COL, REJECT_REASON_COL
from feedsieve.feeds import FEEDS, FeedTables, Feed
from feedsieve.metrics.alerts import ALERTS_SCHEMA
from feedsieve.metrics.daily import DAILY_SCHEMA
from feedsieve.metrics.report import REPORT_SCHEMA
from feedsieve.metrics.volumes import HOURLY_SCHEMA
from feedsieve.operators.days import collect_distinct_days
from feedsieve.operators.lookup import fits_broadcast
from feedsieve.operators.parents import max_bitmap_bytes
from feedsieve.operators.rules import union_clean_and_quarantined, split_quarantine
from feedsieve.plans.ingest import Deliveries
from feedsieve.plans.journal import RunJournal
from feedsieve.session import run_concurrently, new_scratch_path, materialize_shuffle
from feedsieve.sources.day_table import DayTable


class JsonDocumentStore:
    """Storage for one UTF-8 JSON document per day.

    Spark omits partition columns from data files, but each document must contain its own
    ``ingest_date``, so the table is partitioned by a copy of that column with a different name.
    """

    _FOLDER_DATE = "report_date"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        schema = f"{schema}, {self._FOLDER_DATE} date"
        self.table = DayTable(
            spark, path, schema, "json", self._FOLDER_DATE, few_rows_per_day=True
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the documents for ``days``, or for all days by default."""
        return self.table.read(days).drop(self._FOLDER_DATE)

    def replace(self, documents_df: DataFrame, days: Iterable[date]) -> None:
        """Write one document for each of ``days``, overwriting any existing one."""
        self.table.replace(
            documents_df.withColumn(self._FOLDER_DATE, col(INGEST_DATE_COL)), days
        )


class Store:
    """The tables and documents under one output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, str(root)
        self.hourly_events = self._figures("hourly_events", HOURLY_SCHEMA)
        self.daily_metrics = self._figures("daily_metrics", DAILY_SCHEMA)
        self.validation_reports = JsonDocumentStore(
            spark, f"{root}/reports/validation", REPORT_SCHEMA
        )
        self.alerts = JsonDocumentStore(spark, f"{root}/reports/alerts", ALERTS_SCHEMA)
        self.journal = RunJournal(spark, f"{root}/journal")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Store":
        """Return the store at ``root``, or a new one in the shared scratch space if it is unset."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    def clean(self, feed: Feed) -> DayTable:
        """Return the feed's table of rows that pass every validation rule."""
        return DayTable(self.spark, f"{self.root}/clean/{feed.name}", feed.schema)

    def quarantine(self, feed: Feed) -> DayTable:
        """Return the feed's table of quarantined rows and their reject reasons."""
        schema = f"{feed.schema}, {REJECT_REASON_COL} string"
        return DayTable(self.spark, f"{self.root}/quarantine/{feed.name}", schema)

    def judged(self, *feeds: Feed, days: Sequence[date] | None = None) -> FeedTables:
        """Read the union of clean and quarantined rows for each given feed (default: all three)."""
        feeds = feeds or FEEDS
        tables = [
            table
            for feed in feeds
            for table in (self.clean(feed), self.quarantine(feed))
        ]
        dfs = run_concurrently(
            self.spark, *(partial(table.read, days) for table in tables)
        )
        return dict(zip(feeds, map(union_clean_and_quarantined, dfs[::2], dfs[1::2])))

    def ingest(self, deliveries: Deliveries, *feeds: Feed) -> None:
        """Overwrite the delivered days' clean and quarantine partitions, for some or all feeds.

        Facts are written directly from the output of the deduplication shuffle.
        """
        days = deliveries.days
        customers_df = deliveries.judged_customers
        needs_clustering = not fits_broadcast(customers_df, max_bitmap_bytes(len(days)))

        def write_feed(feed: Feed) -> None:
            if feed.is_fact:
                self.replace_feed(
                    feed, deliveries.judged_by_day(feed), days, cluster=needs_clustering
                )
            else:
                self.replace_feed(feed, customers_df, days)

        run_concurrently(
            self.spark, *(partial(write_feed, feed) for feed in feeds or deliveries.raw)
        )

    def replace_feed(
        self,
        feed: Feed,
        validated_df: DataFrame,
        days: Sequence[date],
        *,
        cluster: bool = True,
    ) -> None:
        """Overwrite the feed's clean and quarantine partitions for ``days``.

        ``validated_df`` must not read from the partitions being overwritten. It is computed and
        clustered by day once, and both tables are written from that shuffle, so no row is written
        twice. If ``cluster`` is false, the rows must already be clustered by day.
        """
        clustered_df = (
            self.clean(feed).clustered(validated_df) if cluster else validated_df
        )
        split_dfs = split_quarantine(materialize_shuffle(clustered_df))
        # Adjacent rows in a delivery have similar times and sessions, so this order compresses best.
        sort_cols = [
            name
            for name in (INGEST_DATE_COL, ARRIVAL_NO_COL)
            if name in validated_df.columns
        ]
        clean_df, quarantined_df = (
            df.sortWithinPartitions(*sort_cols) for df in split_dfs
        )
        run_concurrently(
            self.spark,
            partial(self.clean(feed).replace, clean_df, days, cluster=False),
            partial(self.quarantine(feed).replace, quarantined_df, days, cluster=False),
        )

    def import_history(
        self, daily: DataFrame | None = None, hourly: DataFrame | None = None
    ) -> None:
        """Import historical metrics from an external source. ``daily`` may omit some columns."""

        def import_metrics(table: DayTable, df: DataFrame | None) -> None:
            if df is not None:
                table.replace(df, collect_distinct_days(df))

        run_concurrently(
            self.spark,
            partial(import_metrics, self.daily_metrics, daily),
            partial(import_metrics, self.hourly_events, hourly),
        )

    def volume_history(self, days: Sequence[date], rows_back: int) -> DataFrame:
        """Read ``events_clean`` for only ``days`` and the ``rows_back`` stored days before each."""
        stored_days = self.daily_metrics.stored_days()
        end_indices = (bisect_right(stored_days, day) for day in days)
        required_days = {
            day
            for end in end_indices
            for day in stored_days[max(0, end - rows_back - 1) : end]
        }
        return self.daily_metrics.read(required_days).select(
            INGEST_DATE_COL, "events_clean"
        )

    def finished_days(self) -> set[date]:
        """Return the days that are marked finished in the journal and still have all their outputs."""
        tables = [
            get_table(feed)
            for feed in FEEDS
            for get_table in (self.clean, self.quarantine)
        ]
        tables += [self.hourly_events, self.daily_metrics]
        tables += [self.validation_reports.table, self.alerts.table]
        journaled_days = set(collect_distinct_days(self.journal.finished()))
        return journaled_days.intersection(*(table.stored_days() for table in tables))

    def _figures(self, name: str, schema: str) -> DayTable:
        return DayTable(
            self.spark, f"{self.root}/metrics/{name}", schema, few_rows_per_day=True
        )
