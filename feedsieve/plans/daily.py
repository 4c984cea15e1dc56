"""Daily job that turns CSV deliveries into clean and quarantined rows, metrics, reports and alerts.

Multiple days run as one Spark plan. The only cross-day dependency is the trailing alert baseline,
so writing all metrics first produces the same alerts as running one day at a time.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from feedsieve.feeds import EVENTS, FEEDS, FeedTables
from feedsieve.metrics.alerts import (
    AlertLimits,
    build_alert_documents,
    compute_alert_metrics,
)
from feedsieve.metrics.daily import build_daily_metrics
from feedsieve.metrics.quality import DuplicateKeyIndex
from feedsieve.metrics.report import build_report_documents, compute_validation_stats
from feedsieve.metrics.volumes import count_hourly_events
from feedsieve.operators.days import select_days
from feedsieve.operators.rules import filter_clean_rows
from feedsieve.plans.ingest import Deliveries
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.session import run_concurrently
from feedsieve.sources.landing import Landing, UnreadableDay, group_days_by_size

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The outcome of each day requested in a run."""

    written: list[date]
    already_finished: list[date]
    failed: dict[date, str]


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    day: date | str | None = None,
    *,
    start: date | str | None = None,
    end: date | str | None = None,
    **options,
) -> RunResult:
    """Process one ``day`` or ``start`` through ``end``, passing ``options`` to ``run_days``."""
    return run_days(
        spark, input_dir, output_dir, select_days(day, start, end), **options
    )


def run_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    days: Iterable[date],
    *,
    policy: Policy | None = None,
    limits: AlertLimits = AlertLimits(),
    resume: bool = False,
    skip_unreadable: bool = False,
    one_line_records: bool = False,
    bytes_per_pass: int = 2**40,
) -> RunResult:
    """Process the given days' files and overwrite their outputs, leaving other days unchanged.

    The run stops at the first day with missing or corrupt files: earlier days are written in
    full, and then ``UnreadableDay`` is raised. With ``skip_unreadable``, such days are reported
    and all others are written. With ``resume``, finished days are skipped. With
    ``one_line_records``, a line break in a quoted field counts as corruption.

    Days are processed in batches of up to ``bytes_per_pass`` of input. This bounds the shuffle size
    of a long backfill and the work lost on failure. It does not affect the output.
    """
    store, days = Store(spark, output_dir), set(days)
    finished_days = days & store.finished_days() if resume else set()
    attempt = store.journal.next_attempt()
    written_days, failed_days = [], {}
    for batch_days in group_days_by_size(
        spark, input_dir, days - finished_days, bytes_per_pass
    ):
        landing = Landing(
            spark, input_dir, batch_days, one_line_records=one_line_records
        )
        stop_day = (
            date.max if skip_unreadable else min(landing.faults, default=date.max)
        )
        readable_days = [
            day for day in batch_days if day < stop_day and day not in landing.faults
        ]
        if readable_days:
            raw_tables = {feed: landing.raw(feed, readable_days) for feed in FEEDS}
            store.journal.enter(attempt, "started", readable_days)
            publish(Deliveries(raw_tables, policy, readable_days), store, limits)
            store.journal.enter(attempt, "finished", readable_days)
        if stop_day in landing.faults:
            raise UnreadableDay(stop_day, landing.faults[stop_day])
        written_days += readable_days
        failed_days |= landing.faults

    for day, cause in failed_days.items():
        _log.warning("skipped %s: %s", day, cause)
    if failed_days:
        store.journal.enter(attempt, "failed", failed_days)
    return RunResult(written_days, sorted(finished_days), failed_days)


def publish(
    deliveries: Deliveries, store: Store, limits: AlertLimits = AlertLimits()
) -> None:
    """Overwrite all ten outputs for the days in ``deliveries``."""
    store.ingest(deliveries)
    refresh_metrics(store, deliveries.days, limits)


def refresh_metrics(
    store: Store, days: Sequence[date], limits: AlertLimits = AlertLimits()
) -> None:
    """Recompute metrics, reports and alerts for ``days`` using only the stored rows."""
    write_metrics_and_reports(store, store.judged(days=days), days)
    write_alerts(store, days, limits)


def write_alerts(
    store: Store, days: Sequence[date], limits: AlertLimits = AlertLimits()
) -> None:
    """Overwrite the alert documents for ``days`` based on the currently stored metrics."""
    history_df = store.volume_history(days, limits.trailing_days)
    alert_metrics_df = compute_alert_metrics(
        store.hourly_events.read(days), history_df, days, limits
    )
    store.alerts.replace(build_alert_documents(alert_metrics_df, limits), days)


def write_metrics_and_reports(
    store: Store, validated_tables: FeedTables, days: Sequence[date]
) -> None:
    """Overwrite the metrics, hourly counts and validation reports for ``days`` from stored rows."""
    duplicate_index = DuplicateKeyIndex(validated_tables)

    def write_daily_metrics() -> None:
        store.daily_metrics.replace(
            build_daily_metrics(validated_tables, days, census=duplicate_index), days
        )

    def write_hourly_events() -> None:
        store.hourly_events.replace(
            count_hourly_events(filter_clean_rows(validated_tables[EVENTS])), days
        )

    def write_reports() -> None:
        stats = compute_validation_stats(validated_tables, days, census=duplicate_index)
        store.validation_reports.replace(build_report_documents(stats), days)

    run_concurrently(
        store.spark, write_daily_metrics, write_hourly_events, write_reports
    )
