"""Emit partial-load alerts as soon as a day's deliveries end."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.metrics.alerts import (
    AlertLimits,
    build_alert_documents,
    compute_alert_metrics,
    volume_history,
)
from feedsieve.operators.days import day_range
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.session import materialize
from feedsieve.sources.day_table import DayTable
from feedsieve.streaming.batches import start
from feedsieve.streaming.counters import EventContributionLog

_JOB = "partial_load"
_ALERT_SCHEMA = (
    f"{INGEST_DATE_COL} date, hours_present bigint, events_clean bigint, coverage_severity string, "
    "trailing_median double, volume_drop boolean"
)


class PartialLoadMonitor:
    """Evaluates each day from ``first_day`` onward once, when a row for a later day arrives.

    Events must arrive in ascending date order and are validated against the store's clean
    customers. ``history`` provides ``events_clean`` for dates before ``first_day``. Closed days and
    the baseline are read from the store, so both survive a restart.
    """

    def __init__(
        self,
        store: Store,
        first_day: date,
        history: DataFrame | None = None,
        *,
        limits: AlertLimits = AlertLimits(),
        policy: Policy | None = None,
    ):
        self._store = store
        self._first_day = first_day
        self._limits = limits
        self._history = history
        self._claims = EventContributionLog(store, _JOB, policy)
        path = f"{store.root}/metrics/closed_days"
        self.verdicts = DayTable(
            store.spark, path, _ALERT_SCHEMA, few_rows_per_day=True
        )

    def start(
        self, raw_events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume monitoring a stream of raw events."""
        return start(raw_events, self._take_in, self._store, _JOB, trigger_interval)

    def close_through(self, last_day: date) -> None:
        """Evaluate and close all open days through ``last_day``, including days with no events.

        Call this when the input ends.
        """
        closed_days = self.verdicts.stored_days()
        open_days = sorted(
            set(day_range(self._first_day, last_day)).difference(closed_days)
        )
        if not open_days:
            return
        hourly_counts = materialize(self._claims.counts(open_days))
        history = volume_history(
            hourly_counts, open_days, self._baseline(open_days[0], closed_days)
        )
        metrics_df = materialize(
            compute_alert_metrics(hourly_counts, history, open_days, self._limits)
        )
        # Write the metrics last, so a day is marked closed only after its alert document is saved.
        self._store.alerts.replace(
            build_alert_documents(metrics_df, self._limits), open_days
        )
        self.verdicts.replace(metrics_df, open_days)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self._claims.add(batch_df, batch_id)
        if days:
            self.close_through(days[-1] - timedelta(days=1))

    def _baseline(self, first_open_day: date, closed_days: list[date]) -> DataFrame:
        lookback_start = first_open_day - timedelta(days=self._limits.trailing_days)
        recent_df = self.verdicts.read(
            day for day in closed_days if day >= lookback_start
        )
        recent_df = recent_df.select(INGEST_DATE_COL, "events_clean")
        if self._history is None:
            return recent_df
        history_df = self._history.filter(col(INGEST_DATE_COL) < self._first_day)
        return recent_df.unionByName(history_df.select(*recent_df.columns))
