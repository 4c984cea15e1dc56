"""Deduplicate events across deliveries, diff redelivered days, and aggregate sessions.

After ingestion an event id has at most one row per day, so per-event window partitions are
bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    row_number,
    struct,
    when,
)

from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL
from feedsieve.feeds import EVENTS
from feedsieve.functions.numbers import sum_if
from feedsieve.functions.text import is_missing, concat_matching_names
from feedsieve.functions.timestamps import utc_date
from feedsieve.operators.days import collect_distinct_days, on_days
from feedsieve.operators.rules import is_clean
from feedsieve.plans.ingest import clean_feed
from feedsieve.policy import Policy

_COMPARED_COLUMNS = (
    CUSTOMER_ID_COL,
    EVENTS.time_utc,
    "event_type",
    "platform",
    "session_id",
    "duration_ms",
)


def deduplicate_events(clean_events: DataFrame) -> DataFrame:
    """Keep each event's top-ranked row, adding ``event_date``, ``deliveries`` and ``first_day``."""
    rank_window = Window.partitionBy(EVENTS.key).orderBy(*_delivery_sort_order())
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    derived_columns = {
        "event_date": utc_date(col(EVENTS.time_utc)),
        "deliveries": count("*").over(unbounded_window),
        "first_day": F.min(INGEST_DATE_COL).over(unbounded_window),
        "_rank": row_number().over(rank_window),
    }
    return clean_events.withColumns(derived_columns).filter("_rank = 1").drop("_rank")


def aggregate_sessions(validated_events: DataFrame) -> DataFrame:
    """Aggregate events per customer and session, also counting those that never passed validation.

    A single shuffle on event id identifies both the retained and the always-quarantined events.
    Sessions then use a plain groupBy, so partial aggregation spreads a skewed session across tasks.
    """
    event_window = Window.partitionBy(EVENTS.key)
    rank_window = event_window.orderBy(is_clean().desc(), *_delivery_sort_order())
    event_session_window = Window.partitionBy(
        EVENTS.key, CUSTOMER_ID_COL, "session_id"
    ).orderBy(INGEST_DATE_COL)
    flagged_events = (
        validated_events.withColumns(
            {
                "kept": is_clean() & (row_number().over(rank_window) == 1),
                "ever_clean": first(is_clean()).over(rank_window),
            }
        )
        .filter(col("kept") | ~(col("ever_clean") | is_missing(col(EVENTS.key))))
        .filter(isnotnull(CUSTOMER_ID_COL) & ~is_missing(col("session_id")))
        .withColumn(
            "lost", ~col("kept") & (row_number().over(event_session_window) == 1)
        )
    )
    is_retained = col("kept")
    event_struct = when(is_retained, struct(EVENTS.time_utc, EVENTS.key, "event_type"))
    first_event = F.min(event_struct)
    last_event = F.max(event_struct)
    return (
        flagged_events.groupBy(CUSTOMER_ID_COL, "session_id")
        .agg(
            first_event[EVENTS.time_utc].alias("started_at"),
            last_event[EVENTS.time_utc].alias("ended_at"),
            count_if(is_retained).alias("event_count"),
            count_if(is_retained & (col("event_type") == "error")).alias("errors"),
            sum_if(is_retained, col("duration_ms")).alias("total_duration_ms"),
            first_event["event_type"].alias("first_type"),
            last_event["event_type"].alias("last_type"),
            count_if("lost").alias("lost_events"),
        )
        .filter("event_count > 0")
    )


def compare_deliveries(
    original: DataFrame, redelivered: DataFrame, policy: Policy | None = None
) -> DataFrame:
    """Return the events added, removed or changed on the days in the raw ``redelivered`` data.

    Those days are collected first and pushed down as a filter on the scan of ``original``.
    """

    def prepare_for_diff(raw: DataFrame, name: str) -> DataFrame:
        events = clean_feed(raw, EVENTS, policy).filter(~is_missing(col(EVENTS.key)))
        return events.select(
            EVENTS.key, INGEST_DATE_COL, struct(*_COMPARED_COLUMNS).alias(name)
        )

    old, new = col("old"), col("new")
    differences = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in _COMPARED_COLUMNS}, ","
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        prepare_for_diff(
            original.filter(on_days(collect_distinct_days(redelivered))), "old"
        )
        .join(
            prepare_for_diff(redelivered, "new"), [EVENTS.key, INGEST_DATE_COL], "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            INGEST_DATE_COL,
            EVENTS.key,
            change_type.alias("change_type"),
            when(change_type == "changed", differences).alias("changed_columns"),
        )
    )


def _delivery_sort_order() -> list[Column]:
    sort_keys = (
        ~is_missing(col("session_id")),
        isnotnull("duration_ms"),
        col(EVENTS.time_utc),
        col(INGEST_DATE_COL),
    )
    return [key.desc() for key in sort_keys]
