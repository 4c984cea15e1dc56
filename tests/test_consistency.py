"""Tests for consistency checks on stored metrics, using deliberately corrupted data."""

import json
from datetime import timedelta

from pyspark.sql.functions import col, concat, map_entries, when

from feedsieve import CUSTOMERS, EVENTS, ORDERS, Deliveries
from feedsieve.metrics.consistency import check_consistency
from feedsieve.metrics.daily import build_daily_metrics
from feedsieve.metrics.volumes import HOURLY_SCHEMA
from feedsieve.session import materialize
from tests.builders import DAY_1, make_raw_df, collect_rows, table, utc

DAYS = [DAY_1 + timedelta(days=n) for n in range(7)]
SOUND, EDITED, DOUBLED, TORN, QUOTED, JOINED, NEVER_RUN = DAYS


def make_report_json(**overrides):
    section = {
        "total": 2,
        "clean": 1,
        "quarantine": 1,
        "by_reason": {"missing_event_id": 1},
    }
    return json.dumps({"events": section | overrides}, indent=1)


def test_reports_each_type_of_inconsistency(spark):
    date_col = col("ingest_date")
    hour_10 = utc(2025, 3, 3, 10)
    hour_11 = utc(2025, 3, 3, 11)
    rows = [{"ingest_date": day} for day in DAYS[:-1]]
    raw_dfs = {
        CUSTOMERS: make_raw_df(spark, CUSTOMERS, *rows),
        EVENTS: make_raw_df(
            spark, EVENTS, *rows, *({**row, "event_id": None} for row in rows)
        ),
        ORDERS: make_raw_df(spark, ORDERS),
    }
    validated_dfs = {
        feed: materialize(df) for feed, df in Deliveries(raw_dfs).judged.items()
    }
    daily_df = materialize(build_daily_metrics(validated_dfs, DAYS[:-1]))
    platforms = map_entries("events_by_platform")
    daily_df = daily_df.union(daily_df.filter(date_col == DOUBLED)).withColumns(
        {
            "duration_ms_p50": when(date_col == EDITED, 100.001).otherwise(100.00001),
            "events_total": when(date_col != EDITED, col("events_total")),
            "events_by_platform": when(
                date_col == TORN, concat(platforms, platforms)
            ).otherwise(platforms),
        }
    )
    validated_dfs[EVENTS] = validated_dfs[EVENTS].union(
        validated_dfs[EVENTS].filter(date_col == DOUBLED)
    )
    hourly_rows = [
        (SOUND, hour_10, 1),
        (SOUND, hour_11, None),
        (EDITED, hour_11, 1),
        (DOUBLED, hour_10, 1),
    ]
    hourly_rows += [
        (TORN, hour_10, 1),
        (TORN, hour_10, 1),
        (QUOTED, hour_10, 1),
        (JOINED, hour_10, 1),
    ]
    documents = [
        make_report_json(),
        make_report_json(by_reason={}),
        make_report_json(),
        make_report_json()[:-1],
    ]
    documents += [make_report_json(clean="1"), make_report_json() * 2]
    reports_df = table(spark, "ingest_date date, document string", zip(DAYS, documents))

    result_df = check_consistency(
        validated_dfs,
        daily_df,
        table(spark, HOURLY_SCHEMA, hourly_rows),
        reports_df,
        DAYS,
    )
    actual = collect_rows(result_df)
    assert [row[2:] for row in actual[1::3]] == [
        (1, 1, 0, "ok", None, "ok", 0, True),
        (1, 1, 0, "differs", "duration_ms_p50,events_total", "differs", 2, False),
        (2, 2, 4, "repeated", None, "differs", 1, False),
        (1, 1, 0, "differs", "events_by_platform", "unreadable", 1, False),
        (1, 1, 0, "ok", None, "differs", 0, False),
        (1, 1, 0, "ok", None, "unreadable", 0, False),
        (0, 0, 0, "missing", None, "missing", 0, False),
    ]
    assert actual[3] == (
        EDITED,
        "customers",
        1,
        0,
        0,
        "ok",
        None,
        "differs",
        None,
        False,
    )
