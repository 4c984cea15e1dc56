"""Tests that compare query results on a small synthetic dataset with hand-calculated values.

The first day is a Monday, and the second has no rows at all.
"""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedsieve import CUSTOMERS, EVENTS, ORDERS
from feedsieve.queries import (
    alerts,
    diagnostics,
    duplicates,
    entities,
    metrics,
    validation,
    values,
)
from tests.builders import DAY_1, DAY_2, DAY_3, collect_rows, utc, write_feed

ORPHAN_REASON = "orphan_customer_id"
LATER_DAY = {"day": DAY_3}

CUSTOMER_ROWS = [
    {},
    {"customer_id": "c00002"},
    {"customer_id": "c00003", "country": "Mars"},
    {"customer_id": "c00004"},
    {**LATER_DAY, "email": "ADA@mail.example", "country": "UK", "status": "banned"},
    {**LATER_DAY, "customer_id": "c00002", "email": " "},
    {**LATER_DAY, "customer_id": "c00003"},
    {**LATER_DAY, "customer_id": "c00005"},
]
EVENT_ROWS = [
    {},
    {"platform": "Browser"},
    {"event_time": "2025-03-03T10:00:00Z"},
    {"event_id": "e2", "platform": "ios", "event_time": "2025-03-03T20:00:00-05:00"},
    {"event_id": None},
    {"event_id": "N/A"},
    {"event_id": "e3", "customer_id": "c00003"},
    {"event_id": "e4", "customer_id": "c00003", "event_time": "junk"},
    {**LATER_DAY},
    {**LATER_DAY, "event_id": "e2", "session_id": " none"},
]
ORDER_ROWS = [
    {},
    {"order_id": "o2", "amount": "inf"},
    {**LATER_DAY, "customer_id": "c00009", "currency": "yen"},
    {**LATER_DAY, "order_id": "o2", "amount": "-4"},
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("examples")
    for feed, rows in (
        (CUSTOMERS, CUSTOMER_ROWS),
        (EVENTS, EVENT_ROWS),
        (ORDERS, ORDER_ROWS),
    ):
        write_feed(path, feed, rows)
    resent_rows = [
        {"platform": "browser"},
        {"event_id": "e2", "duration_ms": None},
        {"event_id": "e9"},
    ]
    write_feed(path, EVENTS, [*resent_rows, EVENT_ROWS[7], {"event_id": " "}], "resent")
    history = pa.table({"ingest_date": [date(2025, 3, 1)], "events_clean": [4]})
    pq.write_table(history, path / "daily_history.parquet")
    return str(path)


def collect_feed_rows(df, feed):
    return collect_rows(df.filter(df.feed == feed.name).drop("feed"))


def test_dedupe_full_rows(spark, folder):
    actual = collect_feed_rows(duplicates.dedupe_full_rows(spark, folder), EVENTS)
    assert [(row[0], row[-1]) for row in actual] == [
        (1, 2),
        (2, 1),
        (3, 1),
        (5, 2),
        (6, 1),
        (7, 1),
        (8, 1),
        (9, 1),
    ]


def test_reconcile_row_counts(spark, folder):
    assert collect_feed_rows(
        duplicates.reconcile_row_counts(spark, folder), EVENTS
    ) == [
        (DAY_1, 8, 1, 2, 3, 2),
        (DAY_2, 0, 0, 0, 0, 0),
        (DAY_3, 2, 0, 0, 0, 2),
    ]


def test_keyless_rows_are_added_to_existing_quarantine(spark, folder, store):
    validation.ingest_events(spark, folder, store.root)
    result_df = duplicates.quarantine_keyless_rows(spark, folder, store.root)
    assert collect_rows(result_df, "arrival_no", "reject_reason", "lost_in_dedupe") == [
        (4, "missing_event_id", True),
        (5, "missing_event_id", False),
    ]
    assert collect_rows(store.quarantine(EVENTS).read(), "arrival_no") == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_null_rates(spark, folder):
    actual = collect_rows(metrics.null_rates(spark, folder))
    assert len(actual) == 3 * 7 and {row[3:] for row in actual if row[0] == DAY_2} == {
        (0, 0, 0)
    }
    assert [row for row in actual if row[4]] == [
        (DAY_1, "customers", "country", 4, 1, 0.25),
        (DAY_1, "events", "event_time_utc", 5, 1, 0.2),
        (DAY_3, "orders", "currency", 2, 1, 0.5),
    ]


def test_orphan_rates(spark, folder):
    assert [row[2:] for row in collect_rows(metrics.orphan_rates(spark, folder))] == [
        (5, 2, 1, 0.4),
        (2, 0, 0, 0),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (2, 0, 0, 0),
        (2, 1, 1, 0.5),
    ]


def test_duplicate_metrics_and_percentiles_are_zero_for_empty_day(spark, folder):
    expected_by_query = {
        duplicates.duplicate_counts: [(4, 3), (0, 0), (0, 0)],
        duplicates.duplicate_id_rates: [(8, 5, 5 / 8), (0, 0, 0), (2, 0, 0)],
        duplicates.duplicate_row_rates: [(8, 4, 0.5), (0, 0, 0), (2, 0, 0)],
    }
    for query, expected in expected_by_query.items():
        assert [
            row[1:] for row in collect_feed_rows(query(spark, folder), EVENTS)
        ] == expected
    assert [
        row[2:4] for row in collect_rows(metrics.numeric_percentiles(spark, folder))
    ] == [
        (2, float("inf")),
        (2, 100),
        (0, 0),
        (0, 0),
        (0, 0),
        (2, 100),
    ]


def test_rebuild_metrics_from_outputs(spark, folder, store):
    result_df = metrics.rebuild_metrics_from_outputs(spark, folder, store.root)
    assert [
        row[2:] for row in collect_rows(result_df.filter("feed <> 'customers'"))
    ] == [
        (5, 2, 3, 0.6, 0.2, 3, 1),
        (2, 2, 0, 0, 0, 0, 1),
        (2, 2, 0, 0, 0, 0, 1),
        (2, 0, 2, 1, 0, 2, 0),
    ]
    assert store.clean(ORDERS).stored_days() == [DAY_1, DAY_2, DAY_3]


def test_column_profile(spark, folder):
    profile = {
        row[:2]: row[2:] for row in collect_rows(values.column_profile(spark, folder))
    }
    assert profile["events", "event_id"] == (10, 2, 0, 0, 4, 2, "e1", 4)
    assert profile["events", "session_id"] == (10, 0, 1, 1, 2, 5, "s1", 9)
    assert profile["orders", "order_id"] == (4, 0, 0, 0, 2, 2, "o1", 2)
    assert profile["orders", "ingest_date"] == (4, 4, 0, 0, 0, None, None, 0)


def test_rule_failure_counts(spark, folder):
    assert collect_feed_rows(
        diagnostics.rule_failure_counts(spark, folder), EVENTS
    ) == [
        (DAY_1, "invalid_event_time", 1, 0, 0.2, 2),
        (DAY_1, "missing_event_id", 1, 1, 0.2, 2),
        (DAY_1, ORPHAN_REASON, 2, 1, 0.4, 1),
    ]


def test_quarantine_rate_spikes(spark, folder):
    assert [
        row[2:]
        for row in collect_rows(diagnostics.quarantine_rate_spikes(spark, folder))
    ] == [
        (0.25, None, False, "invalid_country"),
        (0.6, None, False, ORPHAN_REASON),
        (0, None, False, None),
        (0.25, 0.25, False, "missing_email"),
        (0, 0.6, False, None),
        (1, 0, True, "negative_amount"),
    ]


def test_top_quarantined_customers(spark, folder):
    assert [
        row[2:]
        for row in collect_rows(diagnostics.top_quarantined_customers(spark, folder))
    ] == [
        (1, "c00003", 2, 2, f"invalid_event_time|{ORPHAN_REASON}"),
        (2, "c00001", 3, 1, "missing_event_id"),
        (1, "c00001", 1, 1, "negative_amount|paid_requires_positive_amount"),
        (2, "c00009", 1, 1, f"unknown_currency|{ORPHAN_REASON}"),
    ]


def test_quality_rollup(spark, folder):
    assert collect_feed_rows(diagnostics.quality_rollup(spark, folder), EVENTS) == [
        (grain, start, 2, 7, 3, 3 / 7, 1)
        for grain, start in (
            ("all", DAY_1),
            ("month", date(2025, 3, 1)),
            ("week", DAY_1),
        )
    ]


def test_late_arrivals(spark, folder):
    assert collect_feed_rows(diagnostics.late_arrivals(spark, folder), EVENTS) == [
        (DAY_1, -1, 1, 0.5),
        (DAY_1, 0, 1, 0.5),
        (DAY_3, 2, 2, 1),
    ]


def test_alert_threshold_backtest(spark, folder):
    """Volume drops by exactly 50% on the first day and by 100% on the empty day."""
    actual = collect_rows(alerts.alert_threshold_backtest(spark, folder))
    assert len(actual) == 27
    assert {row[2:] for row in actual} == {(25, 3, 2, 3), (50, 3, 1, 3), (75, 3, 1, 3)}


def test_platform_volume_drops(spark, folder):
    assert [
        row[2:] for row in collect_rows(alerts.platform_volume_drops(spark, folder))
    ] == [
        *((0, None, None, False), (1, None, None, False), (1, None, None, False)),
        *((0, 0, None, False), (0, 1, 1, True), (0, 1, 1, True)),
        *((0, 0, None, False), (0, 0.5, 1, True), (2, 0.5, -3, False)),
    ]


def test_hourly_volume_decomposition(spark, folder):
    actual = collect_rows(alerts.hourly_volume_decomposition(spark, folder))
    assert len(actual) == 3 * 3 * 24
    assert [row for row in actual if row[3:] != (0, 1)] == [
        ("web", DAY_1, 10, 1, pytest.approx(2))
    ]


def test_customer_snapshot_diff(spark, folder):
    actual = collect_rows(entities.customer_snapshot_diff(spark, folder))
    assert {(row[0], row[2]) for row in actual} == {(DAY_3, DAY_1)}
    assert [row[3:] for row in actual] == [
        ("changed", "country,status"),
        *(
            (change, None)
            for change in ("quarantined", "recovered", "disappeared", "appeared")
        ),
    ]


def test_resent_delivery_diff(spark, folder):
    assert collect_rows(entities.resent_delivery_diff(spark, folder)) == [
        (DAY_1, "e2", "changed", "event_time_utc,platform,duration_ms"),
        (DAY_1, "e3", "removed", None),
        (DAY_1, "e9", "added", None),
    ]


def test_dedupe_events_across_days(spark, folder, tmp_path):
    assert collect_rows(
        entities.dedupe_events_across_days(spark, folder, str(tmp_path))
    ) == [
        ("e1", 8, DAY_3, "c00001", utc(2025, 3, 3, 10), DAY_1, 2, DAY_1),
        ("e2", 3, DAY_1, "c00001", utc(2025, 3, 4, 1), DAY_2, 2, DAY_1),
    ]
    partition_dirs = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert partition_dirs == {f"event_date={DAY_1}", f"event_date={DAY_2}"}


def test_daily_order_amounts(spark, folder):
    assert collect_rows(entities.daily_order_amounts(spark, folder)) == [
        (DAY_1, "US", "USD", "paid", 2, 10, 0, 0),
        (DAY_3, "GB", "USD", "paid", 0, 0, 1, 4),
        (DAY_3, "NULL", "NULL", "paid", 0, 0, 1, 10),
    ]
