"""Analytics edge cases, checked against hand-computed results on synthetic rows."""

from datetime import timedelta

import pytest

from feedsieve import CUSTOMERS, EVENTS, ORDERS, Deliveries, Policy, standardize
from feedsieve.analytics import (
    coverage,
    customers,
    events,
    losses,
    orders,
    profiling,
    trends,
)
from feedsieve.analytics.quarantine import classify_orphans
from feedsieve.analytics.sketches import estimate_frequent_values
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    make_raw_df,
    collect_rows,
    table,
    utc,
)


def standardized(spark, feed, *overrides):
    return standardize(make_raw_df(spark, feed, *overrides), feed)


def judged(spark, snapshots, event_rows):
    rows_by_feed = {CUSTOMERS: snapshots, EVENTS: event_rows}
    return Deliveries(
        {feed: make_raw_df(spark, feed, *rows_by_feed[feed]) for feed in rows_by_feed}
    ).judged


def test_dedupe_audit_reports_first_deciding_criterion(spark):
    duplicates = [
        {"platform": "tv", "duration_ms": None},
        {"event_time": "2025-03-03 09:00:00"},
        {"platform": "Browser"},
        {},
    ]
    audit_df = losses.audit_dedupe({EVENTS: standardized(spark, EVENTS, *duplicates)})
    assert collect_rows(audit_df, "arrival_no", "winner_arrival_no", "decided_by") == [
        (0, 3, "has_platform"),
        (1, 3, "later_time"),
        (2, 3, "arrival"),
    ]


def test_unmapped_values_get_suggestions_only_for_close_matches(spark):
    rows_by_feed = {
        CUSTOMERS: [{"country": "Brazil"}, {"country": "none"}],
        EVENTS: [{"platform": " Andriod"}, {"platform": "andriod"}, {}],
        ORDERS: [{}],
    }
    raw_dfs = {
        feed: make_raw_df(spark, feed, *rows_by_feed[feed]) for feed in rows_by_feed
    }
    unmapped_df = profiling.find_unmapped_values(raw_dfs, Policy())
    actual = collect_rows(unmapped_df, "spelling", "row_count", "suggestion")
    assert actual == [("andriod", 2, "android"), ("brazil", 1, None)]


def test_orphans_are_classified_by_first_matching_cause(spark):
    snapshots = [
        {"customer_id": "c00001"},
        {"customer_id": "c00001", "ingest_date": DAY_2, "country": "Mars"},
        {"customer_id": "c00002", "email": None},
        {"customer_id": "c00002", "ingest_date": DAY_3},
        {"customer_id": "c00003", "ingest_date": DAY_3},
    ]
    orphans = [
        {"event_id": f"e{n}", "customer_id": f"c0000{n}", "ingest_date": DAY_2}
        for n in range(1, 5)
    ]
    causes_df = classify_orphans(judged(spark, snapshots, orphans))
    assert collect_rows(causes_df, "cause", "customer_reason", "row_count") == [
        ("listed_earlier", "", 1),
        ("listed_later", "", 1),
        ("never_listed", "", 1),
        ("quarantined", "invalid_country", 1),
    ]


def test_customer_history_versions_reverted_values_and_ignores_snapshot_gaps(spark):
    snapshots = [
        {},
        {"ingest_date": DAY_3, "email": "ADA@mail.example"},
        {"ingest_date": DAY_4, "country": "UK"},
        {"ingest_date": DAY_4 + timedelta(days=1)},
    ]
    history_df = customers.build_customer_history(
        standardized(spark, CUSTOMERS, *snapshots)
    )
    assert collect_rows(history_df, "version", "country", "valid_to", "snapshots") == [
        (1, "US", DAY_4, 2),
        (2, "GB", DAY_4 + timedelta(days=1), 1),
        (3, "US", None, 1),
    ]


def test_email_clustering_is_transitive_and_ignores_placeholder_addresses(spark):
    customer_emails = [
        (3, "a"),
        (2, "A"),
        (2, "b"),
        (1, "b"),
        *((n, "noreply") for n in range(3, 9)),
    ]
    rows = (
        {"customer_id": f"c0000{n}", "email": f"{name}@mail.example"}
        for n, name in customer_emails
    )
    clusters = collect_rows(
        customers.cluster_customers_by_email(standardized(spark, CUSTOMERS, *rows))
    )
    assert clusters[:4] == [
        ("c00001", "c00001", 3, 1),
        ("c00002", "c00001", 3, 2),
        ("c00003", "c00001", 3, 2),
        ("c00004", "c00004", 1, 1),
    ]


def test_double_charges_match_within_sixty_seconds_and_exclude_redeliveries(spark):
    times = {"a": "10:00:00", "b": "10:00:00", "c": "10:01:00", "d": "10:02:00.001"}
    charges = [
        {"order_id": id_, "order_time": f"2025-03-03 {time}"}
        for id_, time in times.items()
    ]
    charges += [{**charges[3], "ingest_date": DAY_2}, {"order_id": "e", "amount": "11"}]
    double_charges_df = orders.find_double_charges(
        standardized(spark, ORDERS, *charges)
    )
    pairs = collect_rows(double_charges_df, "order_id", "previous_order_id", "gap_ms")
    assert pairs == [("b", "a", 0), ("c", "b", 60_000)]


def test_event_counts_as_lost_only_if_every_delivery_is_rejected(spark):
    invalid = {"platform": "tv"}
    deliveries = [
        invalid,
        {"ingest_date": DAY_2, "event_type": "error"},
        {"event_id": "e2", **invalid},
        {"event_id": "e2", **invalid, "ingest_date": DAY_2},
        {"event_id": "e3", **invalid, "session_id": "s2"},
    ]
    events_df = judged(spark, [{}, {"ingest_date": DAY_2}], deliveries)[EVENTS]
    actual = collect_rows(
        events.aggregate_sessions(events_df),
        "session_id",
        "event_count",
        "errors",
        "lost_events",
    )
    assert actual == [("s1", 1, 1, 1)]


def test_hourly_gaps_ignore_late_events_and_span_midnight(spark):
    late_event = {
        "event_id": "e2",
        "event_time": "2025-03-03 23:00:00",
        "ingest_date": DAY_2,
    }
    gaps_df = coverage.find_hourly_gaps(
        standardized(spark, EVENTS, {}, late_event), [DAY_1, DAY_2]
    )
    assert collect_rows(gaps_df) == [
        (utc(2025, 3, 3, 0), utc(2025, 3, 3, 10), 10),
        (utc(2025, 3, 3, 11), utc(2025, 3, 5, 0), 37),
    ]


def test_active_customer_counts_once_per_rolling_window_then_expires(spark):
    events_df = standardized(
        spark, EVENTS, {}, {"event_id": "e2"}, {"ingest_date": DAY_2}
    )
    active_df = trends.count_rolling_active_customers(
        {EVENTS: events_df}, [DAY_1, DAY_2, DAY_3, DAY_4], spans=(1, 2)
    )
    assert [row[2:] for row in collect_rows(active_df)] == [
        (1, 1, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 0),
    ]


def test_drift_is_zero_for_same_distribution_at_different_volume(spark):
    counts = [(DAY_1, "a", 1), (DAY_1, "b", 3), (DAY_2, "a", 10), (DAY_2, "b", 30)]
    counts += [(DAY_3, "b", 1), (DAY_3, "c", 1)]
    schema = "breakdown string, ingest_date date, category string, row_count bigint"
    drift_df = trends.compute_category_drift(
        table(spark, schema, (("types", *row) for row in counts))
    )
    assert collect_rows(
        drift_df, "ingest_date", "baseline_rows", "distance", "new_categories"
    ) == [
        (DAY_2, 4, 0, 0),
        (DAY_3, 44, 0.5, 1),
    ]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 900 = 1 THEN 'warm' ELSE string(id) END AS c"
    df = spark.range(900_000, numPartitions=4).selectExpr(value_expr)
    estimates = dict(
        collect_rows(
            estimate_frequent_values(df, ["c"]), "cell_value", "estimated_count"
        )
    )
    assert estimates == pytest.approx({"hot": 300_000, "warm": 1_000}, abs=225)
