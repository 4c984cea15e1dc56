"""Tests for standardization, deduplication and validation, using synthetic rows for each rule."""

import math

import pytest
from pyspark.sql.functions import lit

from feedsieve import (
    CUSTOMERS,
    EVENTS,
    ORDERS,
    Deliveries,
    Policy,
    Vocabulary,
    clean_feed,
    delivered_on,
    split_quarantine,
    standardize,
    validate,
)
from feedsieve.operators.rules import union_clean_and_quarantined
from tests.builders import (
    DAY_1,
    DAY_2,
    collect_column,
    make_raw_df,
    collect_rows,
    table,
    utc,
)


def winners(spark, feed, *overrides, policy=None):
    return collect_column(
        clean_feed(make_raw_df(spark, feed, *overrides), feed, policy), "arrival_no"
    )


def assert_reasons(spark, feed, cases, policy=None):
    """Assert reject reasons. Each case pairs overrides to a valid row with the expected reason."""
    rows = (
        {feed.key: f"c{n + 1:05}", **overrides}
        for n, (overrides, _) in enumerate(cases)
    )
    raw_dfs = {
        CUSTOMERS: make_raw_df(spark, CUSTOMERS, {}),
        feed: make_raw_df(spark, feed, *rows),
    }
    validated_df = Deliveries(raw_dfs, policy).judged[feed]
    assert collect_column(validated_df, "reject_reason") == [
        reason for _, reason in cases
    ]


def test_customer_dedupe_prioritizes_recency_over_valid_email(spark):
    newer_row = {"created_at": "2024-06-01", "email": "broken"}
    assert winners(spark, CUSTOMERS, newer_row, {}, {"created_at": "junk"}) == [0]
    assert winners(
        spark, CUSTOMERS, {}, {"customer_id": "C00001", "email": "broken"}
    ) == [0]


def test_event_dedupe_prioritizes_valid_timestamp_over_other_fields(spark):
    timestamp_only_row = dict.fromkeys(set(EVENTS.columns) - {"event_id", "event_time"})
    assert winners(spark, EVENTS, timestamp_only_row, {"event_time": "junk"}) == [0]


def test_order_dedupe_prioritizes_completeness_over_recency_and_keeps_last_row_on_ties(
    spark,
):
    later_row = {"order_time": "2025-03-03 11:00:00"}
    assert winners(
        spark, ORDERS, {"amount": "-1"}, {**later_row, "currency": "???"}
    ) == [0]
    assert winners(spark, ORDERS, later_row, later_row, {}) == [1]


def test_dedupe_groups_null_ids_per_day_and_treats_placeholders_as_separate_keys(spark):
    rows = [{"event_id": id_} for id_ in (None, None, " ", "\t", "none")]
    rows.append({"event_id": None, "ingest_date": DAY_2})
    assert winners(spark, EVENTS, *rows) == [1, 3, 4, 5]
    assert winners(spark, EVENTS, *rows, policy=Policy(keep_keyless_rows=True)) == list(
        range(6)
    )


def test_customer_rules(spark):
    cases = [
        ({"status": "actve", "claimed_date": "2099-01-01"}, None),
        ({"customer_id": "guest"}, "missing_customer_id"),
        ({"created_at": "1899-12-31"}, "missing_created_at"),
        ({"email": " none "}, "missing_email"),
        ({"email": "nobody"}, "invalid_email"),
        ({"status": "trial", "country": "BR"}, "invalid_status|invalid_country"),
    ]
    assert_reasons(spark, CUSTOMERS, cases)


def test_event_rules(spark):
    cases = [
        ({"duration_ms": None, "session_id": None}, None),
        ({"duration_ms": "0"}, None),
        ({"duration_ms": "86400000"}, None),
        ({"event_id": "null"}, "missing_event_id"),
        ({"customer_id": "guest"}, "missing_customer_id"),
        ({"event_type": " "}, "missing_event_type"),
        ({"event_time": "junk"}, "invalid_event_time"),
        ({"duration_ms": "-1"}, "negative_duration"),
        ({"duration_ms": "86400001"}, "duration_exceeds_max"),
        (
            {"platform": "tv", "customer_id": "c00002"},
            "missing_platform|orphan_customer_id",
        ),
        ({"ingest_date": DAY_2}, "orphan_customer_id"),
    ]
    assert_reasons(spark, EVENTS, cases)


def test_order_rules(spark):
    cases = [
        ({"status": "failed", "amount": "0"}, None),
        ({"amount": "inf"}, None),
        ({"order_id": None}, "missing_order_id"),
        (
            {"customer_id": "c1", "currency": "???"},
            "missing_customer_id|unknown_currency",
        ),
        ({"order_time": "junk"}, "invalid_order_time"),
        ({"status": "failed", "amount": "NAN"}, "missing_amount"),
        ({"amount": "-1"}, "negative_amount|paid_requires_positive_amount"),
        ({"status": "failed"}, "failed_should_not_have_positive_amount"),
        ({"status": "chargeback", "amount": "0"}, "refund_requires_positive_amount"),
        ({"status": "processing"}, "missing_status"),
        ({"customer_id": "c00002"}, "orphan_customer_id"),
    ]
    assert_reasons(spark, ORDERS, cases)


def test_claimed_date_is_validated_when_enabled(spark):
    policy = Policy(check_claimed_date=True)
    rows = [
        {"claimed_date": claimed_date}
        for claimed_date in (f" {DAY_1}", "3/3/2025", None)
    ]
    mismatch = "ingest_date_mismatch"
    missing = "missing_ingest_date"
    assert_reasons(spark, CUSTOMERS, [*zip(rows, [None, mismatch, missing])], policy)
    for feed in (EVENTS, ORDERS):
        assert_reasons(spark, feed, [*zip(rows, [None, mismatch, mismatch])], policy)


def test_custom_policy_accepts_values_rejected_by_default(spark):
    policy = Policy(
        countries=Vocabulary({"BR": ("brazil",)}),
        similarity_threshold=0.6,
        freeform_times=True,
    )
    row = {
        "country": "Brazil",
        "status": "ban",
        "created_at": "Fri, 28 April 2023 12:33",
    }
    assert_reasons(spark, CUSTOMERS, [(row, None), ({}, "invalid_country")], policy)


def test_validate_handles_unstandardized_rows(spark):
    schema = "arrival_no int, customer_id string, created_at_utc timestamp, email_valid boolean"
    rows = [(0, " C00001", utc(2024, 1, 1), True), (1, "c1", utc(1800, 1, 1), None)]
    constants = {"email": "ada@mail.example", "status": "active", "country": "Mars"}
    customers_df = table(spark, schema, rows).withColumns(
        {k: lit(v) for k, v in constants.items()}
    )
    assert collect_column(validate(customers_df, CUSTOMERS), "reject_reason") == [
        None,
        "invalid_customer_id|created_at_out_of_range|invalid_email",
    ]


def test_validate_accepts_arbitrary_parent_ids_and_flags_orphans_without_parents(spark):
    events_df = standardize(make_raw_df(spark, EVENTS, {}), EVENTS).drop("duration_ms")
    events_df = events_df.withColumn("customer_id", lit(" c1"))
    parents_df = table(
        spark, "ingest_date date, customer_id string", [(DAY_1, "c1"), (DAY_1, "c1 ")]
    )
    validated_df = validate(events_df, EVENTS, parents_df)
    assert sorted(validated_df.columns) == sorted([*events_df.columns, "reject_reason"])
    assert collect_column(validated_df, "reject_reason") == [None]
    assert collect_column(validate(events_df, EVENTS), "reject_reason") == [
        "orphan_customer_id"
    ]


def test_cleans_arbitrary_dataframe_as_single_day(spark):
    schema = "order_id string, order_time bigint, amount double, currency string"
    raw_df = table(
        spark, schema, [("o1", 1736467200, amount, "$") for amount in (1.0, 2.5)]
    )
    raw_df = raw_df.withColumns({"customer_id": lit("C00001"), "status": lit("failed")})
    orders_df = clean_feed(delivered_on(raw_df, DAY_2), ORDERS)
    actual = collect_rows(orders_df, "ingest_date", "order_time_utc", "amount")
    assert actual == [(DAY_2, utc(2025, 1, 10), 2.5)]

    nan_amount_df = validate(
        orders_df.withColumn("amount", lit(math.nan)), ORDERS, orders_df
    )
    assert collect_column(nan_amount_df, "reject_reason") == ["missing_amount"]


def test_missing_columns_fail_standardization_and_reject_all_rows_in_validation(spark):
    raw_df = make_raw_df(spark, EVENTS, {"event_id": None})
    with pytest.raises(ValueError, match="lack the columns platform"):
        standardize(raw_df.drop("platform"), EVENTS)
    validated_df = validate(
        standardize(raw_df, EVENTS).drop("platform", "event_type"), EVENTS
    )
    assert collect_column(validated_df, "reject_reason") == [
        "missing_required_columns:event_type,platform"
    ]


def test_split_quarantine_preserves_all_rows_and_extra_columns(spark):
    raw_df = make_raw_df(spark, CUSTOMERS, {}, {"customer_id": None}).withColumn(
        "plan", lit("pro")
    )
    validated_df = validate(clean_feed(raw_df, CUSTOMERS), CUSTOMERS)
    clean_df, quarantine_df = split_quarantine(validated_df)
    assert "reject_reason" not in clean_df.columns
    assert collect_rows(clean_df, "arrival_no", "plan") == [(0, "pro")]
    assert collect_rows(
        union_clean_and_quarantined(clean_df, quarantine_df), *validated_df.columns
    ) == collect_rows(validated_df)
