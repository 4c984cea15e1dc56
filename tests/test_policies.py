"""Tests for comparing validation outcomes between two policies."""

from feedsieve import CUSTOMERS, EVENTS, Deliveries, Policy
from feedsieve.analytics.policies import diff_validation_outcomes
from feedsieve.queries.validation import ingest_with_freeform_times
from tests.builders import make_raw_df, collect_rows

LONG_FORM_TIMESTAMP = "Monday, 3 March 2025 11:00"


def test_policy_diff_reports_deduplication_changes_and_facts_of_newly_valid_customers(
    spark,
):
    customers = [{}, {"customer_id": "c00002", "created_at": LONG_FORM_TIMESTAMP}]
    events = [
        {},
        {"event_time": LONG_FORM_TIMESTAMP},
        {"event_id": "e2", "customer_id": "c00002"},
        {"event_id": "e3", "event_time": LONG_FORM_TIMESTAMP, "platform": None},
        {"event_id": "e4", "event_time": "junk"},
        {"event_id": None},
        {"event_id": None},
    ]
    raw_dfs = {
        CUSTOMERS: make_raw_df(spark, CUSTOMERS, *customers),
        EVENTS: make_raw_df(spark, EVENTS, *events),
    }
    proposed_policy = Policy(freeform_times=True, keep_keyless_rows=True)
    diff_df = diff_validation_outcomes(
        Deliveries(raw_dfs).judged, Deliveries(raw_dfs, proposed_policy).judged
    )
    assert collect_rows(
        diff_df, "feed", "arrival_no", "fate_before", "fate_after", "reason_after"
    ) == [
        ("customers", 1, "quarantined", "clean", None),
        ("events", 0, "clean", "dropped", None),
        ("events", 1, "dropped", "clean", None),
        ("events", 2, "quarantined", "clean", None),
        ("events", 3, "quarantined", "quarantined", "missing_platform"),
        ("events", 5, "dropped", "quarantined", "missing_event_id"),
    ]
