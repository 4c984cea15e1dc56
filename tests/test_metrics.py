import pytest
from pyspark.sql.functions import lit

from feedsieve import CUSTOMERS, EVENTS, FEEDS, ORDERS, Deliveries
from feedsieve.feeds import get_fact_tables
from feedsieve.metrics.daily import build_daily_metrics
from feedsieve.metrics.quality import compute_duplicate_rate_by_columns
from feedsieve.metrics.report import build_report_documents, compute_validation_stats
from feedsieve.metrics.volumes import count_hourly_events
from feedsieve.session import materialize
from tests.builders import DAY_1, DAY_2, make_raw_df, collect_rows, table, utc


@pytest.fixture(scope="module")
def deliveries(spark):
    customers = [
        {},
        {"customer_id": "c00002"},
        {"customer_id": "c00003", "email": None},
    ]
    events = [
        {"event_time": "2025-03-03 00:10:00"},
        {"event_time": "2025-03-03 00:10:00"},
        {
            "event_id": "e2",
            "event_time": "2025-03-02T19:50:00-05:00",
            "duration_ms": "200",
        },
        {
            "event_id": "e3",
            "event_type": "view",
            "customer_id": "c00002",
            "duration_ms": "300",
        },
        {"event_id": "e4", "event_time": "junk", "duration_ms": "9000"},
    ]
    orders = [{}, {"order_id": "o2", "amount": "20", "currency": "€"}]
    feed_overrides = zip(FEEDS, (customers, events, orders))
    return Deliveries(
        {
            feed: make_raw_df(spark, feed, *overrides)
            for feed, overrides in feed_overrides
        }
    )


@pytest.fixture(scope="module")
def judged(deliveries):
    return {feed: materialize(df) for feed, df in deliveries.judged.items()}


def test_hourly_counts_omit_hours_without_events(deliveries):
    assert collect_rows(count_hourly_events(deliveries.clean[EVENTS])) == [
        (DAY_1, utc(2025, 3, 3, 0), 2),
        (DAY_1, utc(2025, 3, 3, 10), 1),
    ]


def test_daily_metrics_for_populated_and_empty_days(judged):
    populated, empty = (
        build_daily_metrics(judged, [DAY_1, DAY_2]).orderBy("ingest_date").collect()
    )
    assert len(populated) == 34
    assert populated[1:12] == (3, 2, 1, 4, 3, 1, 2, 2, 0, 2, 1)
    assert (
        populated.quarantine_rate_customers,
        populated.invalid_event_timestamp_rate,
    ) == (1 / 3, 0.25)
    assert populated[27:31] == pytest.approx((200, 290, 15, 19.5))
    assert populated[31:] == ({"login": 2, "view": 1}, {"web": 3}, {"paid": 2})
    assert empty[1:] == (0,) * 30 + ({},) * 3


def test_computes_duplicate_rates_on_validated_rows(judged):
    duplicate_row_df = judged[EVENTS].filter("event_id = 'e1'")
    duplicate_id_df = (
        judged[EVENTS].filter("event_id = 'e2'").withColumn("session_id", lit("other"))
    )
    events_df = judged[EVENTS].union(duplicate_row_df).union(duplicate_id_df)
    row = build_daily_metrics({**judged, EVENTS: events_df}, [DAY_1]).first()
    assert (row.duplicate_id_rate_events, row.duplicate_fullrow_rate_events) == (
        4 / 6,
        2 / 6,
    )


def test_computes_duplicate_rates_before_deduplication(deliveries, judged):
    row = build_daily_metrics(
        judged, [DAY_1], before_dedupe=get_fact_tables(deliveries.standardized)
    ).first()
    assert (row.duplicate_id_rate_events, row.duplicate_fullrow_rate_events) == (
        0.4,
        0.4,
    )
    assert (row.invalid_event_timestamp_rate, row.events_total) == (0.2, 4)


def test_daily_metrics_handle_external_data_with_orphans_nulls_and_missing_columns(
    judged,
):
    external_dfs = {
        CUSTOMERS: judged[CUSTOMERS].filter("customer_id = 'c00002'").drop("email"),
        EVENTS: judged[EVENTS].drop("duration_ms", "platform", "event_type"),
        ORDERS: judged[ORDERS].withColumns(
            dict.fromkeys(["currency", "status"], lit(None))
        ),
    }
    row = build_daily_metrics(external_dfs, [DAY_1]).first()
    assert (row.orphan_customer_rate_events, row.orphan_customer_rate_orders) == (
        2 / 3,
        1.0,
    )
    assert (row.null_rate_orders_currency, row.orders_by_status) == (1.0, {"NULL": 2})
    assert (row.null_rate_customers_email, row.duration_ms_p50) == (0, 0)
    assert row.events_by_platform == {}


def test_duplicate_rate_counts_all_occurrences_and_ignores_unknown_columns(spark):
    df = table(
        spark, "ingest_date date, id string, n int", zip([DAY_1] * 4, "aabc", range(4))
    )
    rates = [
        compute_duplicate_rate_by_columns(df, columns).first().duplicate_rate
        for columns in (["id", "x"], None, ["x"])
    ]
    assert rates == [0.5, 0.0, 0.0]


def test_report_counts_duplicates_in_non_deduplicated_input(judged):
    with_duplicates = {
        **judged,
        ORDERS: judged[ORDERS].union(judged[ORDERS].filter("order_id = 'o1'")),
    }
    report = (
        build_report_documents(compute_validation_stats(with_duplicates, [DAY_1]))
        .first()
        .asDict(True)
    )
    assert report["orders"]["duplicates"] == {"full_row": 2, "order_id": 2}
    assert report["customers"]["by_reason"] == {"missing_email": 1}
