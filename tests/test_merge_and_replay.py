import pytest

from feedsieve import CUSTOMERS, EVENTS, ORDERS, Deliveries, standardize
from feedsieve.plans.merge import CurrentCustomers, OrderState
from feedsieve.plans.replay import release_orphans
from feedsieve.sources.day_table import DayTable
from tests.builders import DAY_1, DAY_2, DAY_3, DAY_4, make_raw_df, collect_rows


def test_late_arriving_day_updates_first_status_but_not_current_status(spark, store):
    state = OrderState(store)
    for day, status in ((DAY_3, "chargeback"), (DAY_1, "paid"), (DAY_3, "refunded")):
        row = {"ingest_date": day, "status": status}
        state.merge(standardize(make_raw_df(spark, ORDERS, row), ORDERS))
    actual = collect_rows(
        state.read(), "status", "first_status", "first_day", "last_day"
    )
    assert actual == [("refunded", "paid", DAY_1, DAY_3)]


def test_merge_flags_quarantined_and_absent_customers_and_keeps_last_clean_record(
    spark, store
):
    current_customers = CurrentCustomers(store)
    first_snapshot = [{"customer_id": f"c0000{n}"} for n in (1, 2, 3)]
    second_snapshot = [
        {"customer_id": f"c0000{n}", "country": country, "ingest_date": DAY_2}
        for n, country in ((1, "UK"), (2, "Mars"), (4, "Mars"))
    ]
    for snapshot in (first_snapshot, second_snapshot, second_snapshot):
        deliveries = Deliveries({CUSTOMERS: make_raw_df(spark, CUSTOMERS, *snapshot)})
        current_customers.merge(deliveries.judged[CUSTOMERS])
    assert collect_rows(
        current_customers.read(),
        "customer_id",
        "country",
        "last_clean_day",
        "latest_state",
    ) == [
        ("c00001", "GB", DAY_2, "clean"),
        ("c00002", "US", DAY_1, "quarantined"),
        ("c00003", "US", DAY_1, "absent"),
    ]


def test_replay_recovers_from_partial_failure_and_is_idempotent(
    spark, store, monkeypatch
):
    snapshots = [{"ingest_date": DAY_2}, {"ingest_date": DAY_4, "country": "IN"}]
    events = [
        {"ingest_date": DAY_1},
        {"ingest_date": DAY_3},
        {"ingest_date": DAY_3, "event_id": "e2", "customer_id": "c00002"},
        {"ingest_date": DAY_3, "event_id": "e3", "platform": "tv"},
    ]
    overrides = {CUSTOMERS: snapshots, EVENTS: events}
    deliveries = Deliveries(
        {feed: make_raw_df(spark, feed, *overrides[feed]) for feed in overrides}
    )
    store.ingest(deliveries)

    def raise_os_error(*_):
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DayTable, "replace", raise_os_error)
        release_orphans(store)

    decisions = collect_rows(
        release_orphans(store), "arrival_no", "matched_day", "country"
    )
    assert decisions == [(0, DAY_2, "US"), (1, DAY_2, "US"), (2, None, None)]
    assert collect_rows(release_orphans(store), "arrival_no", "released") == [
        (2, False)
    ]
    assert collect_rows(store.clean(EVENTS).read(), "arrival_no") == [(0,), (1,)]
    assert collect_rows(store.quarantine(EVENTS).read(), "arrival_no") == [(2,), (3,)]
