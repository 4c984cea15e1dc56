"""Tests for the streaming jobs. Each delivery is processed by restarting from the checkpoint."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedsieve import CUSTOMERS, EVENTS, ORDERS, Deliveries, erase
from feedsieve.plans.merge import CurrentCustomers, OrderState
from feedsieve.plans.replay import release_orphans
from feedsieve.streaming.alerts import PartialLoadMonitor
from feedsieve.streaming.batches import prefilter_by_key_hash, stream_feed
from feedsieve.streaming.counters import (
    count_hourly_events,
    count_rule_failures,
    get_rule_counters_table,
)
from feedsieve.streaming.ingest import (
    get_distinct_table,
    get_deferred_table,
    ingest_streams,
    pass_distinct_rows,
)
from feedsieve.streaming.landing import (
    summarize_ingested_files,
    get_raw_table,
    watch_landing,
)
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    write_landing_file,
    make_raw_df,
    collect_rows,
    table,
    utc,
)


class StreamSource:
    """A streaming source directory that tests write raw rows to."""

    def __init__(self, spark, root: Path, feed):
        self._spark = spark
        self._feed = feed
        self._folder = root / feed.name
        self._numbers = count()
        self._folder.mkdir()
        self.stream = stream_feed(spark, str(self._folder), feed)

    def deliver(self, *overrides):
        numbered_rows = [
            {"arrival_no": next(self._numbers), **row} for row in overrides
        ]
        arrow_table = make_raw_df(self._spark, self._feed, *numbered_rows).toArrow()
        path = self._folder / f"{next(self._numbers)}.parquet"
        column_mapping = {
            "ingest_date": "partition_date",
            "claimed_date": "ingest_date",
        }
        hidden_path = path.with_name(f".{path.name}")
        pq.write_table(arrow_table.rename_columns(column_mapping), hidden_path)
        hidden_path.rename(path)


def delete_last_commit(store):
    """Simulate a crash between writing and committing the last batch, so that it is retried."""
    commits = Path(store.root).glob("streams/*/progress/commits/[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture
def events(spark, tmp_path):
    return StreamSource(spark, tmp_path, EVENTS)


@pytest.fixture
def store_with_customers(spark, store):
    snapshots = make_raw_df(
        spark, CUSTOMERS, *({"ingest_date": day} for day in (DAY_1, DAY_2, DAY_3))
    )
    store.ingest(Deliveries({CUSTOMERS: snapshots}))
    return store


def test_higher_ranked_duplicate_replaces_quarantined_row_and_lower_ranked_is_ignored(
    events, store_with_customers
):
    store, results = store_with_customers, []
    for row in (
        {"platform": "tv", "arrival_no": 9},
        {"arrival_no": 5},
        {"arrival_no": 4},
    ):
        events.deliver(row)
        ingest_streams({EVENTS: events.stream}, store).awaitTermination()
        results += collect_rows(
            store.judged(EVENTS)[EVENTS], "arrival_no", "reject_reason"
        )
    assert results == [(9, "missing_platform"), (5, None), (5, None)]


def test_order_is_revalidated_when_its_customer_changes(spark, tmp_path, store):
    customers, orders = (
        StreamSource(spark, tmp_path, feed) for feed in (CUSTOMERS, ORDERS)
    )
    newer_but_invalid = {"created_at": "2024-06-01", "country": "Mars"}
    streams = {CUSTOMERS: customers.stream, ORDERS: orders.stream}
    reasons = []
    for source, row in ((orders, {}), (customers, {}), (customers, newer_but_invalid)):
        source.deliver(row)
        ingest_streams(streams, store).awaitTermination()
        reasons += collect_rows(store.judged(ORDERS)[ORDERS], "reject_reason")
    assert reasons == [("orphan_customer_id",), (None,), ("orphan_customer_id",)]


def test_late_order_is_validated_without_rewriting_other_feeds(spark, tmp_path, store):
    sources = {
        feed: StreamSource(spark, tmp_path, feed)
        for feed in (CUSTOMERS, EVENTS, ORDERS)
    }
    streams = {feed: source.stream for feed, source in sources.items()}
    other_files = []
    for incoming_feeds in ((CUSTOMERS, EVENTS), (ORDERS,)):
        for feed in incoming_feeds:
            sources[feed].deliver({})
        ingest_streams(streams, store).awaitTermination()
        other_files.append(
            [store.clean(feed).read().inputFiles() for feed in (CUSTOMERS, EVENTS)]
        )
    assert all(other_files[0]) and other_files[0] == other_files[1]
    assert collect_rows(store.clean(ORDERS).read(), "order_id") == [("o1",)]


def test_batch_rewrites_only_partitions_with_superseded_rows(
    spark, tmp_path, events, store_with_customers
):
    store = store_with_customers
    stream = stream_feed(spark, str(tmp_path / EVENTS.name), EVENTS, files_per_batch=1)

    def ingest_and_list_files(*batches):
        for batch in batches:
            events.deliver(*batch)
        ingest_streams({EVENTS: stream}, store).awaitTermination()
        return set(Path(store.root).glob("*/events/*/*/part-*"))

    initial_files = ingest_and_list_files(*([{"event_id": f"e{n}"}] for n in range(10)))
    files_after_insert = ingest_and_list_files(
        [{"event_id": "new"}, {"event_id": "e2", "session_id": None}]
    )
    assert initial_files < files_after_insert
    files_after_update = ingest_and_list_files(
        [{"event_id": "e4", "duration_ms": "-1"}]
    )
    assert {file.parent.name for file in files_after_insert - files_after_update} == {
        "batch_id=4"
    }

    delete_last_commit(store)
    ingest_and_list_files()
    expected = dict.fromkeys([*(f"e{n}" for n in range(10)), "new"]) | {
        "e4": "negative_duration"
    }
    stored_df = store.judged(EVENTS)[EVENTS]
    assert collect_rows(stored_df, "event_id", "reject_reason") == sorted(
        expected.items()
    )


def test_existing_rows_are_prefiltered_without_a_shuffle(spark, capsys):
    existing_df = make_raw_df(spark, EVENTS, {}, {"event_id": None}, {"event_id": "e2"})
    candidates_df = prefilter_by_key_hash(
        existing_df, make_raw_df(spark, EVENTS, {}, {"event_id": None}), ["event_id"]
    )
    candidates_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert collect_rows(candidates_df, "event_id") == [(None,), ("e1",)]


def test_stream_defers_rows_for_days_written_by_daily_job(
    spark, tmp_path, store_with_customers
):
    store = store_with_customers
    customers = StreamSource(spark, tmp_path, CUSTOMERS)
    customers.deliver({"ingest_date": DAY_4}, {"customer_id": "c00002"})
    ingest_streams({CUSTOMERS: customers.stream}, store).awaitTermination()
    assert collect_rows(get_deferred_table(store, CUSTOMERS).read(), "customer_id") == [
        ("c00002",)
    ]
    assert (
        collect_rows(store.clean(CUSTOMERS).read(), "customer_id") == [("c00001",)] * 4
    )


def test_orphans_can_be_released_into_a_streamed_day(events, store_with_customers):
    store = store_with_customers
    for event_id in ("e1", "e2"):
        events.deliver({"event_id": event_id, "ingest_date": DAY_4})
        ingest_streams({EVENTS: events.stream}, store).awaitTermination()
    release_orphans(store)
    stored_rows = collect_rows(
        store.judged(EVENTS)[EVENTS], "event_id", "reject_reason"
    )
    assert stored_rows == [("e1", None), ("e2", None)]


def test_each_distinct_row_is_emitted_once_even_if_a_batch_is_retried(events, store):
    blank = {"event_id": None, "event_time": None}
    other_day = {"ingest_date": DAY_2}
    for batch in ([{}, {"platform": "Browser"}, blank], [blank, {}, other_day]):
        events.deliver(*batch)
        pass_distinct_rows(events.stream, EVENTS, store).awaitTermination()
    delete_last_commit(store)
    pass_distinct_rows(events.stream, EVENTS, store).awaitTermination()
    emitted = collect_rows(
        get_distinct_table(store, EVENTS).read(), "batch_id", "ingest_date", "event_id"
    )
    assert emitted == [(0, DAY_1, None), (0, DAY_1, "e1"), (1, DAY_2, "e1")]


def test_hourly_counts_apply_updates_and_retractions_idempotently(
    events, store_with_customers
):
    store = store_with_customers
    next_hour = {"event_time": "2025-03-03 11:00:00"}
    first_batch = [{}, {"event_id": "e2"}, {"event_id": "e3", **next_hour}]
    second_batch = [
        next_hour,
        {"event_id": "e2", "duration_ms": "-1"},
        {"event_id": "e3"},
    ]
    for batch in (first_batch, second_batch):
        events.deliver(*batch)
        count_hourly_events(events.stream, store).awaitTermination()
    delete_last_commit(store)
    count_hourly_events(events.stream, store).awaitTermination()
    assert collect_rows(store.hourly_events.read()) == [(DAY_1, utc(2025, 3, 3, 11), 2)]


def test_rule_counters_accumulate_across_restarts(events, store):
    for batch in (
        [{}, {"platform": "tv"}],
        [{"platform": None, "event_time": "junk"}, {}],
    ):
        events.deliver(*batch)
        count_rule_failures(events.stream, EVENTS, store).awaitTermination()
    counters_df = get_rule_counters_table(store, EVENTS).read()
    assert counters_df.count() == 7
    assert collect_rows(
        counters_df.filter("failures > 0"), "rule", "rows_seen", "failure_rate"
    ) == [
        ("invalid_event_time", 4, 0.25),
        ("missing_platform", 4, 0.5),
    ]


def test_running_stream_updates_counters_after_each_batch(events, store):
    query = count_rule_failures(events.stream, EVENTS, store, every="100 milliseconds")
    row_counts = []
    try:
        for _ in range(2):
            events.deliver({})
            query.processAllAvailable()
            row_counts.append(
                get_rule_counters_table(store, EVENTS).read().first().rows_seen
            )
    finally:
        query.stop()
    assert row_counts == [1, 2]


def test_backlog_is_split_by_files_per_batch(spark, tmp_path, events, store):
    for event_id in ("e1", "e2"):
        events.deliver({"event_id": event_id})
    stream = stream_feed(spark, str(tmp_path / EVENTS.name), EVENTS, files_per_batch=1)
    pass_distinct_rows(stream, EVENTS, store).awaitTermination()
    assert collect_rows(get_distinct_table(store, EVENTS).read(), "batch_id") == [
        (0,),
        (1,),
    ]


def test_day_is_evaluated_only_after_later_day_arrives_or_explicit_close(
    spark, events, store_with_customers
):
    store = store_with_customers
    stale_and_earlier_counts = [(DAY_1, 999), (DAY_1.replace(day=1), 10)]
    history_df = table(
        spark, "ingest_date date, events_clean bigint", stale_and_earlier_counts
    )
    closed_days = []
    for batch in ([{}], [{"event_id": "e2"}, {"ingest_date": DAY_3}]):
        events.deliver(*batch)
        PartialLoadMonitor(store, DAY_1, history_df).start(
            events.stream
        ).awaitTermination()
        closed_days.append(store.alerts.table.stored_days())
    assert closed_days == [[], [DAY_1, DAY_2]]

    monitor = PartialLoadMonitor(store, DAY_1, history_df)
    monitor.close_through(DAY_4)
    assert collect_rows(monitor.verdicts.read()) == [
        (DAY_1, 1, 2, "medium", 10.0, True),
        (DAY_2, 0, 0, "high", 6.0, True),
        (DAY_3, 1, 1, "medium", 2.0, False),
        (DAY_4, 0, 0, "high", 1.5, True),
    ]


def test_files_are_ingested_once_regardless_of_date_header_or_corruption(
    tmp_path, store
):
    landing_dir = tmp_path / "landing"
    deliveries = [
        (DAY_2, "orders_raw.csv", "order_id,customer_id\no1,c00001\no2,guest\n"),
        (DAY_1, "orders_raw_late.csv", 'customer_id,order_id\nc00002,o3\nc00003,"torn'),
    ]
    for delivery in deliveries:
        write_landing_file(landing_dir, *delivery)
        watch_landing(str(landing_dir), store).awaitTermination()
    delete_last_commit(store)
    for _ in range(2):
        watch_landing(str(landing_dir), store).awaitTermination()
    assert collect_rows(get_raw_table(store, ORDERS).read(), "order_id") == [
        ("o1",),
        ("o2",),
        ("o3",),
    ]
    assert collect_rows(summarize_ingested_files(store)) == [
        (DAY_1, "orders", "orders_raw_late.csv", 1, 1, 1),
        (DAY_2, "orders", "orders_raw.csv", 2, 0, 1),
    ]


def test_streamed_file_preserves_unexpected_columns(tmp_path, store):
    write_landing_file(
        tmp_path,
        DAY_1,
        "orders_raw.csv",
        "order_id,Amount,campaign,email\no1,5,spring,x\n",
    )
    watch_landing(str(tmp_path), store).awaitTermination()
    extras = get_raw_table(store, ORDERS).read().first().extras
    assert extras == {"Amount": "5", "campaign": "spring", "email": "x"}


def test_erasure_removes_customer_from_all_tables_and_streams_resume(
    spark, tmp_path, store
):
    def find_dirs_containing(text):
        return {
            file.relative_to(store.root).parts[0]
            for file in Path(store.root).rglob("*.parquet")
            if text in str(pq.ParquetFile(file).read().to_pylist()).lower()
        }

    def run_streams():
        streams = {CUSTOMERS: customers.stream, ORDERS: orders.stream}
        ingest_streams(streams, store).awaitTermination()
        pass_distinct_rows(orders.stream, ORDERS, store).awaitTermination()

    customers, orders = (
        StreamSource(spark, tmp_path, feed) for feed in (CUSTOMERS, ORDERS)
    )
    customers.deliver({}, {"customer_id": "c00002"})
    orders.deliver({}, {"order_id": "o2", "customer_id": "c00002"})
    run_streams()
    csv_text = 'order_id,customer_id\no1,c00001\no2, C00002\noc00001x,c00002,"torn'
    write_landing_file(tmp_path / "landing", DAY_1, "orders_raw.csv", csv_text)
    watch_landing(str(tmp_path / "landing"), store).awaitTermination()
    OrderState(store).merge(store.clean(ORDERS).read())
    CurrentCustomers(store).merge(store.judged(CUSTOMERS)[CUSTOMERS])
    all_dirs = {"clean", "streams", "distinct", "raw", "current"}
    assert find_dirs_containing("c00002") == all_dirs

    erase(spark, store.root, table(spark, "customer_id string", [("c00002",)]))
    assert (find_dirs_containing("c00002"), find_dirs_containing("c00001")) == (
        set(),
        all_dirs,
    )
    assert collect_rows(OrderState(store).read(), "order_id") == [("o1",)]

    orders.deliver({}, {"order_id": "o3", "ingest_date": DAY_2})
    run_streams()
    emitted = collect_rows(
        get_distinct_table(store, ORDERS).read(), "order_id", "batch_id"
    )
    assert emitted == [("o1", 0), ("o3", 1)]
    assert collect_rows(store.judged(ORDERS)[ORDERS], "order_id") == [("o1",), ("o3",)]
    assert find_dirs_containing("c00002") == set()
