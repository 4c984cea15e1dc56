"""Tests for how many times full rows are shuffled and written.

The synthetic events have long, random session IDs, so the dataset has a known size and the bytes
used by keys and metrics are small by comparison.
"""

from base64 import b64encode
from random import Random

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from feedsieve import CUSTOMERS, EVENTS, Deliveries, Policy, clean_feed, erase, run
from feedsieve.operators.layout import shuffle_packed
from feedsieve.operators.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from feedsieve.plans.audit import audit_days
from feedsieve.plans.ingest import standardize
from feedsieve.plans.replay import release_orphans
from feedsieve.streaming.ingest import (
    get_distinct_table,
    ingest_streams,
    pass_distinct_rows,
)
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    write_landing_day,
    make_raw_df,
    collect_rows,
    table,
)
from tests.test_streaming import StreamSource
from tests.work import capture_task_metrics

ROWS, ROW_BYTES = 500, 4_000
DATASET_BYTES = ROWS * ROW_BYTES
DAYS = (DAY_1, DAY_2, DAY_3)


def make_large_events(prefix="e", **overrides):
    rng = Random(prefix)
    session_ids = (
        b64encode(rng.randbytes(ROW_BYTES * 3 // 4)).decode() for _ in range(ROWS)
    )
    return [
        {"event_id": f"{prefix}{n}", "session_id": session_id, **overrides}
        for n, session_id in enumerate(session_ids)
    ]


def make_customer_snapshots(spark, *days):
    return make_raw_df(spark, CUSTOMERS, *({"ingest_date": day} for day in days))


def test_stream_shuffles_new_rows_once_and_never_shuffles_rewritten_rows(
    spark, tmp_path, store
):
    store.ingest(Deliveries({CUSTOMERS: make_customer_snapshots(spark, DAY_1)}))
    source = StreamSource(spark, tmp_path, EVENTS)
    for batch in (make_large_events(), [*make_large_events("f"), {"event_id": "e0"}]):
        source.deliver(*batch)
        with capture_task_metrics(spark) as metrics:
            ingest_streams({EVENTS: source.stream}, store).awaitTermination()
        assert 0.9 * DATASET_BYTES < metrics.shuffled < 1.3 * DATASET_BYTES
    assert store.clean(EVENTS).read().count() == 2 * ROWS


def test_stream_upsert_keeps_latest_rows_above_broadcast_threshold(
    spark, tmp_path, store, configure
):
    configure(BROADCAST_BYTES_SETTING, 100)
    source = StreamSource(spark, tmp_path, EVENTS)
    keys = [(day, f"e{n}") for day, size in zip(DAYS, (1, 1, 9)) for n in range(size)]
    for session_id in ("first", "second"):
        source.deliver(
            *(
                {"ingest_date": d, "event_id": e, "session_id": session_id}
                for d, e in keys
            )
        )
        ingest_streams({EVENTS: source.stream}, store).awaitTermination()
    stored_rows = collect_rows(
        store.judged(EVENTS)[EVENTS], "ingest_date", "event_id", "session_id"
    )
    assert stored_rows == [(*key, "second") for key in keys]


@pytest.mark.parametrize("policy", [Policy(), Policy(keep_keyless_rows=True)])
def test_dedupe_by_day_splits_large_day_and_reduces_hot_key_before_shuffle(
    spark, configure, policy
):
    configure(ROWS_PER_TASK_SETTING, 1_000)
    large_day_rows = [{"event_id": f"e{n % 1_500}"} for n in range(2_000)]
    hot_key_rows = [{"event_id": "stuck"}] * 9_000
    small_day_rows = [{"ingest_date": DAY_2, "event_id": None}] * 3
    raw_df = make_raw_df(spark, EVENTS, *large_day_rows, *hot_key_rows, *small_day_rows)
    with capture_task_metrics(spark) as metrics:
        deduped_df = clean_feed(raw_df, EVENTS, policy, by_day=True)
        actual = collect_rows(deduped_df)
    assert actual == collect_rows(clean_feed(raw_df, EVENTS, policy))
    assert metrics.shuffled_rows < 3_000
    partition_ids_df = deduped_df.select(
        "ingest_date", spark_partition_id().alias("task")
    )
    tasks_per_day = dict(
        collect_rows(
            partition_ids_df.groupBy("ingest_date").agg(count_distinct("task"))
        )
    )
    assert tasks_per_day[DAY_1] >= 3 and tasks_per_day[DAY_2] == 1


def test_stream_emits_distinct_rows_with_one_shuffle(spark, tmp_path, store):
    source = StreamSource(spark, tmp_path, EVENTS)
    for batch in (
        make_large_events(),
        make_large_events("f") + make_large_events()[:5],
    ):
        source.deliver(*batch)
        with capture_task_metrics(spark) as metrics:
            pass_distinct_rows(source.stream, EVENTS, store).awaitTermination()
        assert 0.9 * DATASET_BYTES < metrics.shuffled < 1.3 * DATASET_BYTES
    assert get_distinct_table(store, EVENTS).read().count() == 2 * ROWS


def test_stream_drops_duplicates_above_broadcast_threshold(
    spark, tmp_path, store, configure
):
    configure(BROADCAST_BYTES_SETTING, 200)
    source = StreamSource(spark, tmp_path, EVENTS)
    initial_keys = [
        (day, f"e{n:02}") for day, size in zip(DAYS, (1, 1, 20)) for n in range(size)
    ]
    new_keys = [(day, "fresh") for day in DAYS]
    for keys in (initial_keys, initial_keys + new_keys):
        source.deliver(
            *({"ingest_date": day, "event_id": event_id} for day, event_id in keys)
        )
        pass_distinct_rows(source.stream, EVENTS, store).awaitTermination()
    emitted_rows = collect_rows(
        get_distinct_table(store, EVENTS).read(), "batch_id", "ingest_date", "event_id"
    )
    assert emitted_rows == [(0, *key) for key in initial_keys] + [
        (1, *key) for key in new_keys
    ]


def test_erasure_writes_remaining_rows_once_without_shuffling_them(spark, store):
    events_df = make_raw_df(
        spark, EVENTS, *make_large_events(), {"event_id": "x", "customer_id": "c00002"}
    )
    store.ingest(
        Deliveries(
            {CUSTOMERS: make_customer_snapshots(spark, DAY_2), EVENTS: events_df}
        )
    )
    with capture_task_metrics(spark) as metrics:
        erase(spark, store.root, table(spark, "customer_id string", [("c00002",)]))
    assert (
        metrics.shuffled < 0.3 * DATASET_BYTES
        and 0.5 * DATASET_BYTES < metrics.written < 1.3 * DATASET_BYTES
    )
    assert store.quarantine(EVENTS).read().count() == ROWS


def test_rerun_shuffles_redelivered_rows_once(spark, tmp_path, store):
    initial_dfs = {
        CUSTOMERS: make_customer_snapshots(spark, DAY_1),
        EVENTS: make_raw_df(spark, EVENTS, {"event_id": "x"}),
    }
    store.ingest(Deliveries(initial_dfs))
    write_landing_day(tmp_path, DAY_1, events=make_large_events())
    with capture_task_metrics(spark) as metrics:
        run(spark, tmp_path, store.root, DAY_1)
    assert 0.9 * DATASET_BYTES < metrics.shuffled < 1.3 * DATASET_BYTES
    assert store.clean(EVENTS).read().count() == ROWS


def test_multi_day_ingest_shuffles_once_and_writes_one_file_per_day(spark, store):
    rows = [row for day in DAYS for row in make_large_events(str(day), ingest_date=day)]
    raw_dfs = {
        CUSTOMERS: make_customer_snapshots(spark, *DAYS),
        EVENTS: make_raw_df(spark, EVENTS, *rows),
    }
    with capture_task_metrics(spark) as metrics:
        store.ingest(Deliveries(raw_dfs))
    assert 0.9 * DATASET_BYTES < metrics.shuffled / len(DAYS) < 1.3 * DATASET_BYTES
    clean_df = store.clean(EVENTS).read()
    assert (clean_df.count(), len(clean_df.inputFiles())) == (len(rows), len(DAYS))


def test_resuming_partially_written_day_shuffles_rows_once(spark, tmp_path, store):
    write_landing_day(tmp_path, DAY_1, events=make_large_events())
    store.journal.enter(1, "started", [DAY_1])
    with capture_task_metrics(spark) as metrics:
        assert run(spark, tmp_path, store.root, DAY_1, resume=True).written == [DAY_1]
    assert 0.9 * DATASET_BYTES < metrics.shuffled < 1.3 * DATASET_BYTES


def test_replay_releases_orphans_without_shuffling_them(spark, store):
    events_df = make_raw_df(
        spark, EVENTS, *make_large_events(), {"event_id": "x", "platform": "tv"}
    )
    store.ingest(
        Deliveries(
            {CUSTOMERS: make_customer_snapshots(spark, DAY_2), EVENTS: events_df}
        )
    )
    with capture_task_metrics(spark) as metrics:
        release_orphans(store)
    assert (
        metrics.shuffled < 0.3 * DATASET_BYTES
        and 0.5 * DATASET_BYTES < metrics.written < 1.3 * DATASET_BYTES
    )
    assert collect_rows(store.quarantine(EVENTS).read(), "event_id") == [("x",)]

    with capture_task_metrics(spark) as metrics:
        audit_rows = collect_rows(
            audit_days(store, [DAY_1]).filter("feed = 'events'"), "clean", "faults"
        )
    assert metrics.shuffled_rows < ROWS / 5
    assert audit_rows[0][0] == ROWS and "doubled_rows" not in audit_rows[0][1]


def test_ingesting_and_releasing_orphans_shuffles_once_in_total(spark, store):
    raw_dfs = {
        CUSTOMERS: make_customer_snapshots(spark, DAY_2),
        EVENTS: make_raw_df(spark, EVENTS, *make_large_events()),
    }
    with capture_task_metrics(spark) as metrics:
        store.ingest(Deliveries(raw_dfs))
        release_orphans(store)
    assert 0.9 * DATASET_BYTES < metrics.shuffled < 1.3 * DATASET_BYTES
    assert (
        store.clean(EVENTS).read().count() == ROWS
        and store.quarantine(EVENTS).read().isEmpty()
    )


def test_packing_short_strings_reduces_dedupe_shuffle_bytes(spark):
    rng = Random(0)
    events = [
        {
            "event_id": f"e{n}",
            "event_type": rng.choice(["login", "page_view", "feature_use", "error"]),
            "platform": rng.choice(["web", "ios", "android", None]),
            "session_id": rng.choice([None, f"s{rng.getrandbits(24):x}"]),
        }
        for n in range(5_000)
    ]
    raw_df = make_raw_df(spark, EVENTS, *events).coalesce(1).localCheckpoint()
    with capture_task_metrics(spark) as baseline_metrics:
        collect_rows(standardize(raw_df, EVENTS).repartition(2, "ingest_date"))
    with capture_task_metrics(spark) as packed_metrics:
        assert len(collect_rows(clean_feed(raw_df, EVENTS, by_day=True))) == len(events)
    assert packed_metrics.shuffled < 0.95 * baseline_metrics.shuffled


def test_packed_strings_round_trip_byte_for_byte(spark):
    # Synthetic values include the packing marker bytes and deliberately invalid UTF-8.
    values = [
        None,
        b"",
        b"a",
        b"\x1f",
        b"\x1e",
        b"a\x1fb",
        "\u3000é".encode(),
        b"\xc3",
        b"\xa9",
    ]
    pairs_df = table(
        spark, "a binary, b binary", [(a, b) for a in values for b in values]
    )
    input_df = pairs_df.select(
        col("a").cast("string").alias("a.`"), "a", col("b").cast("string")
    )
    shuffled_df = shuffle_packed(input_df, lambda packed_df: packed_df.repartition(2))
    assert shuffled_df.dtypes == input_df.dtypes
    binary_df = shuffled_df.toDF("x", "a", "y").selectExpr("binary(x)", "binary(y)")
    assert collect_rows(binary_df) == collect_rows(pairs_df)
