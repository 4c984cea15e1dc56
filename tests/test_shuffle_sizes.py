"""Test that per-task shuffle reads stay bounded even when few shuffle partitions are configured."""

import pytest

from feedsieve import CUSTOMERS, EVENTS, ORDERS, run, session
from feedsieve.queries import duplicates, entities, metrics, validation
from tests.builders import DAY_1, write_landing_day, write_feed
from tests.work import capture_task_metrics

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTES_PER_TASK = "spark.feedsieve.fileBytesPerShuffleTask"
ROWS = 2_000
MANY_CUSTOMERS = [{"customer_id": f"c{n:05}"} for n in range(ROWS)]
MANY_EVENTS = [
    {"event_id": f"e{n}", **customer} for n, customer in enumerate(MANY_CUSTOMERS)
]


def scale_tasks_down(spark, configure):
    """Configure one shuffle partition and lower the target task size to a few hundred rows."""
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    configure("spark.feedsieve.rowsPerTask", ROWS // 2)
    configure(BYTES_PER_TASK, 3_000)
    configure(INITIAL_PARTITIONS, 1)
    spark.conf.unset(INITIAL_PARTITIONS)


def write_large_feeds(data_dir):
    for feed, rows in {
        CUSTOMERS: MANY_CUSTOMERS,
        EVENTS: MANY_EVENTS,
        ORDERS: [{}],
    }.items():
        write_feed(data_dir, feed, rows)
    return str(data_dir)


@pytest.fixture
def large_feeds(spark, tmp_path, configure):
    scale_tasks_down(spark, configure)
    return write_large_feeds(tmp_path)


def test_partition_count_scales_with_largest_scan_unless_overridden(
    spark, large_feeds, configure
):
    def tune_partition_count(feed):
        scan_df = spark.read.parquet(f"{large_feeds}/{feed.name}_raw.parquet")
        session.limit_shuffle_partition_size(spark, scan_df)
        return int(spark.conf.get(INITIAL_PARTITIONS, "1"))

    assert (
        tune_partition_count(ORDERS)
        < tune_partition_count(EVENTS)
        == tune_partition_count(ORDERS)
    )
    configure("spark.sql.shuffle.partitions", 500)
    assert tune_partition_count(EVENTS) == 500
    configure(INITIAL_PARTITIONS, 3)
    assert tune_partition_count(EVENTS) == 3


def test_resumed_run_limits_rows_per_shuffle_task_on_large_files(
    spark, tmp_path, store, configure
):
    scale_tasks_down(spark, configure)
    configure(BYTES_PER_TASK, 20_000)
    write_landing_day(tmp_path, DAY_1, customers=MANY_CUSTOMERS, events=MANY_EVENTS)
    store.journal.enter(1, "started", [DAY_1])
    with capture_task_metrics(spark) as task_metrics:
        assert run(spark, tmp_path, store.root, DAY_1, resume=True).written == [DAY_1]
    assert 0 < task_metrics.rows_per_shuffle_task < ROWS / 2
    assert store.clean(EVENTS).read().count() == ROWS


@pytest.mark.parametrize(
    "query",
    [
        duplicates.dedupe_full_rows,
        duplicates.clean_events,
        entities.dedupe_events_across_days,
        validation.ingest_events,
        metrics.rebuild_metrics_from_outputs,
        validation.sink_clean,
        validation.sink_quarantine,
        validation.union_clean_quarantine,
        entities.replay_orphans,
    ],
)
def test_query_limits_rows_per_shuffle_task_on_large_feeds(spark, large_feeds, query):
    with capture_task_metrics(spark) as task_metrics:
        query(spark, large_feeds).collect()
    assert 0 < task_metrics.rows_per_shuffle_task < ROWS / 2
