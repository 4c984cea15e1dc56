"""Tests that input size per task, and therefore memory use, stays bounded even with few cores."""

import pyarrow.parquet as pq
import pytest

from feedsieve import CUSTOMERS, EVENTS, ORDERS
from feedsieve.queries import duplicates, entities, metrics, validation
from feedsieve.streaming.alerts import PartialLoadMonitor
from feedsieve.streaming.batches import stream_feed
from feedsieve.streaming.counters import count_rule_failures
from tests.builders import DAY_1, write_feed
from tests.work import capture_task_metrics

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
FILES, ROWS_PER_FILE = 4, 100


@pytest.fixture
def large_files(spark, tmp_path, configure):
    """Write duplicate events to files that each count as 32 MB, simulating a single-core session."""
    for feed in (CUSTOMERS, ORDERS):
        write_feed(tmp_path, feed, [{}])
    write_feed(tmp_path, EVENTS, [{}] * FILES * ROWS_PER_FILE, "whole")
    events = pq.read_table(tmp_path / "events_whole.parquet")
    events_dir = tmp_path / "events_raw.parquet"
    events_dir.mkdir()
    for n in range(FILES):
        pq.write_table(
            events.slice(n * ROWS_PER_FILE, ROWS_PER_FILE), events_dir / f"{n}.parquet"
        )
    configure("spark.sql.files.openCostInBytes", "32m")
    configure("spark.sql.files.minPartitionNum", 1)
    configure(SPLIT_SETTING, "128m")
    spark.conf.unset(SPLIT_SETTING)
    return events_dir


def test_user_configured_split_size_is_preserved(spark, large_files, configure):
    configure(SPLIT_SETTING, "256m")
    stream_feed(spark, str(large_files), EVENTS)
    assert spark.conf.get(SPLIT_SETTING) == "256m"


def test_partial_load_monitor_bounds_rows_per_scan_task(spark, large_files, store):
    events = stream_feed(spark, str(large_files), EVENTS)
    with capture_task_metrics(spark) as task_metrics:
        PartialLoadMonitor(store, DAY_1).start(events).awaitTermination()
    assert task_metrics.rows_per_scan_task == ROWS_PER_FILE


def test_rule_counters_bound_rows_per_scan_task(spark, large_files, store):
    events = stream_feed(spark, str(large_files), EVENTS)
    with capture_task_metrics(spark) as task_metrics:
        count_rule_failures(events, EVENTS, store).awaitTermination()
    assert task_metrics.rows_per_scan_task == ROWS_PER_FILE


@pytest.mark.parametrize(
    "query",
    [
        validation.ingest_with_freeform_times,
        duplicates.dedupe_full_rows,
        duplicates.clean_events,
        entities.dedupe_events_across_days,
        validation.ingest_events,
        metrics.rebuild_metrics_from_outputs,
        validation.sink_clean,
        validation.sink_quarantine,
        validation.union_clean_quarantine,
    ],
)
def test_query_bounds_rows_per_scan_task(spark, large_files, query):
    with capture_task_metrics(spark) as task_metrics:
        query(spark, str(large_files.parent)).collect()
    assert task_metrics.rows_per_scan_task == ROWS_PER_FILE
