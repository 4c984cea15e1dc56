"""Tests for the physical plan properties that determine whether ingestion scales."""

import re

import pytest

from feedsieve import CUSTOMERS, EVENTS, FEEDS, Deliveries, Landing
from feedsieve.operators.lookup import BROADCAST_BYTES_SETTING
from feedsieve.queries.entities import resent_delivery_diff
from feedsieve.queries.metrics import hourly_events, reject_reason_counts
from tests.builders import DAY_1, write_landing_day

# HotSpot interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_events_are_shuffled_once_after_partial_deduplication(
    spark, small_dir, explain, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = explain(Deliveries.from_tables(spark, small_dir).judged[EVENTS])
    events_plan = plan.partition("BroadcastExchange")[0]
    post_shuffle, pre_shuffle = events_plan.split("Exchange hashpartitioning(event_id")
    assert "Exchange" not in post_shuffle + pre_shuffle
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle)
    assert "Python" not in events_plan


def test_customers_are_not_broadcast_above_threshold(
    spark, small_dir, explain, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_SETTING, 1_000)
    plan = explain(Deliveries.from_tables(spark, small_dir).judged[EVENTS])
    assert re.search(r"SortMergeJoin \[_word#\w+, _salt", plan)


def test_statuses_use_single_arrow_udf_evaluation(spark, small_dir, explain):
    plan = explain(Deliveries.from_tables(spark, small_dir, CUSTOMERS).clean[CUSTOMERS])
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


def test_standardized_customers_are_not_recomputed_per_feed(spark, small_dir, explain):
    assert "customers_raw" not in explain(
        reject_reason_counts(spark, small_dir), "formatted"
    )


def test_scans_prune_columns_and_push_down_date_filters(spark, small_dir, explain):
    assert "ingest_date:string" not in explain(
        hourly_events(spark, small_dir), "formatted"
    )
    diff_plan = explain(resent_delivery_diff(spark, small_dir), "formatted")
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(partition_date", diff_plan)


def test_codegen_methods_stay_below_jit_size_limit(
    spark, small_dir, tmp_path, explain, configure
):
    configure("spark.sql.adaptive.enabled", False)
    write_landing_day(tmp_path, DAY_1)
    landing = Landing(spark, tmp_path, [DAY_1])
    csv_deliveries = Deliveries(
        {feed: landing.raw(feed) for feed in FEEDS}, days=[DAY_1]
    )
    for deliveries in (Deliveries.from_tables(spark, small_dir), csv_deliveries):
        for df in deliveries.judged.values():
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain(df, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
