"""Test the generic operators against brute-force results, forcing their large-data code paths."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit, spark_partition_id

from feedsieve.operators.bloom import build_bloom_filter, probe_bloom_filter
from feedsieve.operators.components import connected_components
from feedsieve.operators.days import get_spanning_days, fill_missing_days, select_days
from feedsieve.operators.dedupe import deduplicate_by_key
from feedsieve.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    lookup_join,
)
from feedsieve.operators.ordering import with_previous_row
from feedsieve.operators.parents import mark_customers, add_has_parent
from feedsieve.operators.quantiles import exact_percentiles
from feedsieve.session import materialize
from tests.builders import DAY_1, DAY_2, DAY_3, collect_rows, table


@pytest.fixture
def no_broadcasts(configure):
    configure(BROADCAST_BYTES_SETTING, 0)
    configure(ROWS_PER_TASK_SETTING, 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_single_date_overrides_range_and_reversed_range_is_empty():
    assert select_days(start="2025-03-03", end=DAY_3) == [DAY_1, DAY_2, DAY_3]
    assert select_days(DAY_2, DAY_1, DAY_3) == [DAY_2]
    assert select_days(start=DAY_2, end=DAY_1) == []
    with pytest.raises(ValueError, match="both a start and an end"):
        select_days(start=DAY_1)


def test_fills_missing_days_with_zeros(spark):
    rows = [(DAY_1, "a", 2), (DAY_3, "a", 1)]
    counts_df = table(spark, "ingest_date date, kind string, n int", rows)
    filled_df = fill_missing_days(
        counts_df, get_spanning_days(counts_df), kind=["a", "b"]
    )
    assert [n for *_, n in collect_rows(filled_df)] == [2, 0, 0, 0, 1, 0]
    assert (
        collect_rows(
            fill_missing_days(counts_df, get_spanning_days(counts_df.limit(0)))
        )
        == []
    )


def test_deduplicate_by_key_ranks_lexicographically_and_groups_null_keys(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, *range(40)]), rng.random() < 0.3, rng.random() < 0.3, n)
        for n in range(300)
    ]
    df = table(spark, "key int, a boolean, b boolean, n int", rows).repartition(5)
    ranking_cols = [col("a").eqNullSafe(True), col("b").eqNullSafe(True), col("n")]
    expected = {max(row[1:] for row in rows if row[0] == key) for key, *_ in rows}
    assert (
        set(collect_rows(deduplicate_by_key(df, ["key"], ranking_cols), "a", "b", "n"))
        == expected
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, hot_key
):
    rows = [(n, hot_key if n % 2 else f"k{n % 50}") for n in range(2_000)]
    names = {"hot": "H", "k2": "two", "unused": "U"}
    df = table(spark, "arrival_no int, key string", rows)
    joined_df = lookup_join(
        df, table(spark, "key string, name string", names.items()), ["key"]
    )
    actual = collect_rows(
        joined_df.select("arrival_no", "key", "name", spark_partition_id())
    )
    assert [row[:3] for row in actual] == [(n, key, names.get(key)) for n, key in rows]
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(rows) / 3
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_customer_bitmap_matches_regular_join(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    ids = [f"c{n:05}" for n in (0, 1, 31, 32, 63, 64, 127, 99_968, 99_999)]
    customer_keys = {(DAY_1, id_) for id_ in ids[::2]} | {
        (DAY_2, id_) for id_ in ids[1::2]
    }
    fact_keys = [(day, id_) for day in (DAY_1, DAY_2, DAY_3) for id_ in (*ids, None)]
    schema = "ingest_date date, customer_id string"
    facts_df = table(
        spark,
        f"arrival_no int, {schema}",
        ((n, *row) for n, row in enumerate(fact_keys)),
    )
    customers_df = table(spark, schema, customer_keys)
    expected = [(n, row in customer_keys) for n, row in enumerate(fact_keys)]
    for flagged_df in (
        mark_customers(facts_df, customers_df, 2),
        add_has_parent(facts_df, customers_df),
    ):
        assert collect_rows(flagged_df, "arrival_no", "has_parent") == expected


def test_duplicate_facts_without_arrival_no_are_spread_across_partitions(
    spark, no_broadcasts
):
    customer_key = {"ingest_date": lit(DAY_1), "customer_id": lit("c00001")}
    facts_df = materialize(
        spark.range(3_200, numPartitions=32).withColumns(customer_key).drop("id")
    )
    matched_df = add_has_parent(facts_df, facts_df.limit(1)).filter("has_parent")
    partition_sizes = [
        count
        for _, count in collect_rows(matched_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3_200 and max(partition_sizes) < 3_200 / 3


@pytest.mark.parametrize("rows_per_task", [5, 1_000_000])
def test_percentiles_are_exact_regardless_of_rows_per_task(
    spark, configure, rows_per_task
):
    configure(ROWS_PER_TASK_SETTING, rows_per_task)
    rng = random.Random(3)
    groups = {
        "three": [100.0, 200.0, 300.0],
        "one": [7.0],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(999)
        ],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(1_000)],
        "repeats": [
            float(rng.choice([0, 0, 0, 5, rng.randrange(99)])) for _ in range(1_000)
        ],
        "infinite": [-math.inf, *map(float, range(100)), math.inf],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    result_df = exact_percentiles(
        table(spark, "name string, value double", rows), ["name"], "value"
    )
    assert result_df.count() == len(groups)
    for name, count, *percentiles in collect_rows(result_df):
        assert count == len(groups[name])
        expected = np.quantile(groups[name], [0.5, 0.95])
        assert percentiles == pytest.approx(expected, rel=1e-13, abs=0)


def test_finds_previous_row_across_range_partitions_of_large_group(
    spark, no_broadcasts
):
    rows = [("hot" if n % 4 else f"k{n % 28}", n) for n in range(1_000)]
    result_df = with_previous_row(
        table(spark, "key string, n int", rows), ["key"], ["n"]
    )
    last_by_key, expected = {}, []
    for key, n in rows:
        expected.append((n, last_by_key.get(key)))
        last_by_key[key] = n
    assert (
        collect_rows(result_df.select("n", col("previous.n").alias("before")))
        == expected
    )


def test_connected_components_handles_long_chains_cycles_and_duplicate_edges(spark):
    chain = random.Random(4).sample(range(10, 70), 60)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 3), (3, 1), (2, 1), (5, 5)]
    components_df = connected_components(table(spark, "a int, b int", edges), "a", "b")
    assert collect_rows(components_df) == [
        (2, 1),
        (3, 1),
        *((node, 10) for node in range(11, 70)),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(40_000).select(
        "id", format_string("v%d", "id").alias("value")
    )
    bloom_df = build_bloom_filter(values_df.filter("id < 20000"), "value")
    matched_df = probe_bloom_filter(values_df, "value", bloom_df, "seen").filter("seen")
    assert matched_df.filter("id < 20000").count() == 20_000
    assert matched_df.filter("id >= 20000").count() < 60
    assert bloom_df.count() * 64 < 20_000 * 3


def test_empty_bloom_filter_matches_nothing(spark):
    values_df = table(spark, "value string", [("a",)])
    bloom_df = build_bloom_filter(values_df.limit(0), "value")
    assert collect_rows(probe_bloom_filter(values_df, "value", bloom_df, "seen")) == [
        ("a", False)
    ]
