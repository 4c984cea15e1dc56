import random
from collections import Counter

import pytest

from feedsieve.llm.mixing import MixConfig, mix_sources, plan_mix, assign_cyclic_weights
from tests.builders import collect_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    records,
    with_conflicting_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, *rows):
    """Build a documents DataFrame from (doc_id, source, word count) tuples."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        ((doc_id, "w " * size, "en", source) for doc_id, source, size in rows),
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = ["B", "a", "s10", "s2", "é", "￮", "😀", None]
    weights_df = assign_cyclic_weights(
        make_sized_documents(spark, *((0, name, 1) for name in sources * 2)), [3, 1, 2]
    )
    assert dict(collect_rows(weights_df)) == dict(zip(sources, [3, 1, 2] * 3))


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    docs_df = make_sized_documents(
        spark, (0, "a", 10), (1, "b", 40), (2, "c", 75), (3, None, 75), (4, "x", 0)
    )
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 3), ("b", 2), ("c", 2), (None, 1), ("x", 9), ("y", 9)],
    )
    targets = [row["target"] for row in records(plan_mix(docs_df, weights_df))]
    assert targets == pytest.approx([20, 80, 400 / 3, 200 / 3, 0])


def test_deep_tree_meets_targets_without_size_bias_and_is_deterministic(spark):
    rng = random.Random(0)
    rows = [(n, "hot" if n % 4 else "cold", rng.choice([2, 40])) for n in range(4_000)]
    weights_df = table(spark, WEIGHTS_SCHEMA, [("hot", 3), ("cold", 1)])
    config = MixConfig(budget=1.3, fan_in=8)
    plan = records(plan_mix(make_sized_documents(spark, *rows), weights_df, config))
    sampled_words = Counter()
    for row in plan:
        sampled_words[row["target"]] += row["taken"]
    assert len(sampled_words) == 2 and all(
        abs(n_words - target) <= 20 for target, n_words in sampled_words.items()
    )
    for size in (2, 40):
        copies = [row["copies"] for row in plan if row["size"] == size]
        assert set(copies) == {1, 2} and sum(copies) / len(copies) == pytest.approx(
            1.3, abs=0.03
        )
    assert (
        records(
            plan_mix(
                make_sized_documents(spark, *rows[::-1]).repartition(3),
                weights_df,
                config,
            )
        )
        == plan
    )


def test_plan_and_mix_handle_edge_case_rows(spark):
    docs_df = make_sized_documents(
        spark, *[(1, "a", 5)] * 2, (None, None, 10), (2, "a", 0), (3, "out", 200_000)
    )
    docs_df = with_conflicting_columns(
        docs_df.union(table(spark, DOCUMENTS_SCHEMA, [(4, None, None, "a")]))
    )
    weights_df = table(spark, WEIGHTS_SCHEMA, [("a", 1), (None, 1), ("out", None)])
    assert collect_rows(
        plan_mix(docs_df, weights_df), "doc_id", "size", "source_size", "taken"
    ) == [
        (None, 10, 10, 20),
        (1, 5, 10, 10),
        (1, 5, 10, 10),
        (2, 0, 10, 0),
        (3, 200_000, 200_000, 0),
        (4, 0, 10, 0),
    ]
    mixed_rows = collect_rows(
        mix_sources(docs_df, weights_df), "doc_id", "copy_no", "copies"
    )
    expected_copies = [(None, 1), (None, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
    assert mixed_rows == [(*copy, "theirs") for copy in expected_copies]


def test_rounds_half_copy_up_and_handles_empty_input(spark):
    weights_df = table(spark, WEIGHTS_SCHEMA, [("a", 1)])
    assert collect_rows(
        plan_mix(make_sized_documents(spark, (0, "a", 4)), weights_df),
        "target",
        "copies",
    ) == [(6, 2)]
    empty_df = make_documents(spark, [])
    assert collect_rows(plan_mix(empty_df, assign_cyclic_weights(empty_df, [1]))) == []
