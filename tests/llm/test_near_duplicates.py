import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedsieve.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from feedsieve.llm.shingles import Shingles, SimilarityConfig
from feedsieve.operators.lookup import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tests.builders import collect_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    make_documents,
    generate_text,
    split_on_whitespace,
    ngrams,
    with_conflicting_columns,
)

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def cluster_by_brute_force(texts, shingle_size):
    tokenized_texts = [split_on_whitespace(ascii_lower(text)) for text in texts]
    shingle_sets = [
        set(ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized_texts
    ]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_large_cluster_with_outliers_matches_brute_force_in_small_salted_blocks(
    spark, configure
):
    configure(BROADCAST_BYTES_SETTING, 0)
    configure(ROWS_PER_TASK_SETTING, 20)
    rng = random.Random(3)
    base_text = generate_text(0, 100)
    variants = [
        apply_random_edits(base_text, rng.choice([1, 2, 3, 4, 5, 9]), rng)
        for _ in range(90)
    ]
    indirect_variants = [apply_random_edits(text, 1, rng) for text in variants[:20]]
    edit_chain = [generate_text(1, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4, rng))
    texts = [
        *variants,
        *indirect_variants,
        *edit_chain,
        *[generate_text(2, 40)] * 50,
        *(generate_text(n, 60) for n in range(5, 25)),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_documents(spark, texts), BIGRAM_SIMILARITY, block_words=3_000
    )
    assert collect_rows(result_df) == cluster_by_brute_force(texts, 2)


def test_handles_threshold_ties_and_short_long_and_missing_texts(spark):
    nine_bigrams = "a b c d e f g h i j"
    long_text = generate_text(0, 200_000)
    texts = [
        nine_bigrams,
        "a b c d e f g h i x",
        "z y c d e f g h i j",
        "one",
        " ONE\n",
        "É",
        "é",
    ]
    texts += [None, None, "", " \t", long_text, f"{long_text} and more"]
    actual = collect_rows(
        find_near_duplicates(make_documents(spark, texts), BIGRAM_SIMILARITY)
    )
    assert actual == cluster_by_brute_force(texts, 2)
    assert [row[2] for row in actual] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9, 10, 11, 11]


def test_deduplication_preserves_columns_and_null_id_rows(spark):
    text = generate_text(0, 100)
    rows = [(1, text, None, None)] * 2 + [
        (2, f"{text} more", "en", "a"),
        (None, text, "en", "a"),
    ]
    rows += [
        (3, None, "en", "a"),
        (4, "two words", "en", "a"),
        (5, "Two words", "en", "a"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    expected_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [rows[0], *rows[3:6]])
    )
    assert (deduped_df.columns, collect_rows(deduped_df)) == (
        expected_df.columns,
        collect_rows(expected_df),
    )


def test_handles_empty_input(spark):
    assert collect_rows(drop_near_duplicates(make_documents(spark, []))) == []


def test_half_keys_collide_at_expected_rate_with_full_recall_at_threshold():
    config = SimilarityConfig(shingle_words=1)
    texts = []
    for seed in range(500):
        words = [f"w{seed}_{n}" for n in range(100)]
        texts += [" ".join(words[:90]), " ".join(words[10:])]
    half_keys = Shingles(pa.array(texts), config).half_keys()
    collisions = half_keys[::2] == half_keys[1::2]
    assert config.halves_per_side == 28
    assert collisions.mean() == pytest.approx(0.8**4, abs=0.015)
    assert all(side.any(axis=1).all() for side in np.split(collisions, 2, axis=1))
