"""Validate corpus queries on the stored tables against brute-force results or held-out labels."""

import zlib
from collections import Counter

import pytest

from feedsieve.llm import queries
from tests.comparison import assert_matches_sql, run_cases_concurrently
from tests.llm.corpus import records, split_on_whitespace, read_parquet_rows


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir):
    def check_query(name):
        result_df = getattr(queries, name)(spark, small_dir)
        assert_matches_sql(result_df, queries.get_reference_sql(name), small_dir)

    yield from run_cases_concurrently(request, check_query)


@pytest.fixture(scope="module")
def docs(medium_dir):
    return {doc["doc_id"]: doc for doc in read_parquet_rows(medium_dir, "documents")}


@pytest.fixture(scope="module")
def quality(medium_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(medium_dir, "labels")
    }


def fraction_true(values):
    values = list(values)
    return sum(values) / len(values)


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_groups", "unrepeated_words"]
)
def test_query_matches_reference_sql(outcomes, request, name):
    outcomes[request.node].result()


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir, docs):
    held_out_rows = records(
        queries.document_languages(spark, medium_dir).filter("held_out")
    )
    assert {row["doc_id"] for row in held_out_rows} == {
        n for n in docs if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert (
        fraction_true(
            row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out_rows
        )
        > 0.97
    )


def test_quality_recall_per_class_on_held_out_documents(
    spark, medium_dir, docs, quality
):
    held_out_rows = records(
        queries.quality_scores(spark, medium_dir).filter("held_out")
    )
    assert {row["doc_id"] for row in held_out_rows} == {
        n for n in docs if zlib.crc32(b"%d" % n) % 3 == 1
    }
    for label in (0, 1):
        class_rows = [
            row for row in held_out_rows if quality.get(row["doc_id"]) == label
        ]
        assert fraction_true(row["predicted"] == label for row in class_rows) > 0.9


def test_quality_verdicts_keep_good_documents_and_drop_bad_ones(
    spark, medium_dir, quality
):
    verdicts = records(queries.quality_verdicts(spark, medium_dir))
    for label in (0, 1):
        class_rows = [
            r
            for r in verdicts
            if quality.get(r["doc_id"]) == label and not r["base_failed"]
        ]
        assert fraction_true(row["kept"] == label for row in class_rows) > 0.95


def test_pseudonymization_changes_only_documents_with_pii(spark, medium_dir, docs):
    for row in records(queries.pseudonymized_documents(spark, medium_dir)):
        original = docs[row["doc_id"]]["text"]
        assert (row["text"] != original) == (row["n_replaced"] > 0)
        assert len(row["text"]) == len(original) and ".example.com" not in row["text"]


def test_license_labels_match_notices_in_text(spark, medium_dir, docs):
    notices = {"apache": "Apache License", "mit": "MIT License", "cc-by-nc": "CC BY-NC"}
    for row in records(queries.license_labels(spark, medium_dir)):
        text, labels = docs[row["doc_id"]]["text"], set(row["labels"].split(","))
        assert labels & notices.keys() == {
            label for label, notice in notices.items() if notice in text
        }
        assert set(row["base_labels"].split(",")) - {""} <= labels


def test_source_mix_meets_word_budget(spark, medium_dir, docs):
    rows = records(queries.source_mix(spark, medium_dir))
    sampled_words = Counter()
    for row in rows:
        assert row["size"] == len(split_on_whitespace(docs[row["doc_id"]]["text"]))
        sampled_words[row["source"], row["target"]] += row["taken"]
    sizes = [row["size"] for row in rows]
    assert sum(target for _, target in sampled_words) == pytest.approx(1.5 * sum(sizes))
    assert all(
        abs(n_words - target) <= max(sizes) / 2
        for (_, target), n_words in sampled_words.items()
    )
