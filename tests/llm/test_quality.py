"""Tests for the regression and k-NN quality models. Low-quality texts are corrupted synthetic prose."""

import numpy as np
import pyarrow as pa
import pytest

from feedsieve.llm.quality_rules import evaluate_quality, train_quality_model
from feedsieve.llm.quality_vote import KNNModel, score_with_knn, train_knn_model
from tests.builders import collect_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    records,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_text(number):
    """Return clean text if `number` is odd and corrupted text if it is even."""
    text = generate_text(number, 80)
    return text if number % 2 else text.replace(" ", "$$$ " if number % 4 else " | ")


@pytest.fixture(scope="module")
def training(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*map(make_text, range(200)), None, "unlabelled"])
    )
    labels = [(n, n % 2) for n in range(201)] + [(201, None), (None, 1), (1, 1)]
    return docs_df, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels))


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


@pytest.fixture(scope="module")
def voters(training):
    return train_knn_model(*training)


@pytest.fixture(scope="module")
def unseen(spark):
    """Held-out documents, corrupted at even IDs. The last is very long and has a clean prefix."""
    partly_corrupted_text = (
        f"{generate_text(0, 20_000)} {generate_text(1, 200_000).replace(' ', '$$$ ')}"
    )
    return make_documents(
        spark, [*map(make_text, range(300, 340)), partly_corrupted_text]
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (0, None, None, None),
        (1, "", "en", "a"),
        *[(None, make_text(1), None, "a")] * 2,
    ]
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def test_computes_text_metrics(spark, model):
    text = "a b c\n \n \nÄ 😀#\na b c\n<|>\xa0x\na b c\r"
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_df = evaluate_quality(
        make_documents(spark, [text, "a b c", "x x x x"]).coalesce(1), model
    )
    assert collect_rows(result_df, *metric_columns) == [
        (3, 3, 0, 0, 0),
        (4, 4, 0, 0, 4),
        (12, 17, 4, 1, 9),
    ]


def test_base_rules_accept_values_at_thresholds(spark, model):
    repeated_text = f"{generate_text(1, 15)} {generate_text(1, 15)}"
    texts = [
        generate_text(0, 50),
        generate_text(0, 49),
        f"{repeated_text} {generate_text(2, 30)}",
        f"{repeated_text} {generate_text(2, 29)}",
    ]
    actual = records(evaluate_quality(make_documents(spark, texts), model))
    verdicts = [(row["base_failed"], row["kept"]) for row in actual]
    assert verdicts == [(False, True), (True, False)] * 2


def test_regression_classifies_held_out_texts(unseen, model):
    assert all(
        row["kept"] == row["doc_id"] % 2
        for row in records(evaluate_quality(unseen, model))
    )


def test_probabilities_are_calibrated_with_20_percent_label_noise(spark):
    labels_df = table(
        spark, LABELS_SCHEMA, ((n, (n + (n % 10 < 2)) % 2) for n in range(2_000))
    )
    noisy_model = train_quality_model(
        make_documents(spark, map(make_text, range(2_000))), labels_df
    )
    actual = records(
        evaluate_quality(
            make_documents(spark, map(make_text, range(3_000, 3_200))), noisy_model
        )
    )
    probabilities = np.array([row["probability"] for row in actual])
    assert [probabilities[::2].mean(), probabilities[1::2].mean()] == pytest.approx(
        [0.2, 0.8], abs=0.08
    )


def test_rules_handle_edge_case_rows_and_empty_input(spark, odd_docs, model):
    actual = collect_rows(
        evaluate_quality(odd_docs, model), "doc_id", "n_words", "kept", "score"
    )
    assert actual == [(None, 80, True, "theirs")] * 2 + [
        (n, 0, False, "theirs") for n in (0, 1)
    ]
    assert collect_rows(evaluate_quality(odd_docs.limit(0), model)) == []
    untrained_model = train_quality_model(odd_docs, table(spark, LABELS_SCHEMA, []))
    assert set(
        collect_rows(evaluate_quality(odd_docs, untrained_model), "probability")
    ) == {(0.5,)}


def test_knn_matches_brute_force_and_classifies_held_out_texts(unseen, voters):
    for row in records(score_with_knn(unseen, voters, neighbours=120)):
        similarities = voters.vectors @ voters.embed(pa.array([row["text"]]))[0]
        nearest = np.argsort(similarities)[-120:]
        expected = np.average(voters.labels[nearest], weights=similarities[nearest])
        assert row["score"] == pytest.approx(expected, abs=1e-8)
    assert all(
        r["predicted"] == r["doc_id"] % 2
        for r in records(score_with_knn(unseen, voters))
    )


def test_knn_includes_tied_neighbours_and_ignores_negative_similarities():
    knn_model = KNNModel(
        np.eye(2), np.array([[1.0, 0], [1, 0], [0, 1]]), np.array([1.0, 0, 1])
    )
    assert knn_model.vote(np.array([[1.0, 0], [-1, 0]]), neighbours=1).tolist() == [
        0.5,
        0.6,
    ]


def test_knn_handles_edge_case_rows_and_empty_input(spark, odd_docs, voters):
    first_row, duplicate_row, null_text_row, empty_text_row = records(
        score_with_knn(odd_docs, voters)
    )
    assert first_row == duplicate_row and (
        first_row["predicted"],
        first_row["kept"],
    ) == (1, "theirs")
    assert 0 <= null_text_row["score"] == empty_text_row["score"] <= 1
    assert collect_rows(score_with_knn(odd_docs.limit(0), voters)) == []
    untrained_model = train_knn_model(
        odd_docs.limit(0), table(spark, LABELS_SCHEMA, [])
    )
    assert set(
        collect_rows(score_with_knn(odd_docs, untrained_model), "score", "predicted")
    ) == {(0.5, 1)}
