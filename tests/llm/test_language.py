import pytest

from feedsieve.llm.language import (
    MAX_LANGUAGES,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.builders import collect_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    records,
    with_conflicting_columns,
)

# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, alphabet), lang, "web")
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    invalid_rows = [(1, None, "xx", None), (2, "no label", None, None)]
    return train_language_model(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows + invalid_rows))
    )


def test_classifies_unseen_documents_case_insensitively_using_full_text(spark, model):
    texts = [generate_text(99, 10, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts.append(
        f"{generate_text(1, 50_000, ALPHABETS['aa'])} {generate_text(2, 250_000, ALPHABETS['bb'])}"
    )
    predictions = records(identify_language(make_documents(spark, texts), model))
    assert [row["lang_pred"] for row in predictions] == ["aa", "bb", "cc", "bb"]
    assert all(0.99 < row["score"] <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = [(n, text, None, None) for n, text in enumerate([None, "", "12 ... 😀"])]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows + [(None, "abc dab", "cc", None)] * 2)
    )
    predictions = collect_rows(identify_language(docs_df, model), "lang_pred", "score")
    assert predictions == [("aa", pytest.approx(1))] * 2 + [("und", 0)] * 3
    assert collect_rows(filter_by_language(docs_df, model)) == collect_rows(
        docs_df.filter("doc_id IS NULL")
    )
    assert collect_rows(filter_by_language(docs_df, model, languages=["bb"])) == []


def test_unseen_script_scores_near_zero(spark, model):
    (row,) = records(
        identify_language(
            make_documents(spark, [generate_text(0, 30, "αβγδεζηθ")]), model
        )
    )
    assert row["lang_pred"] in ALPHABETS and row["score"] < 0.01


def test_breaks_ties_alphabetically_by_label(spark):
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(0, "same", "zz", None), (1, "same", "yy", None)]
    )
    result_df = identify_language(docs_df, train_language_model(docs_df))
    assert (
        collect_rows(result_df, "lang_pred", "score")
        == [("yy", pytest.approx(0.5))] * 2
    )


def test_handles_empty_input(spark, model):
    empty_df = make_documents(spark, [])
    assert collect_rows(identify_language(empty_df, model)) == []
    untrained_result_df = identify_language(
        make_documents(spark, ["text"]), train_language_model(empty_df)
    )
    assert collect_rows(untrained_result_df, "lang_pred", "score") == [("und", 0)]


def test_rejects_model_too_large_to_broadcast(spark):
    rows = [(n, "text", f"l{n}", None) for n in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="distinct values"):
        train_language_model(table(spark, DOCUMENTS_SCHEMA, rows))
