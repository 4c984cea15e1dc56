"""Tests for the corpus pipeline on handcrafted cases. The card number is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from feedsieve.session import materialize
from tests.builders import collect_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    records,
    with_conflicting_columns,
)

CARD = "4111111111111111"
ITEM = generate_text(50, 30)
ROWS = [
    (0, generate_text(0, 200), "en", "a"),
    (0, generate_text(0, 200), "en", "a"),
    (1, f"{generate_text(0, 200)} near copy", "en", "b"),
    (2, f"{generate_text(2, 100)} {ITEM}", "en", "a"),
    (3, f"{generate_text(3, 100)} {CARD}", None, None),
    (4, "12345 !!!", "en", "a"),
    (5, None, "en", "a"),
    (6, "", "en", "a"),
    (7, generate_text(7, 100_000), "en", "c"),
    (9, generate_text(9, 100, "αβγδεζηθ"), None, "a"),
    (None, generate_text(8, 100), "en", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    return with_conflicting_columns(docs_df)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = table(spark, "item_id long, text string", [(1, ITEM)])
    pq.write_table(docs.toArrow(), path / "documents.parquet")
    pq.write_table(benchmark_df.toArrow(), path / "benchmark.parquet")
    return str(path)


def test_each_filter_drops_expected_rows_and_preserves_schema(spark, docs, folder):
    df, doc_ids_by_stage = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, folder))
        doc_ids_by_stage[name] = [doc_id for (doc_id,) in collect_rows(df, "doc_id")]
        assert df.dtypes == docs.dtypes
    assert doc_ids_by_stage == {
        "language_id": [None, 0, 0, 1, 2, 3, 7],
        "near_dedup": [None, 0, 2, 3, 7],
        "decontamination": [None, 0, 3, 7],
        "pii": [None, 0, 3, 7],
    }


def test_end_to_end_run_mixes_filtered_documents(spark, folder):
    mixed_rows = records(corpus_pipeline.run(spark, folder), "doc_id", "copy_no")
    assert [row["doc_id"] for row in mixed_rows] == [None, None, 0, 0, 3, 3, 7]
    assert all(
        CARD not in row["text"] and row["n_chars"] == len(row["text"])
        for row in mixed_rows
    )
    assert mixed_rows[2]["text"] == ROWS[0][1]


def test_language_filter_keeps_all_documents_when_none_are_labelled(
    spark, docs, folder
):
    unlabelled_df = docs.withColumn("lang", lit(None))
    assert corpus_pipeline.filter_language(spark, unlabelled_df, folder).count() == len(
        ROWS
    )


def test_every_stage_handles_empty_input(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert collect_rows(stage(spark, docs.limit(0), folder)) == []
