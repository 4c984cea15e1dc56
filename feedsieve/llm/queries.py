"""Queries that run the corpus operators with production settings on a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality). Each query returns results for every document.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from feedsieve.llm.decontamination import find_contamination
from feedsieve.llm.language import identify_language, train_language_model
from feedsieve.llm.licenses import scan_licenses
from feedsieve.llm.mixing import plan_mix, assign_cyclic_weights
from feedsieve.llm.near_duplicates import find_near_duplicates
from feedsieve.llm.pseudonyms import pseudonymize_column
from feedsieve.llm.quality_rules import evaluate_quality, train_quality_model
from feedsieve.llm.quality_vote import score_with_knn, train_knn_model
from feedsieve.llm.repeated_passages import remove_repeated_passages
from feedsieve.llm.shingles import SimilarityConfig
from feedsieve.sources.tables import read_table

PSEUDONYM_KEY_SETTING = "spark.feedsieve.pseudonymSecret"
SOURCE_WEIGHTS = (3, 1, 2)

_DEMO_KEY = "public key for trying things out"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config.

    If unset, this falls back to a public demo key, so anyone can reverse the pseudonyms.
    """
    return spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB reference SQL for the named query."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text("utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a summary of matched items, and longest match."""
    matches_df = find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    max_length = array_max("matches.length")
    longest_match_index = array_position("matches.length", max_length).cast("int") - 1
    return matches_df.select(
        *("doc_id", "n_words", "n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(max_length, lit(0)).alias("longest_match"),
        get("matches.start", longest_match_index).alias("longest_match_start"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 0.8 similarity on two-word shingles."""
    return find_near_duplicates(
        _read_document_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule and model filters."""
    docs = _read_document_texts(spark, data_dir)
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability", "grade"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, replacement count and replaced PII kinds."""
    result = pseudonymize_column(col("text"), get_pseudonym_key(spark))
    pseudonymized_df = _read_document_texts(spark, data_dir).select(
        "doc_id", result.alias("result")
    )
    return pseudonymized_df.select(
        "doc_id",
        "result.text",
        size("result.kinds").cast("long").alias("n_replaced"),
        _listed(col("result.kinds")).alias("kinds"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels from exact phrase matching and template matching."""
    return scan_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        _listed(col("places.label")).alias("base_labels"),
        _listed(col("labels")).alias("labels"),
        "score",
    )


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text hash."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_repeated_passages(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a kNN model, holding out a third of the labels."""
    docs = _read_document_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = train_knn_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_with_knn(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _listed(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")
