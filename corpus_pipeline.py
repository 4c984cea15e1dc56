"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the previous stage's output and the input table directory. Its result is written
to the shared checkpoint directory as Parquet and read back, so losing an executor only recomputes
the current stage. Every stage preserves its input columns, including extra ones, and returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedsieve.llm.decontamination import decontaminate
from feedsieve.llm.language import filter_by_language, train_language_model
from feedsieve.llm.mixing import mix_sources, assign_cyclic_weights
from feedsieve.llm.near_duplicates import drop_near_duplicates
from feedsieve.llm.pseudonyms import pseudonymize
from feedsieve.llm.queries import SOURCE_WEIGHTS, get_pseudonym_key
from feedsieve.session import new_scratch_path
from feedsieve.sources.files import escape_glob
from feedsieve.sources.staging import staging
from feedsieve.sources.tables import read_table


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the ``lang`` labels and drop texts with no likely language.

    Drops texts that are null, empty, have no letters or use a script unseen in training. A null
    ``lang`` alone does not drop a row; if no text is labeled, all rows are kept. Duplicate rows
    are kept or dropped together.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (similarity >= 0.8 on 5-word shingles).

    Rows with no id or no words are kept, and exact duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` if present. No rows are dropped.

    Null text stays null and gets a null ``n_chars``.
    """
    pseudonymized = pseudonymize(docs, get_pseudonym_key(spark))
    has_n_chars = "n_chars" in docs.columns
    return (
        pseudonymized.withColumn("n_chars", length("text").cast("long"))
        if has_n_chars
        else pseudonymized
    )


def mix_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents by source weight, returning one row per copy, numbered by ``copy_no``.

    Null counts as its own source, texts with no words are excluded, and duplicate rows are
    sampled identically.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", filter_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("pii", replace_personal_data),
    ("mixing", mix_by_source_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Only the last stage's files are kept."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, last_name)
    with staging(spark) as write_and_reread:
        for _, stage in intermediate_stages:
            docs = write_and_reread(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(escape_glob(output_path))
