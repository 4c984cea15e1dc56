"""Language identification by multinomial naive Bayes over hashed character n-grams.

Text is lowercased and each run of non-letters is collapsed to a single space. The features are all
character 1- to 4-grams. Training counts them over every labelled text.
"""

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedsieve.llm import ngrams
from feedsieve.llm.batches import (
    Columns,
    arrow_schema,
    to_record_batch,
    configure_python_workers,
    iter_slices,
    with_text_columns,
)
from feedsieve.llm.steps import pack_row
from feedsieve.llm.words import counts_to_offsets

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_NUM_FEATURES = 2**_FEATURE_BITS
_COUNTS_SCHEMA = "lang string, feature int, n long"
_SPACE = ord(" ")
# Probability mass reserved for unseen n-grams in each language, regardless of training set size.
_UNSEEN_SHARE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and feature log-likelihoods for each language, at most 128 MiB."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its posterior probability.

        The posterior also includes a uniform background model. Text in a script or language not
        seen in training fits the background better and scores near 0.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        letters, offsets = _extract_letters(texts)
        log_likelihood = np.zeros((len(self.languages), len(texts)))
        for features in _extract_features(letters, offsets):
            for total, weights in zip(log_likelihood, self.log_likelihoods):
                total += np.add.reduceat(
                    weights[features], offsets[:-1], dtype=np.float64
                )
        # Each letter is counted once per n-gram length, so rescale to avoid overconfidence.
        joint = log_likelihood / ngrams.MAX_NGRAM_LENGTH + self.log_priors[:, None]
        background = -np.diff(offsets) * np.log(_NUM_FEATURES) + self.log_priors.min()
        posterior = np.exp(
            joint.max(axis=0) - np.logaddexp.reduce([*joint, background], axis=0)
        )
        has_letter = np.logical_or.reduceat(letters != _SPACE, offsets[:-1])
        lang_idx = np.where(has_letter, joint.argmax(axis=0), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(lang_idx),
            posterior * has_letter,
        )


def train_language_model(
    labelled_df: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of all rows.

    Rows with a null in either column are dropped, and duplicate rows count each time. Empty input
    gives a model with no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    df = labelled_df.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    doc_counts = dict(
        df.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    observed = _count_features(df).toArrow()
    counts = np.full((len(doc_counts), _NUM_FEATURES), smoothing, np.float32)
    lang_idx = pc.index_in(
        observed["lang"], pa.array(list(doc_counts), observed["lang"].type)
    )
    counts[lang_idx.to_numpy(), observed["feature"].to_numpy()] += observed[
        "n"
    ].to_numpy()
    counts += _UNSEEN_SHARE * counts.mean(axis=1, keepdims=True)
    n_docs = np.array(list(doc_counts.values()), np.float64)
    return LanguageModel(
        tuple(doc_counts),
        np.log(n_docs / n_docs.sum()),
        np.log(counts / counts.sum(1, keepdims=True)),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to each row, based only on its full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the label that sorts first. Duplicate rows are preserved, and empty input
    gives empty output. Existing ``lang_pred`` and ``score`` columns are replaced; all other columns
    pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return rows in ``languages`` (default: all) that score at least ``min_score``, unchanged."""
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return (
        identify_language(docs.select("text", pack_row()), model)
        .filter(col("lang_pred").isin(allowed_languages) & (col("score") >= min_score))
        .select("row.*")
    )


def _count_features(df: DataFrame) -> DataFrame:
    """Count features, pre-aggregating so each task shuffles one row per language and feature."""
    configure_python_workers(df.sparkSession)
    schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for row_slice in iter_slices(texts):
                    for features in _extract_features(
                        *_extract_letters(texts[row_slice])
                    ):
                        totals[language] += np.bincount(
                            features, minlength=_NUM_FEATURES
                        )
        for language, counts in totals.items():
            observed = np.flatnonzero(counts)
            yield to_record_batch(
                [[language] * len(observed), observed, counts[observed]], schema
            )

    return (
        df.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
    )


def _extract_features(letters: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    for hashes, _ in ngrams.character_ngrams(letters, offsets, ngrams.MAX_NGRAM_LENGTH):
        yield ngrams.hash_to_buckets(hashes, _FEATURE_BITS).astype(np.intp)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = ngrams.to_code_points(texts)
    code_points = _build_letter_lookup().take(code_points)
    mask = code_points != _SPACE
    mask[1:] |= mask[:-1].copy()
    mask[offsets[1:, None] - 1 - np.arange(len(ngrams.PADDING))] = True
    return code_points[mask], counts_to_offsets(
        np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
    )


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters
    )
    return np.fromiter(normalized, np.uint32)
