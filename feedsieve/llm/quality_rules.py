"""Quality filtering with two heuristic rules and a thresholded, calibrated logistic regression.

The features are hashed word 1- and 2-grams and character 1- to 3-grams of the full text. Margins
are converted to probabilities by Platt scaling on held-out rows, so thresholds keep their meaning
when the model is retrained.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedsieve.llm import ngrams
from feedsieve.llm.batches import Columns, iter_slices, with_text_columns
from feedsieve.llm.optimize import minimize
from feedsieve.llm.sampling import SampleLimits, sample_labelled
from feedsieve.llm.words import WHITESPACE_TABLE, Words, build_span_mask, encode_texts

TRAINING_SAMPLE = SampleLimits(rows=5_000, text_bytes=20 * 2**20)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_FEATURE_BITS = 18
_CALIBRATION_FRACTION = 0.2
_WEIGHT_PENALTY = 0.01
_CALIBRATION_PENALTY = 1.0
_MAX_ITERATIONS = 40
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for quality filtering.

    A text needs at least ``least_probability`` to be kept and ``high_probability`` to grade high.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    least_probability: float = 0.5
    high_probability: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """A linear model (2 MiB) that outputs the calibrated log-odds of good quality."""

    weights: np.ndarray
    bias: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = TRAINING_SAMPLE,
) -> QualityModel:
    """Train on 80% of a bounded sample of labelled documents and calibrate on the rest.

    ``labels`` contains ``doc_id`` and ``label_col`` (1 for good, 0 for bad). Rows with nulls are
    dropped. With no labelled text, the model always predicts 0.5.
    """
    texts, targets = sample_labelled(docs, labels, label_col, limits)
    n_holdout = int(len(targets) * _CALIBRATION_FRACTION)
    weights, bias = _fit_logistic_regression(
        _build_feature_blocks(texts[n_holdout:]), targets[n_holdout:]
    )
    margins = _compute_margins(_build_feature_blocks(texts[:n_holdout]), weights, bias)
    slope, intercept = _fit_calibration(margins, targets[:n_holdout])
    return QualityModel(weights * slope, bias * slope + intercept)


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and filter results, computed on the full ``text``, to every row.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words in a trigram repeated within the text) and the model's
    ``probability``. ``base_failed`` flags texts that are too short or too repetitive, ``grade`` is
    low, medium or high by probability, and ``kept`` is true if both rules pass and the grade is not
    low.

    Null or empty texts have zero counts and fail. Thresholds are inclusive. Duplicate rows are
    preserved, empty input returns an empty DataFrame, and existing output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    metrics_df = with_text_columns(
        docs,
        lambda texts: _compute_metrics(texts, broadcast_model.value),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    probability = col("probability")
    base_failed = (n_words < thresholds.least_words) | (
        100 * col("n_repeat_words") > thresholds.most_repeat_percent * n_words
    )
    is_low_quality = probability < thresholds.least_probability
    grade = when(is_low_quality, "low").when(
        probability < thresholds.high_probability, "medium"
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "grade": grade.otherwise("high"),
            "kept": ~base_failed & ~is_low_quality,
        }
    )


def _compute_metrics(texts: pa.Array, model: QualityModel) -> Columns:
    words = Words.of(texts, WHITESPACE_TABLE)
    encoded_texts = encode_texts(texts)
    word_lengths = pc.utf8_length(words.values.view(pa.large_string())).to_numpy()
    repeat_starts = words.window_starts(_REPEAT_WINDOW)[
        words.window_repeats(_REPEAT_WINDOW) > 1
    ]
    return (
        words.counts,
        np.bincount(words.owners, word_lengths, len(texts)).astype(np.int64),
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded_texts],
        [_count_duplicate_lines(text) for text in encoded_texts],
        words.count_where(
            build_span_mask(repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words))
        ),
        _sigmoid(_extract_features(texts, words).times(model.weights) + model.bias),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _extract_features(texts: pa.Array, words: Words) -> ngrams.CSRMatrix:
    terms = [
        *ngrams.character_ngrams(*ngrams.to_code_points(texts), longest=3),
        ngrams.word_ngrams(words, 1),
        ngrams.word_ngrams(words, 2),
    ]
    return ngrams.sqrt_term_frequencies(terms, len(texts), _FEATURE_BITS)


def _build_feature_blocks(texts: pa.Array) -> list[ngrams.CSRMatrix]:
    return [
        _extract_features(texts[rows], Words.of(texts[rows], WHITESPACE_TABLE))
        for rows in iter_slices(texts)
    ]


def _compute_margins(
    blocks: list[ngrams.CSRMatrix], weights: np.ndarray, bias: float
) -> np.ndarray:
    return np.concatenate([[], *(block.times(weights) for block in blocks)]) + bias


def _fit_logistic_regression(
    blocks: list[ngrams.CSRMatrix], labels: np.ndarray
) -> tuple[np.ndarray, float]:
    block_ends = np.cumsum([len(block) for block in blocks], dtype=np.int64)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(
            _compute_margins(blocks, params[:-1], params[-1]), labels
        )
        gradient = _WEIGHT_PENALTY * params
        for block, block_errors in zip(blocks, np.split(errors, block_ends)):
            gradient[:-1] += block.weighted_sum(block_errors)
        gradient[-1] += errors.sum()
        return loss + _WEIGHT_PENALTY * (params @ params) / 2, gradient

    fitted = minimize(objective, np.zeros(2**_FEATURE_BITS + 1), _MAX_ITERATIONS)
    return fitted[:-1], float(fitted[-1])


def _fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept.

    The fit is regularized towards the identity to avoid overfitting small samples. A single-class
    sample carries no information about the slope, so it returns the identity.
    """
    n_positive = labels.sum()
    identity = np.array([1.0, 0.0])
    if n_positive in (0, len(labels)):
        return identity
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(params[0] * margins + params[1], targets)
        penalty_grad = _CALIBRATION_PENALTY * (params - identity)
        return loss + penalty_grad @ (params - identity) / 2, penalty_grad + [
            errors @ margins,
            errors.sum(),
        ]

    return minimize(objective, identity, _MAX_ITERATIONS)


def _log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total log loss and its gradient with respect to the margins."""
    return (np.logaddexp(0, margins) - targets * margins).sum(), _sigmoid(
        margins
    ) - targets


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
