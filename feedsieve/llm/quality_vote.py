"""A k-nearest neighbours (kNN) quality classifier in a latent semantic space.

Texts are converted to hashed TF-IDF vectors and reduced to a few dimensions by a truncated SVD of
the labelled texts (Halko, Martinsson and Tropp, 2011). The labelled vectors are broadcast, and
neighbours are found by brute-force search, one block of documents at a time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedsieve.llm import ngrams
from feedsieve.llm.batches import iter_slices, with_text_columns
from feedsieve.llm.sampling import SampleLimits, sample_labelled
from feedsieve.llm.words import WHITESPACE_TABLE, Words, changes, mix_bits

TRAINING_SAMPLE = SampleLimits(rows=8_000, text_bytes=32 * 2**20)

_FEATURE_BITS = 12
_OVERSAMPLING_DIMENSIONS = 16
_POWER_ITERATIONS = 3
_PRODUCTS_PER_BLOCK = 2**20
_SLICE_BYTES = 2**18
_EPSILON = 1e-9


@dataclass(frozen=True)
class KNNModel:
    """A projection from terms to the latent space, with the labelled unit vectors in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalized embedding of each text."""
        return _l2_normalize(_extract_features(texts).dense() @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's neighbours, weighted by cosine similarity."""
        scores = np.full(len(vectors), (self.labels.sum() + 1) / (len(self.labels) + 2))
        if not len(self.labels):
            return scores
        cutoff_index = max(len(self.labels) - neighbours, 0)
        block_size = max(_PRODUCTS_PER_BLOCK // len(self.labels), 1)
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.vectors.T
            cutoffs = np.partition(similarities, cutoff_index, axis=1)[
                :, cutoff_index, None
            ]
            rows, neighbour_indices = np.nonzero(
                similarities >= np.maximum(cutoffs - _EPSILON, _EPSILON)
            )
            weights = similarities[rows, neighbour_indices]
            totals = np.bincount(rows, weights, len(similarities))
            positive_totals = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                positive_totals,
                totals,
                out=scores[start : start + block_size],
                where=totals > 0,
            )
        return scores.round(9)


def train_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_components: int = 48,
    limits: SampleLimits = TRAINING_SAMPLE,
) -> KNNModel:
    """Train a kNN model (5 MiB with the defaults) on a bounded sample of labelled documents.

    ``labels`` contains ``doc_id`` and ``label_col`` (0 or 1). Rows with nulls are dropped, and
    training examples are deduplicated by text and label.
    """
    texts, targets = sample_labelled(docs, labels, label_col, limits)
    blocks = [
        _extract_features(texts[rows]) for rows in iter_slices(texts, _SLICE_BYTES)
    ]
    doc_freq = np.zeros(2**_FEATURE_BITS)
    for block in blocks:
        doc_freq += np.bincount(block.columns, minlength=len(doc_freq))
    idf = 1 + np.log((1 + len(targets)) / (1 + doc_freq))
    projection = idf[:, None] * _top_singular_vectors(blocks, idf, n_components)
    vectors = [_l2_normalize(block.dense() @ projection) for block in blocks]
    return KNNModel(projection, np.concatenate([projection[:0], *vectors]), targets)


def score_with_knn(docs: DataFrame, model: KNNModel, neighbours: int = 15) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) to every row.

    The score depends only on the full ``text``, with null treated as empty. Examples tied with the
    farthest of the ``neighbours`` are all included. If none has a positive cosine similarity, the
    score falls back to the smoothed positive label rate, which is 0.5 with no training data.
    Duplicate rows are preserved and empty input returns an empty DataFrame. Existing ``score`` and
    ``predicted`` columns are overwritten; other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = with_text_columns(
        docs,
        lambda texts: [
            broadcast_model.value.vote(broadcast_model.value.embed(texts), neighbours)
        ],
        "score double",
        slice_bytes=_SLICE_BYTES,
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _extract_features(texts: pa.Array) -> ngrams.CSRMatrix:
    words = Words.of(texts, WHITESPACE_TABLE)
    terms = [
        *ngrams.character_ngrams(*ngrams.to_code_points(texts), longest=2),
        ngrams.word_ngrams(words, 1),
        *(_repetition_terms(words, n) for n in (1, 2, 3)),
    ]
    return ngrams.sqrt_term_frequencies(terms, len(texts), _FEATURE_BITS)


def _repetition_terms(words: Words, n: int) -> ngrams.Terms:
    """Encode each word n-gram as unique in its text, repeated, or immediately repeated.

    These features make repetitive texts similar regardless of which words they repeat.
    """
    starts = words.window_starts(n)
    is_immediate_repeat = ~changes(words.window_hashes(n)[starts]) & ~changes(
        words.owners[starts]
    )
    levels = 3 * n + (words.window_repeats(n) > 1) + is_immediate_repeat
    hashes = mix_bits(levels.astype(np.uint64)).astype(np.uint32)
    return hashes, np.maximum(words.counts - n + 1, 0)


def _top_singular_vectors(
    blocks: list[ngrams.CSRMatrix], idf: np.ndarray, n_components: int
) -> np.ndarray:
    """Compute the top right singular vectors of the TF-IDF matrix by subspace iteration."""

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        product = np.zeros_like(basis)
        for block in blocks:
            tfidf = _l2_normalize(block.dense() * idf)
            product += tfidf.T @ (tfidf @ basis)
        return product

    basis = np.random.default_rng(0).standard_normal(
        (len(idf), n_components + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(multiply_by_gram(basis))[0]
    _, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram(basis))
    return basis @ eigenvectors[:, -n_components:]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
