"""N-gram feature hashing and sparse term frequency matrices for batches of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedsieve.llm.words import (
    Words,
    counts_to_offsets,
    changes,
    decode_texts,
    counts_to_run_ids,
)

MAX_NGRAM_LENGTH = 4
PADDING = " " * (MAX_NGRAM_LENGTH - 1)

# A flat array of 32-bit term hashes, and the number of terms per text.
Terms = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, along with each text's offsets.

    Each text is right-padded so that no n-gram spans two texts.
    """
    padded = [text + PADDING for text in decode_texts(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, counts_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )


def character_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, longest: int
) -> Iterator[Terms]:
    """Yield hashes of the n-grams ending at each character, for n from 1 to ``longest``."""
    hashes = np.zeros(len(code_points) + longest, np.uint32)
    code_points = np.concatenate(
        [np.full(longest - 1, ord(" "), np.uint32), code_points]
    )
    for n in range(1, longest + 1):
        hashes = (hashes[:-1] + code_points[n - 1 :]) * _HASH_MULTIPLIER
        yield hashes[longest - n :], np.diff(offsets)


def word_ngrams(words: Words, n: int) -> Terms:
    """Return the hashes of all word n-grams and the n-gram count per text."""
    hashes = words.window_hashes(n)[words.window_starts(n)]
    return hashes.astype(np.uint32), np.maximum(words.counts - n + 1, 0)


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 32-bit hash to one of ``2 ** bits`` feature buckets."""
    return hashes >> np.uint32(32 - bits)


@dataclass(frozen=True)
class CSRMatrix:
    """A compressed sparse row (CSR) matrix with at least one entry in every row."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.bounds[:-1]
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows."""
        weighted_values = np.repeat(row_weights, np.diff(self.bounds)) * self.values
        return np.bincount(self.columns, weighted_values, self.width)

    def dense(self) -> np.ndarray:
        """Convert the matrix to a dense array."""
        matrix = np.zeros((len(self), self.width))
        matrix[counts_to_run_ids(np.diff(self.bounds)), self.columns] = self.values
        return matrix


def sqrt_term_frequencies(terms: Iterable[Terms], n_texts: int, bits: int) -> CSRMatrix:
    """Compute the square root of each feature's relative term frequency, one row per text.

    Rows have unit L2 norm, so texts of different lengths are comparable, and frequent terms do not
    dominate.
    """
    key_type = np.uint32 if n_texts << bits < 2**32 else np.uint64
    row_keys = np.arange(n_texts + 1, dtype=key_type) << key_type(bits)
    keys = np.concatenate(
        [
            np.repeat(row_keys[:-1], counts) | hash_to_buckets(hashes, bits)
            for hashes, counts in terms
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(changes(keys))
    unique_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    row_offsets = np.searchsorted(unique_keys, row_keys)
    totals = np.repeat(np.diff(np.searchsorted(keys, row_keys)), np.diff(row_offsets))
    columns = (unique_keys & key_type(2**bits - 1)).astype(np.int32)
    return CSRMatrix(
        row_offsets, columns, np.sqrt(counts / totals).astype(np.float32), 2**bits
    )
