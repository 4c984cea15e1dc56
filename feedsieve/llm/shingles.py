"""Word shingles for a batch of texts: MinHash LSH half-keys and exact Jaccard similarity."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedsieve.llm.words import (
    LOWER_WHITESPACE_TABLE,
    Words,
    counts_to_offsets,
    changes,
    encode_texts,
    encode_composite_keys,
    counts_to_run_ids,
    concat_ranges,
    mix_bits,
)

_MAX_CELLS_PER_CHUNK = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``least_percent``. A pair exactly at the threshold is missed with
    probability at most ``miss_probability``, and more similar pairs far less often. Increasing
    ``hashes_per_half`` reduces false-positive candidates but requires more hash tables.
    """

    shingle_words: int = 5
    least_percent: int = 80
    miss_probability: float = 1e-6
    hashes_per_half: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.least_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and least_percent must be from 1 to 100"
            )

    @property
    def halves_per_side(self) -> int:
        """The number of half-keys on each side; its square is the number of hash tables."""
        mismatch_prob = 1 - (self.least_percent / 100) ** self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_probability / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )


class Shingles:
    """Word shingles for a batch of texts. A non-empty text below the shingle size is one shingle."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, similarity: SimilarityConfig):
        self._similarity = similarity
        self._words = Words.of(texts, LOWER_WHITESPACE_TABLE)
        n_words = self._words.counts
        self._counts = np.maximum(n_words - similarity.shingle_words + 1, n_words > 0)
        self._owners = counts_to_run_ids(self._counts)

    def digests(self) -> list[bytes]:
        """Return the SHA-256 digest of each text after normalizing case and whitespace."""
        normalized = self._words.joined(np.arange(len(self._words)), self._words.counts)
        return [hashlib.sha256(text).digest() for text in encode_texts(normalized)]

    def set_sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each text."""
        keys = np.sort(
            encode_composite_keys(self._owners, *self._columns(self._words.ids + 1))
        )
        return np.bincount(self._owners[changes(keys)], minlength=len(self._counts))

    def half_keys(self) -> np.ndarray:
        """Return each text's left then right half-keys, each combining several MinHash values."""
        hashes = np.zeros(len(self._owners), np.uint64)
        for column in self._columns(self._words.hashes):
            hashes = mix_bits(hashes + column)
        hashes = hashes.astype(np.uint32) | np.uint32(1)
        non_empty = self._counts > 0
        offsets = counts_to_offsets(self._counts)[:-1][non_empty]
        shape = (2 * self._similarity.halves_per_side, self._similarity.hashes_per_half)
        seeds = mix_bits(mix_bits(np.arange(1, math.prod(shape) + 1, dtype=np.uint64)))
        keys = np.zeros((len(self._counts), shape[0]), np.uint64)
        for key_index, key_seeds in enumerate(seeds.reshape(shape)):
            half_key = np.full(len(offsets), key_seeds[0])
            for multiplier in key_seeds.astype(np.uint32) | np.uint32(1):
                half_key = mix_bits(
                    half_key + np.minimum.reduceat(hashes * multiplier, offsets)
                )
            keys[non_empty, key_index] = half_key
        return keys.view(np.int64)

    def links(self) -> np.ndarray:
        """Return the near-duplicate adjacency matrix, comparing exact words rather than hashes."""
        n_texts = len(self._counts)
        keys = encode_composite_keys(*self._columns(self._words.ids + 1))
        _, shingle_ids = np.unique(keys, return_inverse=True)
        postings = np.sort(shingle_ids * n_texts + self._owners)
        shingle_ids, text_ids = np.divmod(postings[changes(postings)], n_texts)
        sizes = np.bincount(text_ids, minlength=n_texts)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        columns = np.cumsum(changes(shingle_ids[is_shared])) - 1
        text_ids = text_ids[is_shared]

        intersection = np.zeros((n_texts, n_texts))
        n_columns = columns.max(initial=-1) + 1
        width = max(_MAX_CELLS_PER_CHUNK // n_texts, 1)
        for start in range(0, n_columns, width):
            chunk = slice(*np.searchsorted(columns, [start, start + width]))
            incidence = np.zeros((n_texts, min(width, n_columns - start)), np.float32)
            incidence[text_ids[chunk], columns[chunk] - start] = 1
            intersection += incidence @ incidence.T
        union = sizes[:, None] + sizes - intersection
        return (intersection > 0) & (
            100 * intersection >= self._similarity.least_percent * union
        )

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every shingle's value at each word position, padding short shingles with 0."""
        starts = concat_ranges(self._words.bounds[:-1], self._counts)
        ends = self._words.bounds[1:][self._owners]
        for offset in range(self._similarity.shingle_words):
            yield values.take(starts + offset, mode="clip") * (starts + offset < ends)


def reduce_to_spanning_edges(
    adjacency: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    roots = nodes.copy()
    unvisited = np.ones(len(nodes), bool)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, nodes[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return nodes[nodes != roots], roots[nodes != roots]
