"""A word-level suffix array for one shard, with vectorized phrase search.

Phrases are passed as a flat array of word ids, plus their ``starts`` and ``lengths`` within it.
"""

import numpy as np

from feedsieve.llm.words import Words, changes


class SuffixArray:
    """The suffixes of a shard's texts in sorted order.

    Each text ends with a unique sentinel, so matches cannot cross text boundaries. The first id
    after the vocabulary is reserved for out-of-vocabulary words.
    """

    def __init__(self, words: Words):
        text_ids = np.arange(len(words.counts))
        self.symbols = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + 1 + text_ids
        )
        self.text_starts = words.bounds[:-1] + text_ids
        self.order = _sort_suffixes(self.symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_ids = np.searchsorted(self.text_starts, positions, "right") - 1
        return text_ids, positions - self.text_starts[text_ids]

    def common_length(
        self,
        positions: np.ndarray,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each phrase and its paired suffix."""
        lcp = np.zeros(len(positions), np.int64)
        active = np.flatnonzero(lengths > 0)
        while len(active):
            offset = lcp[active]
            active = active[
                self.symbols[positions[active] + offset] == ids[starts[active] + offset]
            ]
            lcp[active] += 1
            active = active[lcp[active] < lengths[active]]
        return lcp

    def bisect(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        *,
        after: bool = False,
    ) -> np.ndarray:
        """Return the lower bound (upper if ``after``) in ``order`` of each phrase's prefix matches."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            positions = self.order[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self.common_length(positions, ids, start, length)
            is_less = (
                self.symbols[positions + lcp] < ids[start + np.minimum(lcp, length - 1)]
            )
            search_right = np.where(lcp == length, after, is_less)
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        return low

    def longest_match(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of each phrase's longest prefix found in the shard."""
        indices = self.bisect(ids, starts, lengths)
        left = self.order.take(indices - 1, mode="clip")
        right = self.order.take(indices, mode="clip")
        left_lcp = self.common_length(left, ids, starts, lengths)
        right_lcp = self.common_length(right, ids, starts, lengths)
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, left, right
        )


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only tied groups."""
    order = np.arange(len(symbols))
    indices = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    keys, prefix_length = symbols, 1
    while len(indices):
        key_order = np.argsort(keys)
        suffixes = order[indices] = order[indices[key_order]]
        is_group_start = changes(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, indices, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
