"""Multi-pattern passage matching within a shard, using word-level Aho-Corasick automata."""

from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from feedsieve.llm.batches import iter_slices
from feedsieve.llm.words import WHITESPACE_TABLE, Words, build_span_mask

# Each word is encoded as one code point above the surrogate range, allowing about a million
# distinct words. The byte limit per automaton keeps its vocabulary below that.
_BASE_CODE_POINT = 0xE000
_AUTOMATON_BYTES = 2**20


def flag_words_in_passages(words: Words, passages: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words covered by any passage match. Matches never span texts.

    Passages that do not fit in one automaton are split across several, applied sequentially.
    """
    match_mask = np.zeros(len(words) + len(words.counts), bool)
    for row_slice in iter_slices(passages, _AUTOMATON_BYTES):
        patterns = Words.of(passages[row_slice], WHITESPACE_TABLE)
        # Append an out-of-vocabulary sentinel to each text so matches cannot cross text boundaries.
        sentinel_id = len(patterns.vocabulary)
        word_ids = np.insert(
            words.ids_in(patterns.vocabulary), words.bounds[1:], sentinel_id
        )
        max_length_by_end: dict[int, int] = {}
        for end_index, length in _build_automaton(patterns).iter(
            _encode_ids_as_chars(word_ids)
        ):
            max_length_by_end[end_index] = max(
                max_length_by_end.get(end_index, 0), length
            )
        ends = np.fromiter(max_length_by_end, np.int64) + 1
        match_mask |= build_span_mask(
            ends - np.fromiter(max_length_by_end.values(), np.int64),
            ends,
            len(word_ids),
        )
    return match_mask[np.arange(len(words)) + words.owners]


def _build_automaton(patterns: Words) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    encoded = _encode_ids_as_chars(patterns.ids)
    for start, end in pairwise(patterns.bounds.tolist()):
        automaton.add_word(encoded[start:end])
    automaton.make_automaton()
    return automaton


def _encode_ids_as_chars(ids: np.ndarray) -> str:
    return (ids + _BASE_CODE_POINT).astype("<u4").tobytes().decode("utf-32-le")
