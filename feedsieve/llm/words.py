"""Vectorized tokenization of text batches into flat arrays, avoiding per-word loops in tasks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables that map every word separator to a space. Non-ASCII bytes are unchanged.
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_WHITESPACE_TABLE = WHITESPACE_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one flat array.

    Text ``i`` spans the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``byte_starts`` holds
    each word's byte offset in the buffer returned by ``flatten_to_bytes``.
    """

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    byte_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> "Words":
        """Tokenize texts using one of the translation tables above. A null text has no words."""
        data, text_offsets = flatten_to_bytes(texts)
        data = data.translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[text_offsets] = True
        before_boundary = np.concatenate([~in_word, [True]])
        before_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & after_boundary[:-1])
        ends = np.flatnonzero(in_word & before_boundary[1:]) + 1
        buffers = [counts_to_offsets(ends - starts), data.translate(None, b" ")]
        values = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        return cls(values, np.searchsorted(starts, text_offsets), starts)

    def __len__(self) -> int:
        return len(self.values)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_run_ids(self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word: collision-free, but valid only within this batch."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    def ids_in(self, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's index in another vocabulary, or ``len(vocabulary)`` if absent."""
        indices = pc.index_in(self.vocabulary, vocabulary).fill_null(len(vocabulary))
        return indices.to_numpy().astype(np.int64)[self.ids]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            self.ids
        ]

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the words in each text for which ``mask`` is true."""
        return np.diff(counts_to_offsets(mask)[self.bounds])

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every ``size``-word n-gram that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram at each position. Only valid at ``window_starts``."""
        hashes = self.hashes
        for step in doubling_steps(size):
            hashes = mix_bits(hashes[:-step] * _GOLDEN_RATIO + hashes[step:])
        return hashes

    def window_repeats(self, size: int) -> np.ndarray:
        """Count how often the n-gram at each of the ``window_starts`` occurs in its own text."""
        starts = self.window_starts(size)
        keys = encode_composite_keys(
            self.owners[starts], *(self.ids[starts + i] for i in range(size))
        )
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[ngram_ids]

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Join the words at ``positions`` with spaces into texts of ``counts`` words each."""
        lists = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), self.values.take(positions)
        )
        texts = pc.binary_join(lists, pa.scalar(b" ", pa.large_binary()))
        return texts.cast(pa.binary()).view(pa.string())


def flatten_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes. Nulls are treated as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode each text, replacing invalid bytes with U+FFFD. Nulls are treated as empty."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def encode_composite_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode small non-negative columns as one integer per row, preserving order and equality."""
    keys, *rest = columns
    for column in rest:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def doubling_steps(size: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``size`` by merging it with shifted copies."""
    steps, width = [], 1
    while width < size:
        steps.append(min(width, size - width))
        width += steps[-1]
    return steps


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(29))
