"""Substring deduplication: remove word sequences that occur more than once in the corpus.

First, repeated passages are detected and verified:

1. A window's *anchor* is its minimizer, the short word n-gram with the smallest hash, so equal
   windows have equal anchors. Consecutive windows that share an anchor form a *segment*. Only
   segments with a duplicate anchor can contain a repeat, and finding them shuffles about one row
   per twelve windows.
2. Candidate segments are matched by fingerprint. Individual windows are compared only when an
   anchor has differing segments. Every later occurrence is linked to the first.
3. Adjacent links are merged into passages, which are extracted from the texts. A passage is
   verified if exactly the same words were extracted at two positions, so a 64-bit fingerprint
   collision cannot cause a removal.

The documents are then hash-partitioned into shards. Each shard builds Aho-Corasick automata from
its verified passages and scans all of its documents to locate every occurrence. Automaton size is
independent of corpus size, and each document is matched only against its own shard's automata.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    floor,
    inline,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from feedsieve.llm.automata import flag_words_in_passages
from feedsieve.llm.batches import (
    Columns,
    arrow_schema,
    to_record_batch,
    group_structs_by_row,
    map_slices,
)
from feedsieve.llm.steps import (
    Stage,
    select_id_and_text,
    find_duplicate_key_rows,
    staging_workspace,
)
from feedsieve.llm.words import (
    WHITESPACE_TABLE,
    Words,
    counts_to_offsets,
    changes,
    doubling_steps,
    flatten_to_bytes,
    concat_ranges,
    mix_bits,
)
from feedsieve.session import materialize

SHARD_SIZE_BYTES = 2**20

_MAX_WINDOWS_PER_PASSAGE = 128
_SPAN_SCHEMA = "doc long, start int, length int, fingerprint long"
_TRIMMED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>"
)


@dataclass(frozen=True)
class Passages:
    """Verified repeated passages by ``shard``. ``passage`` holds the space-joined words."""

    rows: DataFrame
    n_shards: int


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_SIZE_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first and those within one document, even if they
    overlap. Words are split on ASCII whitespace and compared without normalization. Each output row
    has ``doc_id``, the remaining ``text`` with its original spacing, ``n_words``, ``n_removed``,
    and the ``removed`` spans as zero-based word offsets and lengths.

    Null texts stay null and have no words; texts shorter than the window are unchanged. Each row is
    a separate document regardless of its ID, so the full text of a duplicate row counts as
    repeated. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    passages = find_repeated_passages(docs, window, shard_bytes)
    sharded_docs = _add_doc_key(docs).select(
        _shard_id(passages.n_shards), "doc_id", "text"
    )
    schema = arrow_schema(_TRIMMED_SCHEMA)

    def deduplicate_shard(shard_docs: pa.Table, shard_passages: pa.Table) -> pa.Table:
        columns = _remove_passages(shard_docs, shard_passages["passage"].unique())
        return pa.Table.from_batches([to_record_batch(columns, schema)])

    cogrouped = sharded_docs.groupBy("shard").cogroup(passages.rows.groupBy("shard"))
    return cogrouped.applyInArrow(deduplicate_shard, _TRIMMED_SCHEMA)


def find_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_SIZE_BYTES
) -> Passages:
    """Find repeated passages of at least ``window`` words that cover every repeated window."""
    texts = _add_doc_key(docs).select("doc", "text")
    n_bytes = texts.agg(F.sum(octet_length("text")) + count("*")).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    with staging_workspace(docs.sparkSession) as stage:
        segments = _find_candidate_segments(texts, window, stage)
        window_links = _link_duplicate_windows(texts, segments, window, stage)
        links = _link_later_occurrences(segments).unionByName(window_links)
        spans = stage(
            _select_representative_spans(_merge_overlapping_links(links), n_shards)
        )
        passages = map_slices(
            _join_spans(texts, spans), _extract_passages, "doc long, passage string"
        )
        passages = stage(passages.select(_shard_id(n_shards), "passage"))
        return Passages(
            materialize(find_duplicate_key_rows(passages, "passage", stage=stage)),
            n_shards,
        )


def _add_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc``, a non-null surrogate key that distinguishes different texts with the same ID."""
    return select_id_and_text(docs).withColumn("doc", xxhash64("doc_id", "text"))


def _shard_id(n_shards: int) -> Column:
    return pmod("doc", n_shards).alias("shard")


def _find_candidate_segments(texts: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Find segments with a duplicate anchor. ``contested`` flags anchors whose segments differ."""
    with staging_workspace(texts.sparkSession) as scratch:
        segments = map_slices(
            texts,
            partial(_fingerprint_segments, window),
            f"{_SPAN_SCHEMA}, anchor long",
        )
        fingerprints_differ = (F.min("fingerprint") != F.max("fingerprint")).alias(
            "contested"
        )
        candidates = find_duplicate_key_rows(
            scratch(segments), "anchor", fingerprints_differ, stage=scratch
        )
        return stage(
            _add_occurrence_bounds(scratch(candidates.drop("anchor")), scratch, "left")
        )


def _link_duplicate_windows(
    texts: DataFrame, segments: DataFrame, window: int, stage: Stage
) -> DataFrame:
    """Link duplicate windows in ``contested`` segments. One occurrence per segment is enough."""
    is_first = col("first").isNull() | (col("first") == struct("doc", "start"))
    distinct_segments = segments.filter(col("contested") & is_first)
    with staging_workspace(texts.sparkSession) as scratch:
        windows = map_slices(
            _join_spans(texts, distinct_segments),
            partial(_fingerprint_windows, window),
            _SPAN_SCHEMA,
        )
        return stage(
            _link_later_occurrences(
                _add_occurrence_bounds(scratch(windows), scratch, "inner")
            )
        )


def _add_occurrence_bounds(spans: DataFrame, stage: Stage, how: str) -> DataFrame:
    """Add the ``first`` and ``last`` position of each duplicate fingerprint."""
    position = struct("doc", "start")
    bounds = F.min(position).alias("first"), F.max(position).alias("last")
    return find_duplicate_key_rows(
        spans, "fingerprint", *bounds, stage=stage, how=how
    ).drop("fingerprint")


def _link_later_occurrences(spans: DataFrame) -> DataFrame:
    """Link each later occurrence of a span to the first.

    Occurrences in duplicate rows share the same position, which then links to itself.
    """
    is_later = (col("first") != struct("doc", "start")) | (col("first") == col("last"))
    return spans.filter(is_later).select(
        "doc",
        "start",
        (col("start") + col("length")).alias("end"),
        col("first.doc").alias("source"),
        (col("first.start") - col("start")).alias("shift"),
    )


def _merge_overlapping_links(links: DataFrame) -> DataFrame:
    """Merge overlapping links that have the same source and shift, up to a bounded length."""
    bucket = floor((col("start") + col("shift")) / _MAX_WINDOWS_PER_PASSAGE)
    partition_cols = ["doc", "source", "shift", "tile"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        links.withColumn("tile", bucket)
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
        )
    )


def _select_representative_spans(passages: DataFrame, n_shards: int) -> DataFrame:
    """Select the spans to extract: each passage's source and one later occurrence per shard."""
    source_start = (col("start") + col("shift")).alias("start")
    origin = struct(col("source").alias("doc"), source_start)
    return (
        passages.groupBy(_shard_id(n_shards), origin.alias("origin"), "length")
        .agg(F.min(struct("doc", "start")).alias("later"))
        .select(inline(array("origin", "later")), "length")
        .distinct()
    )


def _join_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Inner join each text to an array of its spans. The text length bounds the array size."""
    spans_by_doc = spans.groupBy("doc").agg(
        collect_set(struct("start", "length")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc")


def _fingerprint_segments(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], WHITESPACE_TABLE)
    anchor_length = math.ceil(window / 3)
    anchors = words.window_hashes(anchor_length)
    positions = np.arange(len(anchors))
    for step in doubling_steps(window - anchor_length + 1):
        positions = np.where(
            anchors[step:] < anchors[:-step], positions[step:], positions[:-step]
        )
        anchors = np.minimum(anchors[step:], anchors[:-step])

    window_starts = words.window_starts(window)
    segment_offsets = np.flatnonzero(changes(positions[window_starts]))
    n_windows = np.diff(segment_offsets, append=len(window_starts))
    offsets = concat_ranges(np.zeros_like(segment_offsets), n_windows).astype(np.uint64)
    fingerprints = np.add.reduceat(
        mix_bits(words.window_hashes(window)[window_starts] + offsets), segment_offsets
    )
    starts = window_starts[segment_offsets]
    return (
        *_get_doc_offsets(batch, words, starts),
        n_windows + window - 1,
        fingerprints.view(np.int64),
        anchors[starts].view(np.int64),
    )


def _fingerprint_windows(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], WHITESPACE_TABLE)
    starts, lengths = _get_batch_spans(batch, words)
    starts = concat_ranges(starts, lengths - window + 1)
    fingerprints = words.window_hashes(window)[starts].view(np.int64)
    return (
        *_get_doc_offsets(batch, words, starts),
        np.full(len(starts), window),
        fingerprints,
    )


def _extract_passages(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], WHITESPACE_TABLE)
    starts, lengths = _get_batch_spans(batch, words)
    return batch["doc"].take(words.owners[starts]), words.joined(
        concat_ranges(starts, lengths), lengths
    )


def _get_doc_offsets(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> Columns:
    row_indices = words.owners[starts]
    return batch["doc"].take(row_indices), starts - words.bounds[row_indices]


def _get_batch_spans(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-level word offset and length of each span.

    Out-of-bounds spans, which document key collisions can produce, are dropped.
    """
    row_indices = batch["spans"].value_parent_indices().to_numpy()
    spans = batch["spans"].flatten()
    starts = words.bounds[row_indices] + spans.field("start").to_numpy()
    lengths = spans.field("length").to_numpy()
    in_bounds = starts + lengths <= words.bounds[row_indices + 1]
    return starts[in_bounds], lengths[in_bounds]


def _remove_passages(docs: pa.Table, passages: pa.Array) -> Columns:
    ids = docs["doc_id"].combine_chunks()
    texts = docs["text"].combine_chunks()
    words = Words.of(texts, WHITESPACE_TABLE)
    is_removed = flag_words_in_passages(words, passages)
    is_boundary = np.append(changes(is_removed) | changes(words.owners), True)
    starts = np.flatnonzero(is_removed & is_boundary[:-1])
    ends = np.flatnonzero(is_removed & is_boundary[1:]) + 1
    row_indices = words.owners[starts]
    removed_spans = group_structs_by_row(
        row_indices,
        len(texts),
        start=starts - words.bounds[row_indices],
        length=ends - starts,
    )
    remaining_texts = _remove_word_spans(texts, words, starts, ends)
    return (
        ids,
        remaining_texts,
        words.counts,
        words.count_where(is_removed),
        removed_spans,
    )


def _remove_word_spans(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint word spans along with their trailing whitespace."""
    data, offsets = flatten_to_bytes(texts)
    byte_starts = np.append(words.byte_starts, len(data))
    span_starts = byte_starts[starts]
    span_ends = np.minimum(byte_starts[ends], offsets[words.owners[starts] + 1])
    remaining_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *span_ends], [*span_starts, len(data)])
    )
    offsets = (
        offsets
        - counts_to_offsets(span_ends - span_starts)[
            np.searchsorted(span_ends, offsets, "right")
        ]
    )
    remaining_texts = [remaining_bytes[start:end] for start, end in pairwise(offsets)]
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return pa.array(remaining_texts, pa.binary(), mask=is_null).view(pa.string())
