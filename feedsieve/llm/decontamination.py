"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array for each shard, and
binary-searches it for the suffixes of the benchmark items. The corpus is never shuffled. The
benchmark is broadcast in blocks of bounded size, and each block costs one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Positions are zero-based word offsets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from feedsieve.llm.batches import (
    Columns,
    group_structs_by_row,
    map_slices,
    with_text_columns,
)
from feedsieve.llm.steps import select_id_and_text, pack_row, unpack_row
from feedsieve.llm.suffix_array import SuffixArray
from feedsieve.llm.words import (
    LOWER_ALPHANUMERIC_TABLE,
    Words,
    counts_to_offsets,
    changes,
    concat_ranges,
)
from feedsieve.session import materialize

_MATCHES_TYPE = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
_SUFFIX_MATCHES_SCHEMA = (
    "item_id string, item_start long, length long, doc_id long, start long"
)
_OCCURRENCE_BATCH_SIZE = 2**20
_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class SearchSizeLimits:
    """Byte limits for training text per suffix array and benchmark text per broadcast.

    Every shard is searched for the whole block, so large benchmarks run faster with larger shards.
    A task needs about 25 times its shard size in memory. A shard is at most one Arrow batch, so
    raise ``spark.sql.execution.arrow.maxBytesPerBatch`` and ``maxRecordsPerBatch`` along with it.
    """

    shard_bytes: int = 4 * 2**20
    block_bytes: int = 32 * 2**20


@dataclass(frozen=True)
class _BenchmarkItems:
    ids: pa.Array
    words: Words


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    sizes: SearchSizeLimits = SearchSizeLimits(),
) -> DataFrame:
    """Annotate each row with matches of its full ``text`` in the benchmark (``item_id``, ``text``).

    ``matches`` is the sorted list of maximal spans shared with an item that are at least ``window``
    words long or cover an entire shorter item. ``n_hit`` counts how many of the ``n_words`` are
    covered by a match. ``contaminated`` is true when ``n_hit`` is nonzero and at least
    ``min_percent`` of ``n_words``.

    Null and empty texts on either side have no words and never match. Duplicate items count once,
    and items without an id match with a null id. Duplicate documents are preserved. If either input
    is empty there are no matches. Existing columns with the same names as the outputs are replaced.
    """
    df = docs.select("text", pack_row(), array().cast(_MATCHES_TYPE).alias("so_far"))
    for block_idx, items in enumerate(_broadcast_item_blocks(benchmark, sizes)):
        # Materialize between passes so that a task holds only one broadcast block at a time.
        df = with_text_columns(
            materialize(df) if block_idx else df,
            lambda texts, items=items: _find_matches(texts, items.value, window),
            f"n_words long, found {_MATCHES_TYPE}",
            slice_bytes=sizes.shard_bytes,
        )
        df = df.withColumn("so_far", concat("so_far", "found")).drop("found")
    n_hit = col("n_hit")
    flagged_df = (
        df.withColumn("matches", sort_array("so_far"))
        .withColumn("n_hit", _count_covered_words(col("matches")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )
    added_cols = ["n_words", "n_hit", "matches", "contaminated"]
    return flagged_df.select(*unpack_row(docs, replaced=added_cols), *added_cols)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    sizes: SearchSizeLimits = SearchSizeLimits(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    packed_df = docs.select("text", pack_row())
    flagged_df = find_contamination(packed_df, benchmark, window, min_percent, sizes)
    return flagged_df.filter(~col("contaminated")).select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, sizes: SearchSizeLimits = SearchSizeLimits()
) -> DataFrame:
    """Find the longest prefix of each benchmark item suffix that occurs verbatim in the corpus.

    Each row has ``item_id``, ``item_start``, the match ``length`` (no minimum), and the ``doc_id``
    and ``start`` of one occurrence, with ties broken arbitrarily. Suffixes whose first word is not
    in the corpus are omitted. Useful for measuring leakage per item and choosing a window size.
    """
    longest_df = None
    for items in _broadcast_item_blocks(benchmark, sizes):
        shard_matches_df = map_slices(
            select_id_and_text(docs),
            lambda shard, items=items: _find_longest_in_shard(shard, items.value),
            _SUFFIX_MATCHES_SCHEMA,
            slice_bytes=sizes.shard_bytes,
        )
        longest_df = materialize(
            (
                shard_matches_df
                if longest_df is None
                else shard_matches_df.unionByName(longest_df)
            )
            .groupBy("item_id", "item_start")
            .agg(F.max(struct("length", "doc_id", "start")).alias("longest"))
            .select("item_id", "item_start", "longest.*")
        )
    return longest_df


def _broadcast_item_blocks(
    benchmark: DataFrame, sizes: SearchSizeLimits
) -> Iterator[Broadcast]:
    """Hash-partition the distinct items into blocks of about ``block_bytes`` and broadcast each."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    items_df = items_df.dropna(subset="text").distinct()
    n_bytes = (
        items_df.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(n_bytes / sizes.block_bytes)
    for index in range(n_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == index
        ).toArrow()
        words = Words.of(block["text"], LOWER_ALPHANUMERIC_TABLE)
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkItems(block["item_id"].combine_chunks(), words)
        )


def _find_matches(texts: pa.Array, items: _BenchmarkItems, window: int) -> Columns:
    words = Words.of(texts, LOWER_ALPHANUMERIC_TABLE)
    index = SuffixArray(words)
    ids = items.words.ids_in(words.vocabulary)
    starts, positions = _find_match_starts(index, items.words, ids, window)
    item_idx = items.words.owners[starts]
    lengths = index.common_length(
        positions, ids, starts, items.words.bounds[item_idx + 1] - starts
    )
    doc_idx, doc_starts = index.locate(positions)
    return words.counts, group_structs_by_row(
        doc_idx,
        len(texts),
        start=doc_starts,
        length=lengths,
        item_id=items.ids.take(item_idx),
        item_start=starts - items.words.bounds[item_idx],
    )


def _find_match_starts(
    index: SuffixArray, items: Words, ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the item and shard positions of window matches that cannot be extended to the left.

    Results are sorted by shard position. Repetitive text can produce very many occurrences, so they
    are filtered in batches of bounded size.
    """
    sizes = np.minimum(items.counts, window)
    starts = concat_ranges(
        items.bounds[:-1], np.where(sizes > 0, items.counts - sizes + 1, 0)
    )
    low = index.bisect(ids, starts, sizes[items.owners[starts]])
    counts = index.bisect(ids, starts, sizes[items.owners[starts]], after=True) - low
    is_item_start = changes(items.owners)
    batch_starts = np.flatnonzero(
        changes(counts_to_offsets(counts)[:-1] // _OCCURRENCE_BATCH_SIZE)
    )
    batch_results = []
    for batch in np.split(np.arange(len(starts)), batch_starts[1:]):
        item_pos = np.repeat(starts[batch], counts[batch])
        shard_pos = index.order[concat_ranges(low[batch], counts[batch])]
        is_start = is_item_start[item_pos] | (
            ids[item_pos - 1] != index.symbols[shard_pos - 1]
        )
        batch_results.append(np.stack([item_pos[is_start], shard_pos[is_start]]))
    match_starts = np.concatenate(batch_results, axis=1)
    return match_starts[:, np.argsort(match_starts[1])]


def _find_longest_in_shard(shard: pa.RecordBatch, items: _BenchmarkItems) -> Columns:
    words = Words.of(shard["text"], LOWER_ALPHANUMERIC_TABLE)
    index = SuffixArray(words)
    ids = items.words.ids_in(words.vocabulary)
    starts = np.flatnonzero(ids < len(words.vocabulary))
    item_idx = items.words.owners[starts]
    lengths, positions = index.longest_match(
        ids, starts, items.words.bounds[item_idx + 1] - starts
    )
    doc_idx, doc_starts = index.locate(positions)
    item_starts = starts - items.words.bounds[item_idx]
    return (
        items.ids.take(item_idx),
        item_starts,
        lengths,
        shard["doc_id"].take(doc_idx),
        doc_starts,
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]
