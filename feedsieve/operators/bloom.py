"""A Bloom filter stored as a DataFrame, so that building and probing it are both distributed.

This is a split-block filter: each value hashes to one block of eight 64-bit words and sets one bit
per word. Each block is a row, merged with ``bit_or`` and looked up by an equi-join on a uniform hash.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))

# Two bytes per value, for a false positive rate of about 0.1%.
_VALUES_PER_BLOCK = 32


def build_bloom_filter(df: DataFrame, value_col: str) -> DataFrame:
    """Build a Bloom filter over ``value_col``. Every row stores the block count in ``blocks``."""
    distinct_count = df.agg(approx_count_distinct(value_col)).first()[0]
    num_blocks = lit(max(1, math.ceil(distinct_count / _VALUES_PER_BLOCK))).cast("long")
    words = [
        bit_or(mask).alias(word)
        for word, mask in zip(_WORD_COLUMNS, _bit_masks(value_col))
    ]
    return (
        df.groupBy(_block_index(value_col, num_blocks))
        .agg(*words)
        .withColumn("blocks", num_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, value_col: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a membership flag as ``output_col``, with rare false positives and no false negatives.

    ``df`` should be deduplicated on ``value_col`` to avoid skew across blocks.
    """
    first_block = bloom_df.select("blocks").first()
    num_blocks = lit(first_block.blocks if first_block else 1).cast("long")
    bits_set = [
        col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_WORD_COLUMNS, _bit_masks(value_col))
    ]
    might_contain = coalesce(
        reduce(lambda left, right: left & right, bits_set), lit(False)
    )
    probe_df = df.select("*", _block_index(value_col, num_blocks))
    return probe_df.join(bloom_df, "block", "left").select(
        *df.columns, might_contain.alias(output_col)
    )


def _block_index(value_col: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(value_col), num_blocks).alias("block")


def _bit_masks(value_col: str) -> Sequence[Column]:
    """Return a single-bit mask per word, each selected by six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), value_col)
    one = lit(1).cast("long")
    return [
        call_function(
            "shiftleft", one, shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int")
        )
        for n in range(len(_WORD_COLUMNS))
    ]
