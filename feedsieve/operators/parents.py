"""Referential integrity: check that each fact's customer exists on the same ingest date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    spark_partition_id,
    unix_date,
)

from feedsieve.columns import ARRIVAL_NO_COL, CUSTOMER_ID_COL, INGEST_DATE_COL
from feedsieve.functions.identifiers import CUSTOMER_ID_COUNT, customer_id_to_number
from feedsieve.functions.text import strip
from feedsieve.operators.lookup import lookup_join

HAS_PARENT = "has_parent"

_BITS_PER_WORD = 64
_WORDS_PER_DAY = CUSTOMER_ID_COUNT // _BITS_PER_WORD + 1
_BYTES_PER_WORD_ROW = 24


def add_has_parent(
    facts_df: DataFrame, parents_df: DataFrame | None, join_key: str = CUSTOMER_ID_COL
) -> DataFrame:
    """Add ``has_parent``: whether the stripped join key exists in the parent table on that day.

    Supports keys of any format. Without a parent table, ``has_parent`` is always false.
    """
    if parents_df is None or join_key not in parents_df.columns:
        return facts_df.withColumn(HAS_PARENT, lit(False))
    stripped_key = strip(col(join_key))
    parent_keys_df = parents_df.select(
        INGEST_DATE_COL, stripped_key.alias("_key"), lit(True).alias(HAS_PARENT)
    ).distinct()
    # Rows without an arrival number may be exact duplicates, so salt them by partition id.
    spread_by = (
        ARRIVAL_NO_COL if ARRIVAL_NO_COL in facts_df.columns else spark_partition_id()
    )
    keyed_df = facts_df.withColumn("_key", stripped_key)
    joined_df = lookup_join(
        keyed_df, parent_keys_df, [INGEST_DATE_COL, "_key"], spread_by=spread_by
    )
    return joined_df.drop("_key").fillna({HAS_PARENT: False})


def max_bitmap_bytes(day_count: int) -> int:
    """Return the maximum size of the ``mark_customers`` bitmap for ``day_count`` days."""
    return day_count * _WORDS_PER_DAY * _BYTES_PER_WORD_ROW


def mark_customers(
    facts_df: DataFrame, customers_df: DataFrame, day_count: int
) -> DataFrame:
    """Add ``has_parent`` like ``add_has_parent``, using a bitmap of canonical customer ids.

    ``customers_df`` covers ``day_count`` days. A canonical id is a number below 100,000, so one
    day's bitmap rows take less than 40 kB. Years of bitmaps can be broadcast where the ids
    themselves could not, which avoids shuffling the facts by customer.
    """
    id_number = customer_id_to_number(col(CUSTOMER_ID_COL))
    word_index = unix_date(INGEST_DATE_COL).cast("long") * _WORDS_PER_DAY + floor(
        id_number / _BITS_PER_WORD
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), id_number % _BITS_PER_WORD
    )
    bitmap_df = customers_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    max_bytes = max_bitmap_bytes(day_count)
    has_parent = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    return (
        lookup_join(
            facts_df.withColumn("_word", word_index),
            bitmap_df,
            ["_word"],
            most_bytes=max_bytes,
        )
        .withColumn(HAS_PARENT, has_parent)
        .drop("_word", "_bits")
    )
