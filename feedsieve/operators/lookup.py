"""Skew-aware joins between a large table and a lookup table."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from feedsieve.columns import ARRIVAL_NO_COL, INGEST_DATE_COL
from feedsieve.session import materialize

BROADCAST_BYTES_SETTING = "spark.feedsieve.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.feedsieve.rowsPerTask"
KEY_ROWS = "key_rows"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_ROWS_PER_TASK = 1_000_000
_MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 8


def rows_per_task(df: DataFrame) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )


def fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Return whether a lookup of ``size_bytes`` can be broadcast, avoiding a shuffle of ``df``."""
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    how: str = "left",
    spread_by: str | Column = ARRIVAL_NO_COL,
    most_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, handling skewed join keys.

    The lookup is broadcast only if it fits ``spark.feedsieve.broadcastBytes``. Pass ``most_bytes``
    if its size has a guaranteed upper bound; otherwise the size is measured. A larger lookup uses
    a shuffle join, with hot keys salted by ``spread_by``.
    """
    if most_bytes is None:
        lookup_df = materialize(lookup_df)
        most_bytes = estimate_size_bytes(lookup_df)
    if fits_broadcast(df, most_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    key_counts_df = df.groupBy(*join_keys).agg(count("*").alias(KEY_ROWS))
    return salted_join(
        df, lookup_df, join_keys, key_counts_df, how=how, spread_by=spread_by
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size as string bytes plus one word per field, which tends to overestimate."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def plan_broadcast_batches(
    lookup_df: DataFrame, days: Iterable[date]
) -> list[tuple[list[date], int]]:
    """Group days into (days, size in bytes) batches whose lookup rows can be broadcast.

    A day that exceeds the threshold gets its own batch. Empty ``days`` gives one empty batch.
    """
    bytes_by_day = dict(
        lookup_df.groupBy(INGEST_DATE_COL).agg(F.sum(_row_bytes(lookup_df))).collect()
    )
    batches, batch, batch_bytes = [], [], 0
    for day in sorted(days):
        day_bytes = bytes_by_day.get(day, 0)
        if batch and not fits_broadcast(lookup_df, batch_bytes + day_bytes):
            batches.append((batch, batch_bytes))
            batch, batch_bytes = [], 0
        batch.append(day)
        batch_bytes += day_bytes
    return [*batches, (batch, batch_bytes)]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_counts_df: DataFrame,
    *,
    how: str,
    spread_by: str | Column,
) -> DataFrame:
    """Join with each hot key salted in proportion to its size, replicating lookup rows per salt.

    ``key_counts_df`` holds each key's row count in ``key_rows``. The number of hot keys is capped
    so that they can be broadcast. A key beyond the cap holds less than 0.01% of the rows and is
    joined unsalted.
    """
    hot_keys_df = materialize(
        key_counts_df.select(
            *join_keys, ceil(col(KEY_ROWS) / rows_per_task(df)).alias("_ways")
        )
        .filter(col("_ways") > 1)
        .orderBy(desc("_ways"))
        .limit(_MAX_HOT_KEYS)
        .select(struct(*join_keys).alias("_hot_key"), "_ways")
    )

    def add_salt_count(side_df: DataFrame) -> DataFrame:
        # Struct equality is null-safe, so skewed null keys are salted too.
        return side_df.join(
            broadcast(hot_keys_df), struct(*join_keys) == col("_hot_key"), "left"
        )

    salt_count = coalesce("_ways", lit(1))
    salted_df = add_salt_count(df).withColumn(
        "_salt", pmod(xxhash64(spread_by), salt_count)
    )
    replicated_df = add_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    salted_df, replicated_df = (
        side_df.drop("_hot_key", "_ways") for side_df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _row_bytes(df: DataFrame) -> Column:
    concatenated = concat_ws("", *(df[name].cast("string") for name in df.columns))
    return octet_length(concatenated).cast("long") + _BYTES_PER_FIELD * (
        len(df.columns) + 1
    )
