"""Shared helpers for operators that require multiple shuffles."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from feedsieve.operators.lookup import KEY_ROWS, lookup_join, salted_join
from feedsieve.sources.staging import staging

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_NUMBER = 32


@contextmanager
def staging_workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes an intermediate result to shared storage and reads it back.

    Losing an executor only requires recomputing the current step. A step's shuffle files are not
    needed once it is written, so Spark deletes them immediately and the disk holds only one step's
    shuffle data at a time. Staged results are deleted when the context exits.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with staging(spark) as stage:
            yield stage
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def find_duplicate_key_rows(
    df: DataFrame, key: str, *aggregates: Column, stage: Stage, how: str = "inner"
) -> DataFrame:
    """Return the rows with a duplicate key, joined to the aggregates for that key.

    With ``how="left"``, the other rows are kept with null aggregates. No single task has to process
    all rows of a hot key: counts are partially aggregated before the shuffle and the join is salted.
    """
    duplicate_keys = stage(
        df.groupBy(key)
        .agg(count("*").alias(KEY_ROWS), *aggregates)
        .filter(col(KEY_ROWS) > 1)
    )
    row_struct = struct(*df.columns)
    return salted_join(
        df, duplicate_keys, [key], duplicate_keys, how=how, spread_by=row_struct
    ).drop(KEY_ROWS)


def join_numeric_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str
) -> DataFrame:
    """Join wide rows to a stored numeric lookup table, avoiding a shuffle if the table is small."""
    max_bytes = lookup_df.count() * len(lookup_df.columns) * _BYTES_PER_NUMBER
    return lookup_join(
        df, lookup_df, keys, how=how, spread_by=spread_by, most_bytes=max_bytes
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(docs: DataFrame, *, replaced: Collection[str]) -> list[Column]:
    """Unpack the original columns from the ``row`` struct, excluding those in ``replaced``."""
    return [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in replaced
    ]
