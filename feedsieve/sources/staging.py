"""Staging tables for large intermediate results read by multiple actions."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedsieve.session import get_parquet_codec, new_scratch_path
from feedsieve.sources.files import escape_glob, resolve


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as Parquet in shared scratch storage.

    Tables are written to a new directory that is deleted on exit. Unlike cached data, they survive
    executor loss and are safe for concurrent actions to read: AQE can misjudge a cache that another
    action is still populating and drop a required sort.
    """
    staging_dir = new_scratch_path(spark, "staged")
    try:
        yield lambda df: _write_and_reload(df, f"{staging_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = resolve(spark, staging_dir)
        fs.delete(hadoop_path, True)


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Stage a DataFrame without cleanup, so lazily evaluated results can still read it."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression=get_parquet_codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
