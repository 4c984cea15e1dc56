"""Helpers for comparing Spark results with DuckDB results."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from feedsieve.queries.definitions import prepend_ctes


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_sql(data_dir: str | Path, query: str, **results: DataFrame) -> list[tuple]:
    """Run a ``SELECT`` over the tables in ``data_dir``, the shared CTEs and named Spark results."""
    connection = connect(data_dir)
    for name, result_df in results.items():
        connection.register(name, result_df.toArrow())
    return connection.sql(prepend_ctes(query)).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles to nine digits."""
    assert_same_table(result_df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[..., None]
) -> Iterator[dict]:
    """Submit ``run_case`` for each selected test using the fixture, and yield futures by test.

    A small query uses at most one core, so running several concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {test: pool.submit(run_case, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(map(_to_naive_utc, column.to_pylist()) for column in table.columns))
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _to_naive_utc(value):
    return (
        value.replace(tzinfo=None) - value.utcoffset() if _is_tz_aware(value) else value
    )


def _is_tz_aware(value) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
