"""Builders for small test inputs. All customers, addresses and orders are synthetic."""

import csv
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from feedsieve import CUSTOMERS, EVENTS, FEEDS, ORDERS, Feed

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2025, 3, 3) + timedelta(days=n) for n in range(4))

_VALID_VALUES = {
    CUSTOMERS: ("c00001", "ada@mail.example", "2024-01-01", "US", "active"),
    EVENTS: ("e1", "c00001", "2025-03-03 10:00:00", "login", "web", "s1", "100"),
    ORDERS: ("o1", "c00001", "2025-03-03 10:00:00", "10", "USD", "paid"),
}


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def make_row(feed: Feed, overrides: Mapping[str, object]) -> dict[str, object]:
    """Build a row from valid defaults, with ``overrides`` replacing or adding fields."""
    return dict(zip(feed.columns, _VALID_VALUES[feed])) | dict(overrides)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it needs no Python worker."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = to_arrow_schema(empty_df.schema)
    records = [dict(zip(empty_df.columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), empty_df.schema
    )


def make_raw_df(
    spark: SparkSession, feed: Feed, *overrides: Mapping[str, object]
) -> DataFrame:
    """Build raw rows in arrival order, applying each override to a valid ``DAY_1`` row."""
    names = ("arrival_no", "ingest_date", *feed.columns, "claimed_date")
    types = ("bigint", "date", *["string"] * (len(feed.columns) + 1))
    defaults = {"ingest_date": DAY_1, "claimed_date": str(DAY_1)}
    rows = (
        make_row(feed, {"arrival_no": n, **defaults, **row})
        for n, row in enumerate(overrides)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in zip(names, types))
    return table(spark, schema, (tuple(row[name] for name in names) for row in rows))


def write_feed(
    data_dir: Path, feed: Feed, rows: Iterable[Mapping], delivery: str = "raw"
) -> None:
    """Write a feed to Parquet. Each row overrides valid defaults; ``day`` sets its partition."""
    string_fields = [(name, pa.string()) for name in (*feed.columns, "ingest_date")]
    schema = pa.schema(
        [("arrival_no", pa.int64()), ("partition_date", pa.date32()), *string_fields]
    )
    records = [
        make_row(
            feed,
            {"arrival_no": arrival_no, "partition_date": row.get("day", DAY_1), **row},
        )
        for arrival_no, row in enumerate(rows)
    ]
    path = data_dir / f"{feed.name}_{delivery}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_lines(
    data_dir: Path, files: Mapping[tuple[date, str, int], list[str]]
) -> None:
    """Write ``feed_lines`` from files keyed by day, feed and file ID.

    Line IDs are interleaved across files and are not contiguous.
    """
    names = ("line_id", "partition_date", "feed", "file_id", "line_text")
    records = [
        dict(zip(names, (100 * line_index + file_index, *key, line)))
        for file_index, (key, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ]
    pq.write_table(pa.Table.from_pylist(records), data_dir / "feed_lines.parquet")


def write_landing_file(root: Path, day: date, name: str, text: str) -> Path:
    path = root / f"ingest_date={day}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def write_landing_day(
    root: Path, day: date, **overrides: list[Mapping[str, object]] | None
) -> None:
    """Write a day's landing files with one valid row per feed by default. Skip feeds set to None."""
    for feed in FEEDS:
        rows = overrides.get(feed.name, [{}])
        if rows is None:
            continue
        with write_landing_file(root, day, f"{feed.name}_raw.csv", "").open(
            "w", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, list(make_row(feed, rows[0] if rows else {})))
            writer.writeheader()
            writer.writerows(make_row(feed, row) for row in rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as timezone-aware datetimes."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, order_by: str = "arrival_no") -> list:
    return [
        value
        for _, value in collect_rows(df.select(col(order_by).alias("_order"), column))
    ]


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each input string."""
    df = table(spark, "arrival_no int, text string", enumerate(texts)).repartition(1)
    return collect_column(df.withColumn("result", column_fn(col("text"))), "result")
