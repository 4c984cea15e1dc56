"""Date ranges, date filters and date spines for filling in missing days."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, explode, expr, lit, split

from feedsieve.columns import CLAIMED_DATE_COL, INGEST_DATE_COL


def day_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, or an empty list if ``start`` is later."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def select_days(
    day: date | str | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
) -> list[date]:
    """Resolve a single date or an inclusive range to a list of dates. ``day`` takes precedence."""
    if day is not None:
        start = end = day
    if start is None or end is None:
        raise ValueError("give a date, or both a start and an end")
    return day_range(date.fromisoformat(str(start)), date.fromisoformat(str(end)))


def get_spanning_days(*dfs: DataFrame) -> list[date]:
    """Return every date from the earliest to the latest ingest date in ``dfs``, including gaps."""
    dates_df = reduce(DataFrame.union, (df.select(INGEST_DATE_COL) for df in dfs))
    start, end = dates_df.agg(F.min(INGEST_DATE_COL), F.max(INGEST_DATE_COL)).first()
    return day_range(start, end) if start else []


def collect_distinct_days(rows: DataFrame, column: str = INGEST_DATE_COL) -> list[date]:
    """Collect the distinct non-null dates in ``column``, in ascending order."""
    return sorted(
        row[column] for row in rows.select(column).dropna().distinct().collect()
    )


def day_array(days: Iterable[date]) -> Column:
    """Build a date array from a single literal, regardless of the number of dates."""
    dates_csv = ",".join(day.isoformat() for day in days)
    return array_remove(split(lit(dates_csv), ","), "").cast("array<date>")


def on_days(days: Iterable[date]) -> Column:
    """Return a predicate matching the given ingest dates that can be pushed down to the scan."""
    date_literals = ", ".join(f"DATE'{day}'" for day in days)
    return (
        expr(f"{INGEST_DATE_COL} IN ({date_literals})") if date_literals else lit(False)
    )


def in_last_days(days: Sequence[date], num_days: int) -> Column:
    """Return a predicate matching rows ingested in the last ``num_days`` of ``days``."""
    return col(INGEST_DATE_COL) >= days[-num_days:][0] if days else lit(False)


def build_date_spine(
    spark: SparkSession, days: Iterable[date], **dimensions: Sequence
) -> DataFrame:
    """Build one row per day and combination of ``dimensions``, each given as ``column=values``."""
    dates_df = spark.range(1, numPartitions=1).select(
        explode(day_array(days)).alias(INGEST_DATE_COL)
    )
    return cross_join_labels(dates_df, **dimensions)


def cross_join_labels(rows: DataFrame, **dimensions: Sequence) -> DataFrame:
    """Cross join ``rows`` with a small, fixed set of values for each dimension."""
    for name, values in dimensions.items():
        rows = rows.withColumn(name, explode(lit(list(values))))
    return rows


def fill_missing_days(
    metrics_df: DataFrame, days: Iterable[date], **dimensions: Sequence
) -> DataFrame:
    """Return metrics for every day and combination of ``dimensions``, filling gaps with zeros.

    Aggregation produces no row for an empty day, and those are the most important days to report.
    """
    spine_df = build_date_spine(metrics_df.sparkSession, days, **dimensions)
    return spine_df.join(metrics_df, spine_df.columns, "left").fillna(0)


def stamp_ingest_date(rows: DataFrame, day: Column | date) -> DataFrame:
    """Set ``ingest_date`` to the delivery date, preserving the original value as ``claimed_date``."""
    claimed_date = (
        col(INGEST_DATE_COL) if INGEST_DATE_COL in rows.columns else lit(None)
    )
    return rows.withColumns(
        {CLAIMED_DATE_COL: claimed_date.cast("string"), INGEST_DATE_COL: lit(day)}
    )
