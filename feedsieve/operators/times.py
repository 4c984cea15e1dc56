"""Add parsed UTC timestamp columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import TimestampType

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.functions.freeform_times import parse_freeform_timestamp
from feedsieve.functions.memo import memoize_per_context
from feedsieve.functions.text import strip
from feedsieve.functions.timestamps import parse_timestamp, within_years

PRECISION = "time_precision"


def with_utc_time(
    df: DataFrame, source_col: str, target_col: str, year_range: tuple[int, int]
) -> DataFrame:
    """Parse ``source_col`` into ``target_col`` using the declared formats, within ``year_range``.

    Whitespace is stripped in a separate projection so Spark does not repeat it for every format.
    """
    if isinstance(df.schema[source_col].dataType, TimestampType):
        return df.withColumn(
            target_col, _null_outside_years(col(source_col), year_range)
        )
    return df.withColumn(target_col, strip(col(source_col))).withColumn(
        target_col, _parse_timestamp(target_col, year_range)
    )


def recover_times(
    df: DataFrame, source_col: str, target_col: str, year_range: tuple[int, int]
) -> DataFrame:
    """Fill nulls in ``target_col`` by parsing free-form text in ``source_col``.

    Adds ``time_precision``, the finest time unit in the recovered text; null for other rows.
    """
    parsed_ts = col(target_col)
    freeform_result = col("_reading")
    recovered_ts = _null_outside_years(freeform_result["instant"], year_range)
    precision = when(recovered_ts.isNotNull(), freeform_result["precision"])
    return (
        df.withColumn("_reading", when(parsed_ts.isNull(), _parse_freeform(source_col)))
        .withColumns(
            {target_col: coalesce(parsed_ts, recovered_ts), PRECISION: precision}
        )
        .drop("_reading")
    )


@memoize_per_context
def _parse_freeform(source_col: str) -> Column:
    return parse_freeform_timestamp(col(source_col), col(INGEST_DATE_COL))


@memoize_per_context
def _parse_timestamp(stripped_col: str, year_range: tuple[int, int]) -> Column:
    """Parse a stripped string column, returning null for timestamps outside ``year_range``.

    The range check references the parsed value twice, so Spark compiles the parser as its own
    method. Inlined, it would push the scan's generated code over the JVM's JIT method size limit.
    """
    return _null_outside_years(parse_timestamp(col(stripped_col)), year_range)


def _null_outside_years(timestamp: Column, year_range: tuple[int, int]) -> Column:
    return when(within_years(timestamp, *year_range), timestamp)
