"""Exact percentiles of groups that are too large for one task, and trailing medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    floor,
    least,
    lit,
    log2,
    percentile,
    when,
)

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.operators.lookup import lookup_join, rows_per_task
from feedsieve.session import materialize

P50_P95 = {"p50": 0.5, "p95": 0.95}

# Buckets per power of two in successive passes. Each bucket splits into 4,096 in the next pass,
# and a bucket in the last pass holds a few thousand distinct doubles.
_RESOLUTIONS = (2**4, 2**16, 2**28, 2**40)

# Greater than abs(log2(abs(x))) for every finite, nonzero double x.
_LOG_OFFSET = 1_100


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = P50_P95,
) -> DataFrame:
    """Compute ``value_count`` and each named quantile per group, using linear interpolation.

    Spark's ``percentile`` holds a group's distinct values in one task. To bound memory, values are
    counted first, and while a group exceeds the per-task limit, values that cannot be at a target
    rank are collapsed into buckets. The result stays exact. Null values are skipped, and the keys
    must not be null.
    """
    counts_df = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).cast("double").alias("value"))
        .agg(count("*").alias("weight"))
    )
    for resolution in _RESOLUTIONS:
        max_group_size = (
            counts_df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        )
        if max_group_size <= rows_per_task(df):
            break
        counts_df = materialize(
            _collapse_non_target_buckets(
                counts_df, keys, list(quantiles.values()), resolution
            )
        )

    percentiles_df = counts_df.groupBy(*keys).agg(
        F.sum("weight").alias("value_count"),
        percentile("value", list(quantiles.values()), col("weight")).alias("found"),
    )
    percentile_cols = [
        col("found")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return percentiles_df.select(*keys, "value_count", *percentile_cols)


def with_trailing_median(
    series_df: DataFrame,
    value_col: str,
    lookback_rows: int,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``trailing_median`` and ``trailing_days_used`` over the preceding ``lookback_rows`` rows.

    Missing dates are skipped, not counted as zero. A series has one row per day, so the window
    size depends on the number of days rather than on feed volume.
    """
    trailing_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(INGEST_DATE_COL)
        .rowsBetween(-lookback_rows, -1)
    )
    return series_df.withColumns(
        {
            "trailing_days_used": count("*").over(trailing_window),
            "trailing_median": percentile(value_col, 0.5).over(trailing_window),
        }
    )


def _collapse_non_target_buckets(
    counts_df: DataFrame, keys: Sequence[str], quantiles: list[float], resolution: int
) -> DataFrame:
    """Collapse each bucket without a target rank into one value with the bucket's total weight."""
    bucketed_df = counts_df.withColumn("bucket", _log_bucket(col("value"), resolution))
    group_window = Window.partitionBy(*keys)
    cumulative_weight = F.sum("weight").over(group_window.orderBy("bucket"))
    histogram_df = (
        bucketed_df.groupBy(*keys, "bucket")
        .agg(F.min("value").alias("least"), F.sum("weight").alias("weight"))
        .withColumns(
            {
                "end": cumulative_weight,
                "last_rank": F.sum("weight").over(group_window) - 1,
            }
        )
    )

    def contains_target_rank(quantile: Column) -> Column:
        rank = quantile * col("last_rank")
        return (floor(rank) < col("end")) & (ceil(rank) >= col("end") - col("weight"))

    non_target_df = histogram_df.filter(
        ~exists(lit(quantiles), contains_target_rank)
    ).select(*keys, "bucket", "least")
    return (
        lookup_join(bucketed_df, non_target_df, [*keys, "bucket"], spread_by="value")
        .groupBy(*keys, coalesce("least", "value").alias("value"))
        .agg(F.sum("weight").alias("weight"))
    )


def _log_bucket(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    shifted_log = least(log2(F.abs(value)), lit(_LOG_OFFSET)) + _LOG_OFFSET
    magnitude = floor(shifted_log * resolution)
    return when(value < 0, -magnitude).when(value > 0, magnitude).otherwise(0)
