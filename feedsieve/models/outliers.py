"""Outlier bounds for positive values, using sigma clipping in log space."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, sqrt, when

from feedsieve.functions.numbers import is_finite
from feedsieve.operators.lookup import lookup_join, estimate_size_bytes
from feedsieve.session import materialize

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_TOLERANCE = 1e-9


def compute_sigma_clip_bounds(
    df: DataFrame, keys: Sequence[str], num_sigmas: float = 3.0
) -> DataFrame:
    """Sigma-clip the log of ``value`` per segment until convergence and return the bounds.

    Inliers always form an interval, so each iteration only carries forward two bounds per segment.
    Values are counted once and never rewritten, and converged segments skip later iterations.
    """
    value = col("value")
    log_value = col("x")
    weight = col("weight")
    log_counts_df = materialize(
        df.filter(is_finite(value) & (value > 0))
        .groupBy(*keys, log(value).alias("x"))
        .agg(F.count("*").alias("weight"))
    )
    unconverged_df = materialize(
        log_counts_df.groupBy(*keys).agg(
            F.sum(weight).alias("value_count"),
            (F.sum(weight * log_value) / F.sum(weight)).alias("centre"),
            lit(-math.inf).alias("low"),
            lit(math.inf).alias("high"),
        )
    )
    mean = col("mean")
    margin = num_sigmas * col("deviation")
    lower_bound = mean - margin - _TOLERANCE
    upper_bound = mean + margin + _TOLERANCE
    has_converged = (col("least") >= lower_bound) & (col("greatest") <= upper_bound)

    bounds_dfs = []
    size_bytes = estimate_size_bytes(unconverged_df)
    for iteration in count():
        joined_df = lookup_join(
            log_counts_df,
            unconverged_df,
            keys,
            how="inner",
            spread_by="x",
            most_bytes=size_bytes,
        )
        moments_df = materialize(
            _compute_moments(
                joined_df.filter(log_value.between(col("low"), col("high"))), keys
            )
        )
        bounds_dfs.append(
            moments_df.filter(has_converged).select(
                *keys,
                "value_count",
                (col("value_count") - col("kept")).alias("outliers"),
                lit(iteration).alias("rounds"),
                exp(mean - margin).alias("lower_limit"),
                exp(mean + margin).alias("upper_limit"),
            )
        )
        unconverged_df = moments_df.filter(~has_converged).select(
            *keys,
            "value_count",
            mean.alias("centre"),
            greatest("least", lower_bound).alias("low"),
            least("greatest", upper_bound).alias("high"),
        )
        size_bytes = estimate_size_bytes(unconverged_df)
        if not size_bytes:
            return reduce(DataFrame.union, bounds_dfs)


def _compute_moments(inliers_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation per segment.

    Values are centred on the previous mean for numerical stability.
    """
    weight = col("weight")
    offset = col("x") - col("centre")
    shift = F.sum(weight * offset) / F.sum(weight)
    variance = F.sum(weight * offset * offset) / F.sum(weight) - shift * shift
    all_equal = F.min("x") == F.max("x")
    return inliers_df.groupBy(*keys, "value_count", "centre").agg(
        F.sum(weight).alias("kept"),
        F.min("x").alias("least"),
        F.max("x").alias("greatest"),
        when(all_equal, F.min("x")).otherwise(col("centre") + shift).alias("mean"),
        when(~all_equal & (variance > 0), sqrt(variance))
        .otherwise(0.0)
        .alias("deviation"),
    )
