"""Approximate aggregations on bounded-size sketches, for when exact results need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    when,
)

from feedsieve.analytics.trends import (
    ALL_TIME,
    explode_by_period,
    explode_finite_values_by_period,
    period_start,
)
from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL
from feedsieve.feeds import EVENTS, FeedTables
from feedsieve.functions.text import is_missing, strip
from feedsieve.metrics.volumes import stack_measures
from feedsieve.operators.bloom import probe_bloom_filter
from feedsieve.operators.quantiles import P50_P95

_SKETCH_COLUMNS = {
    "customers": CUSTOMER_ID_COL,
    "sessions": "session_id",
    "event_ids": EVENTS.key,
}

ACTIVITY_SCHEMA = f"{INGEST_DATE_COL} date, row_count bigint, " + ", ".join(
    f"{n} binary" for n in _SKETCH_COLUMNS
)

# 2^14 registers: 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch overestimates a count by at most this factor * rows / counters.
_FREQUENT_ITEMS_ERROR = 3.5

# Merge per-task sketches in this many groups first, to avoid merging them all in a single task.
_MERGE_GROUPS = 256


def build_activity_sketches(clean_events: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of customers, sessions and event ids."""
    sketches = [
        hll_sketch_agg(when(~is_missing(col(column)), col(column)), _HLL_LG_CONFIG_K)
        for column in _SKETCH_COLUMNS.values()
    ]
    aliased_sketches = (
        sketch.alias(name) for name, sketch in zip(_SKETCH_COLUMNS, sketches)
    )
    return clean_events.groupBy(INGEST_DATE_COL).agg(
        count("*").alias("row_count"), *aliased_sketches
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct counts from ``build_activity_sketches`` output."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    ]
    return (
        explode_by_period(sketches, ["day", "week", ALL_TIME])
        .groupBy("grain", "period")
        .agg(period_start(), F.sum("row_count").alias("row_count"), *estimates)
        .drop("period")
    )


def estimate_percentiles(clean: FeedTables, rank_error: float = 0.001) -> DataFrame:
    """Estimate daily and overall p50/p95 of durations and amounts, within ``rank_error`` in rank."""
    percentiles = percentile_approx(
        "value", list(P50_P95.values()), round(1 / rank_error)
    )
    estimates = [percentiles[index].alias(name) for index, name in enumerate(P50_P95)]
    values = explode_finite_values_by_period(stack_measures(clean))
    return values.groupBy("measure", "period").agg(
        count("*").alias("value_count"), *estimates
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Find the values in each column whose relative frequency exceeds ``min_support``.

    Runs in one pass with bounded memory. Counts are never underestimated, and are overestimated by
    at most ``min_support / 4`` of the row count. There are therefore no false negatives, and no
    value with a frequency below ``0.75 * min_support`` is reported.
    """
    num_counters = round(_FREQUENT_ITEMS_ERROR / (min_support / 4))
    unpivoted = df.select(spark_partition_id().alias("task"), *columns).unpivot(
        "task", list(columns), "column_name", "cell"
    )
    merged_sketches = (
        unpivoted.groupBy("column_name", col("task") % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(cell, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_values = inline(
        expr(f"approx_top_k_estimate(sketch, {round(2 / min_support)})")
    )
    return (
        merged_sketches.select(
            "column_name",
            top_values.alias("cell_value", "estimated_count"),
            "total_rows",
        )
        .filter(isnotnull("cell_value"))
        .filter(col("estimated_count") > min_support * col("total_rows"))
    )


def extract_event_ids(raw_events: DataFrame) -> DataFrame:
    """Return the ingest date and trimmed ``event_id`` of every raw event that has an id."""
    event_id = col(EVENTS.key)
    return raw_events.filter(~is_missing(event_id)).select(
        INGEST_DATE_COL, strip(event_id).alias(EVENTS.key)
    )


def flag_replayed_ids(event_ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count ``copies`` of each id from ``extract_event_ids`` and flag probable replays.

    ``seen_before`` is true if the id matches the Bloom filter of previously delivered ids.
    """
    id_counts = event_ids.groupBy(EVENTS.key).agg(count("*").alias("copies"))
    return probe_bloom_filter(id_counts, EVENTS.key, bloom_filter, "seen_before")
