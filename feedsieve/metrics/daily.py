"""The daily metrics table: one row of 34 columns per day."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when

from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL
from feedsieve.feeds import (
    CUSTOMERS,
    EVENTS,
    FACT_FEEDS,
    FEEDS,
    ORDERS,
    FeedTables,
    Feed,
    get_fact_tables,
)
from feedsieve.functions.numbers import safe_divide, sum_if
from feedsieve.functions.text import strip
from feedsieve.metrics import volumes
from feedsieve.metrics.quality import (
    DuplicateKeyIndex,
    compute_duplicate_rate_by_columns,
)
from feedsieve.operators.days import build_date_spine
from feedsieve.operators.quantiles import P50_P95, exact_percentiles
from feedsieve.operators.rules import filter_clean_rows, is_clean
from feedsieve.session import materialize, run_concurrently

_INVALID_TIMESTAMP_RATES = {
    EVENTS: "invalid_event_timestamp_rate",
    ORDERS: "invalid_order_timestamp_rate",
}
_NULL_RATE_COLUMNS = {
    CUSTOMERS: ("email", "country"),
    EVENTS: (),
    ORDERS: ("amount", "currency"),
}

ROW_COUNTS = tuple(
    f"{feed.name}_{count}"
    for feed in FEEDS
    for count in ("total", "clean", "quarantine")
)
_COUNTS = (*ROW_COUNTS, *(f"active_customers_{feed.name}" for feed in FACT_FEEDS))
_RATES = (
    *(f"quarantine_rate_{feed.name}" for feed in FEEDS),
    *_INVALID_TIMESTAMP_RATES.values(),
    *(
        f"{kind}_rate_{feed.name}"
        for kind in ("orphan_customer", "duplicate_id", "duplicate_fullrow")
        for feed in FACT_FEEDS
    ),
    *(
        f"null_rate_{feed.name}_{column}"
        for feed in FEEDS
        for column in _NULL_RATE_COLUMNS[feed]
    ),
)
_PERCENTILES = tuple(
    f"{measure}_{name}" for measure in volumes.MEASURES.values() for name in P50_P95
)
_METRIC_TYPES = {
    **dict.fromkeys(_COUNTS, "bigint"),
    **dict.fromkeys(_RATES + _PERCENTILES, "double"),
    **dict.fromkeys(volumes.BREAKDOWN_NAMES, "map<string, bigint>"),
}

DAILY_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in {INGEST_DATE_COL: "date", **_METRIC_TYPES}.items()
)


def get_feed_metric_names(feed: Feed) -> list[str]:
    """Return a feed's metric names, excluding the rates that are always 0 after ingestion."""
    names = [
        name
        for name in ROW_COUNTS + volumes.BREAKDOWN_NAMES
        if name.startswith(feed.name)
    ]
    names.append(f"quarantine_rate_{feed.name}")
    if feed.is_fact:
        names += [f"active_customers_{feed.name}", _INVALID_TIMESTAMP_RATES[feed]]
        names += [f"{volumes.MEASURES[feed]}_{name}" for name in P50_P95]
    return names


def build_daily_metrics(
    validated: FeedTables,
    days: Sequence[date],
    *,
    before_dedupe: FeedTables | None = None,
    census: DuplicateKeyIndex | None = None,
) -> DataFrame:
    """Build the metrics for each of ``days``. Metrics with no data default to 0 or an empty map.

    ``before_dedupe`` supplies standardized fact tables to use instead of ``validated`` for the
    duplicate and invalid timestamp rates. ``census`` is a duplicate key index of the validated
    rows, shared with other outputs.

    Several concurrent actions read the inputs, so they should be staged or stored first.
    """
    before_dedupe, census = before_dedupe or {}, census or DuplicateKeyIndex(
        get_fact_tables(validated)
    )
    clean = {feed: filter_clean_rows(df) for feed, df in validated.items()}
    metric_dfs = [_compute_breakdowns(clean)] + [
        _compute_feed_metrics(
            feed, validated[feed], clean[CUSTOMERS], feed not in before_dedupe
        )
        for feed in FEEDS
    ]
    for feed, df in get_fact_tables(before_dedupe).items():
        invalid_timestamp_rate = safe_divide(
            count_if(_is_null(df, feed.time_utc)), F.count("*")
        )
        metric_dfs.append(
            df.groupBy(INGEST_DATE_COL).agg(
                invalid_timestamp_rate.alias(_INVALID_TIMESTAMP_RATES[feed])
            )
        )
        metric_dfs += _compute_duplicate_metrics(feed, df, df)

    spark = validated[CUSTOMERS].sparkSession
    computations = [
        partial(_compute_percentiles, clean),
        *(partial(materialize, metric_df) for metric_df in metric_dfs),
    ]
    duplicates, *metric_dfs = run_concurrently(
        spark, census.repeated_rows, *computations
    )
    for feed in get_fact_tables(duplicates).keys() - before_dedupe.keys():
        metric_dfs += _compute_duplicate_metrics(
            feed, duplicates[feed], validated[feed]
        )
    return _combine_metrics(build_date_spine(spark, days), metric_dfs)


def _combine_metrics(
    date_spine: DataFrame, metric_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Merge metrics by day. Each has at most one value per day, so one aggregation replaces joins."""
    combined_df = date_spine.withColumn("wanted", lit(True))
    for metric_df in metric_dfs:
        combined_df = combined_df.unionByName(metric_df, allowMissingColumns=True)
    metrics = [
        _first_or_default(combined_df, name, dtype)
        for name, dtype in _METRIC_TYPES.items()
    ]
    is_requested = F.max("wanted").alias("wanted")
    return (
        combined_df.groupBy(INGEST_DATE_COL)
        .agg(is_requested, *metrics)
        .filter("wanted")
        .drop("wanted")
    )


def _compute_feed_metrics(
    feed: Feed,
    validated_df: DataFrame,
    customers_df: DataFrame,
    include_timestamp_rate: bool,
) -> DataFrame:
    """Compute a feed's counts and rates from one aggregation by day, validity and clean customer."""
    has_customer_id = feed.is_fact and CUSTOMER_ID_COL in validated_df.columns
    customer_id = (
        when(is_clean(), col(CUSTOMER_ID_COL))
        if has_customer_id
        else lit(None).cast("string")
    )
    null_check_cols = (*_NULL_RATE_COLUMNS[feed], feed.time_utc)
    counts_df = validated_df.groupBy(
        INGEST_DATE_COL, is_clean().alias("clean"), customer_id.alias(CUSTOMER_ID_COL)
    ).agg(
        F.count("*").alias("rows"),
        *(
            count_if(_is_null(validated_df, column)).alias(column)
            for column in null_check_cols
        ),
    )

    row_count = col("rows")
    is_valid = col("clean")
    total = F.sum(row_count)
    clean_count = sum_if(is_valid, row_count)
    metrics = {
        f"{feed.name}_total": total,
        f"{feed.name}_clean": clean_count,
        f"{feed.name}_quarantine": total - clean_count,
        f"quarantine_rate_{feed.name}": safe_divide(total - clean_count, total),
    }
    for column in _NULL_RATE_COLUMNS[feed]:
        metrics[f"null_rate_{feed.name}_{column}"] = safe_divide(
            sum_if(is_valid, col(column)), clean_count
        )
    if feed.is_fact and include_timestamp_rate:
        metrics[_INVALID_TIMESTAMP_RATES[feed]] = safe_divide(
            F.sum(feed.time_utc), total
        )
    if has_customer_id:
        # Counts are already aggregated per customer, so only a day's quarantined rows share a key.
        join_key = strip(col(CUSTOMER_ID_COL)).alias("key")
        known_customers = customers_df.select(
            INGEST_DATE_COL, join_key, lit(True).alias("listed")
        ).distinct()
        counts_df = counts_df.select("*", join_key).join(
            known_customers, [INGEST_DATE_COL, "key"], "left"
        )
        orphan_count = sum_if(is_valid & isnull("listed"), row_count)
        metrics[f"orphan_customer_rate_{feed.name}"] = safe_divide(
            orphan_count, clean_count
        )
        metrics[f"active_customers_{feed.name}"] = F.count(CUSTOMER_ID_COL)
    return counts_df.groupBy(INGEST_DATE_COL).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def _compute_duplicate_metrics(
    feed: Feed, candidates_df: DataFrame, df: DataFrame
) -> list[DataFrame]:
    """Compute the duplicate rates of ``df``. ``candidates_df`` must contain all its duplicates."""
    totals_df = df.groupBy(INGEST_DATE_COL).agg(F.count("*").alias("all_rows"))
    return [
        compute_duplicate_rate_by_columns(candidates_df, columns)
        .join(totals_df, INGEST_DATE_COL)
        .select(
            INGEST_DATE_COL,
            safe_divide("duplicates", "all_rows").alias(
                f"duplicate_{kind}_rate_{feed.name}"
            ),
        )
        for kind, columns in (("id", [feed.key]), ("fullrow", None))
    ]


def _compute_percentiles(clean: FeedTables) -> DataFrame:
    percentiles_df = exact_percentiles(
        volumes.stack_measures(clean), [INGEST_DATE_COL, "measure"], "value"
    )
    columns = [
        when(col("measure") == measure, col(name)).alias(f"{measure}_{name}")
        for measure in volumes.MEASURES.values()
        for name in P50_P95
    ]
    return percentiles_df.select(INGEST_DATE_COL, *columns)


def _compute_breakdowns(clean: FeedTables) -> DataFrame:
    breakdowns_df = (
        volumes.count_rows_by_category(clean)
        .groupBy(INGEST_DATE_COL, "breakdown")
        .agg(volumes.counts_as_map("category", "row_count").alias("counts"))
    )
    columns = [
        when(col("breakdown") == name, col("counts")).alias(name)
        for name in volumes.BREAKDOWN_NAMES
    ]
    return breakdowns_df.select(INGEST_DATE_COL, *columns)


def _is_null(df: DataFrame, column: str) -> Column:
    """Return whether ``column`` is null, or false if ``df`` has no such column."""
    return isnull(column) if column in df.columns else lit(False)


def _first_or_default(df: DataFrame, name: str, dtype: str) -> Column:
    first_value = f"first({name}, true)" if name in df.columns else "null"
    default = "map()" if name in volumes.BREAKDOWN_NAMES else "0"
    return expr(f"cast(coalesce({first_value}, {default}) AS {dtype}) AS {name}")
