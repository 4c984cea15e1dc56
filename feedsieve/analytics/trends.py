"""Trends in volume, arrival lag, active customers and category distribution."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    trunc,
    when,
)

from feedsieve.columns import (
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import (
    EVENTS,
    ORDERS,
    FeedTables,
    get_fact_tables,
    get_feed_names,
    union_feeds,
    union_feed_columns,
)
from feedsieve.functions.numbers import is_finite, safe_divide, sum_if
from feedsieve.functions.timestamps import utc_date
from feedsieve.metrics.volumes import stack_measures
from feedsieve.operators.days import fill_missing_days
from feedsieve.operators.lookup import lookup_join
from feedsieve.operators.quantiles import exact_percentiles
from feedsieve.operators.rules import is_clean
from feedsieve.session import materialize

ALL_TIME = "all"


def explode_by_period(df: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``grain`` (day, week, month, all) with its ``period``.

    ``period`` is the start date of the period, or null for the ``all`` grain.
    """

    def truncate_date(grain: str) -> Column:
        if grain == ALL_TIME:
            return lit(None).cast("date")
        return col(INGEST_DATE_COL) if grain == "day" else trunc(INGEST_DATE_COL, grain)

    periods = map_from_arrays(lit(list(grains)), array(*map(truncate_date, grains)))
    return df.select("*", explode(periods).alias("grain", "period"))


def period_start() -> Column:
    """Return an aggregate expression for the start date of an ``explode_by_period`` group.

    The ``all`` grain starts on the earliest ingest date in the group.
    """
    return coalesce("period", F.min(INGEST_DATE_COL)).alias("period_start")


def explode_finite_values_by_period(df: DataFrame) -> DataFrame:
    """Emit two rows per finite ``value``, with ``period`` set to its ingest date and to ``all``."""
    periods = array(col(INGEST_DATE_COL).cast("string"), lit(ALL_TIME))
    return df.filter(is_finite(col("value"))).withColumn("period", explode(periods))


def roll_up_quality(validated_tables: FeedTables) -> DataFrame:
    """Aggregate volume, quarantine rate and exact active customers per feed by week, month and overall."""
    customer_daily_df = (
        union_feed_columns(
            validated_tables, INGEST_DATE_COL, CUSTOMER_ID_COL, REJECT_REASON_COL
        )
        .groupBy(
            FEED_COL,
            INGEST_DATE_COL,
            when(is_clean(), col(CUSTOMER_ID_COL)).alias("active"),
        )
        .agg(F.count("*").alias("rows"), F.count(REJECT_REASON_COL).alias("rejected"))
    )
    return (
        explode_by_period(customer_daily_df, ["week", "month", ALL_TIME])
        .groupBy(FEED_COL, "grain", "period")
        .agg(
            period_start(),
            count_distinct(INGEST_DATE_COL).alias("days"),
            F.sum("rows").alias("total"),
            F.sum("rejected").alias("quarantine"),
            safe_divide(F.sum("rejected"), F.sum("rows")).alias("quarantine_rate"),
            count_distinct("active").alias("active_customers"),
        )
        .drop("period")
    )


def compute_percentiles_by_segment(clean_tables: FeedTables) -> DataFrame:
    """Compute exact p50 and p95 of duration by platform and amount by currency, daily and overall."""
    measures_df = stack_measures(clean_tables, {EVENTS: "platform", ORDERS: "currency"})
    group_keys = ["measure", "segment", "period"]
    return exact_percentiles(
        explode_finite_values_by_period(measures_df), group_keys, "value"
    )


def compute_arrival_lag(clean_tables: FeedTables) -> DataFrame:
    """Compute each fact feed's daily distribution of days between record date and ingest date."""
    lags_df = union_feeds(
        get_fact_tables(clean_tables),
        lambda feed, df: df.select(
            INGEST_DATE_COL,
            datediff(INGEST_DATE_COL, utc_date(col(feed.time_utc))).alias("lag_days"),
        ),
    )
    counts_df = lags_df.groupBy(INGEST_DATE_COL, FEED_COL, "lag_days").agg(
        F.count("*").alias("row_count")
    )
    daily_total = F.sum("row_count").over(Window.partitionBy(INGEST_DATE_COL, FEED_COL))
    return counts_df.withColumn("share", col("row_count") / daily_total)


def count_rolling_active_customers(
    clean_tables: FeedTables, days: Sequence[date], spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct customers over trailing windows of ``spans`` days, plus new customers.

    On any day, only a customer's most recent visit counts. Visits are therefore pre-aggregated by
    days until the next visit, and only those counts, not individual customers, are exploded by day.
    """
    fact_tables = get_fact_tables(clean_tables)
    max_span = max(spans)
    visits_df = union_feed_columns(
        fact_tables, INGEST_DATE_COL, CUSTOMER_ID_COL
    ).distinct()
    window = Window.partitionBy(FEED_COL, CUSTOMER_ID_COL).orderBy(INGEST_DATE_COL)
    gap_days = least(
        datediff(lead(INGEST_DATE_COL).over(window), INGEST_DATE_COL), lit(max_span)
    )
    visit_counts_df = (
        visits_df.withColumns(
            {
                "latest_for": gap_days,
                "first": lag(INGEST_DATE_COL).over(window).isNull(),
            }
        )
        .groupBy(FEED_COL, INGEST_DATE_COL, "latest_for", "first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
    )
    age, count = col("age"), col("count")
    active_df = visit_counts_df.groupBy(
        date_add(INGEST_DATE_COL, age).alias(INGEST_DATE_COL), FEED_COL
    ).agg(
        *(sum_if(age < span, count).alias(f"active_{span}d") for span in spans),
        sum_if(col("first") & (age == 0), count).alias("new_customers"),
    )
    return fill_missing_days(active_df, days, feed=get_feed_names(fact_tables))


def compute_category_drift(
    category_counts_df: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Compute the total variation distance of each day's categories from a trailing baseline.

    ``category_counts_df`` is the output of ``count_rows_by_category``. Category cardinality is
    unbounded, so totals are joined in; a window would put all of a day's categories into one task.
    """
    age, count = col("age"), col("row_count")
    comparison_df = materialize(
        category_counts_df.withColumn(
            "age", explode(sequence(lit(0), lit(baseline_days)))
        )
        .groupBy(
            date_add(INGEST_DATE_COL, age).alias(INGEST_DATE_COL),
            "breakdown",
            "category",
        )
        .agg(
            sum_if(age == 0, count).alias("now"), sum_if(age > 0, count).alias("before")
        )
    )
    totals_df = (
        comparison_df.groupBy(INGEST_DATE_COL, "breakdown")
        .agg(F.sum("now").alias("day_rows"), F.sum("before").alias("baseline_rows"))
        .filter("day_rows > 0 AND baseline_rows > 0")
    )
    share_diff = F.abs(
        safe_divide("now", "day_rows") - safe_divide("before", "baseline_rows")
    )
    return (
        lookup_join(
            comparison_df,
            totals_df,
            [INGEST_DATE_COL, "breakdown"],
            how="inner",
            spread_by="category",
        )
        .groupBy(INGEST_DATE_COL, "breakdown", "day_rows", "baseline_rows")
        .agg(
            least(F.sum(share_diff) / 2, lit(1.0)).alias("distance"),
            count_if(col("before") == 0).alias("new_categories"),
        )
    )
