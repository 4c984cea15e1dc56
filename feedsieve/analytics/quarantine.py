"""Analyze quarantined rows by rule, customer and root cause, and sample them for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    explode_outer,
    isnotnull,
    lit,
    rank,
    struct,
    when,
    xxhash64,
)

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import (
    CUSTOMERS,
    ORPHAN_RULE,
    FeedTables,
    get_fact_tables,
    union_feed_columns,
)
from feedsieve.functions.numbers import safe_divide, sum_if
from feedsieve.metrics.volumes import count_rows_by_reason
from feedsieve.operators.dedupe import top_n_per_group
from feedsieve.operators.quantiles import with_trailing_median
from feedsieve.operators.rules import failed_rules, is_clean, filter_quarantined_rows
from feedsieve.session import materialize


def rank_rule_failures(validated: FeedTables) -> DataFrame:
    """Rank rules by failure count per day and feed, also counting rows that fail only that rule."""
    rank_window = Window.partitionBy(INGEST_DATE_COL, FEED_COL).orderBy(
        desc("failures")
    )
    return (
        _count_rows_by_rule(validated)
        .filter(isnotnull("rule"))
        .select(INGEST_DATE_COL, FEED_COL, "rule", "failures", "sole_failures", "total")
        .withColumn("failure_rate", safe_divide("failures", "total"))
        .withColumn("failure_rank", rank().over(rank_window))
        .drop("total")
    )


def detect_rate_spikes(
    validated: FeedTables, factor: float = 1.5, trailing_days: int = 7
) -> DataFrame:
    """Flag quarantine rates above ``factor`` times their trailing median, with the top failing rule."""
    rule_sort_key = when(
        isnotnull("rule"), struct((-col("failures")).alias("order"), "rule")
    )
    rates = (
        _count_rows_by_rule(validated)
        .groupBy(
            INGEST_DATE_COL,
            FEED_COL,
            safe_divide("quarantine", "total").alias("quarantine_rate"),
        )
        .agg(F.min(rule_sort_key)["rule"].alias("top_rule"))
    )
    is_spike = col("quarantine_rate") > factor * col("trailing_median")
    return with_trailing_median(
        rates, "quarantine_rate", trailing_days, [FEED_COL]
    ).select(
        INGEST_DATE_COL,
        FEED_COL,
        "quarantine_rate",
        "trailing_median",
        coalesce(is_spike, lit(False)).alias("spike"),
        "top_rule",
    )


def get_top_quarantined_customers(validated: FeedTables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by quarantined row count, per day and fact feed."""
    count = col("count")
    reason_sort_key = when(
        ~is_clean(), struct((-count).alias("order"), REJECT_REASON_COL)
    )
    customer_counts = (
        union_feed_columns(
            get_fact_tables(validated),
            INGEST_DATE_COL,
            CUSTOMER_ID_COL,
            REJECT_REASON_COL,
        )
        .filter(isnotnull(CUSTOMER_ID_COL))
        .groupBy(INGEST_DATE_COL, FEED_COL, CUSTOMER_ID_COL, REJECT_REASON_COL)
        .count()
        .groupBy(INGEST_DATE_COL, FEED_COL, CUSTOMER_ID_COL)
        .agg(
            F.sum(count).alias("total"),
            sum_if(~is_clean(), count).alias("quarantined"),
            F.min(reason_sort_key)[REJECT_REASON_COL].alias("top_reason"),
        )
        .filter("quarantined > 0")
    )
    top_customers = top_n_per_group(
        customer_counts,
        [INGEST_DATE_COL, FEED_COL],
        [desc("quarantined"), CUSTOMER_ID_COL],
        top_n,
    )
    return top_customers.select(
        INGEST_DATE_COL,
        FEED_COL,
        "place",
        CUSTOMER_ID_COL,
        "total",
        "quarantined",
        "top_reason",
    )


def classify_orphans(validated: FeedTables) -> DataFrame:
    """Count orphaned fact rows by root cause, based on the customer snapshots.

    Orphans are pre-aggregated per customer and day before the union with the snapshots, so even a
    high-volume customer contributes only a few rows per day to the window.
    """
    orphan_counts = (
        union_feed_columns(
            get_fact_tables(validated),
            INGEST_DATE_COL,
            CUSTOMER_ID_COL,
            REJECT_REASON_COL,
        )
        .filter(array_contains(failed_rules(), ORPHAN_RULE))
        .groupBy(CUSTOMER_ID_COL, INGEST_DATE_COL, FEED_COL)
        .agg(F.count("*").alias("orphans"))
    )
    snapshots = validated[CUSTOMERS].select(
        CUSTOMER_ID_COL,
        INGEST_DATE_COL,
        col(INGEST_DATE_COL).alias("listed_on"),
        REJECT_REASON_COL,
    )
    customer_window = Window.partitionBy(CUSTOMER_ID_COL)
    same_day_reason = F.max(REJECT_REASON_COL).over(
        customer_window.orderBy(INGEST_DATE_COL).rangeBetween(0, 0)
    )
    first_seen_date = F.min("listed_on").over(customer_window)
    cause = (
        when(same_day_reason.isNotNull(), "quarantined")
        .when(first_seen_date < col(INGEST_DATE_COL), "listed_earlier")
        .when(first_seen_date > col(INGEST_DATE_COL), "listed_later")
        .otherwise("never_listed")
    )
    return (
        orphan_counts.unionByName(snapshots, allowMissingColumns=True)
        .withColumns(
            {"cause": cause, "customer_reason": coalesce(same_day_reason, lit(""))}
        )
        .filter(isnotnull(FEED_COL))
        .groupBy(INGEST_DATE_COL, FEED_COL, "cause", "customer_reason")
        .agg(F.sum("orphans").alias("row_count"), F.count("*").alias("customers"))
    )


def sample_for_review(
    validated: FeedTables, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` quarantined rows per feed and reject reason.

    Rows are ordered by a seeded hash of their key, so the sample does not depend on partitioning.
    """
    quarantined = materialize(
        filter_quarantined_rows(
            union_feed_columns(
                validated, ARRIVAL_NO_COL, INGEST_DATE_COL, REJECT_REASON_COL
            )
        )
    )
    strata = quarantined.groupBy(FEED_COL, REJECT_REASON_COL).agg(
        F.count("*").alias("stratum_rows")
    )
    sample_hash = xxhash64(lit(seed), FEED_COL, INGEST_DATE_COL, ARRIVAL_NO_COL)
    sampled = top_n_per_group(
        quarantined,
        [FEED_COL, REJECT_REASON_COL],
        [sample_hash, INGEST_DATE_COL, ARRIVAL_NO_COL],
        sample_size,
    )
    return sampled.join(strata, [FEED_COL, REJECT_REASON_COL]).select(
        FEED_COL, ARRIVAL_NO_COL, INGEST_DATE_COL, REJECT_REASON_COL, "stratum_rows"
    )


def _count_rows_by_rule(validated: FeedTables) -> DataFrame:
    """Count rows per day, feed and rule, with daily totals. Clean rows count under a null rule."""
    count = col("row_count")
    day_window = Window.partitionBy(INGEST_DATE_COL, FEED_COL)
    return (
        count_rows_by_reason(validated)
        .withColumn("total", F.sum(count).over(day_window))
        .withColumn("quarantine", F.sum(when(~is_clean(), count)).over(day_window))
        .withColumn("rule", explode_outer(failed_rules()))
        .groupBy(INGEST_DATE_COL, FEED_COL, "total", "quarantine", "rule")
        .agg(
            F.sum(count).alias("failures"),
            sum_if(col(REJECT_REASON_COL) == col("rule"), count).alias("sole_failures"),
        )
    )
