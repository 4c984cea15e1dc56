"""Imputation of missing event platforms from session and customer history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    isnotnull,
    isnull,
    lit,
    log,
    when,
)

from feedsieve.columns import ARRIVAL_NO_COL, CUSTOMER_ID_COL
from feedsieve.functions.identifiers import CUSTOMER_ID_COUNT
from feedsieve.functions.text import is_missing
from feedsieve.operators.lookup import lookup_join, estimate_size_bytes
from feedsieve.session import materialize
from feedsieve.sources.staging import write_scratch_table

# Candidate weights for the customer prior, as pseudo-counts of session events.
_CUSTOMER_PRIOR_WEIGHTS = (0.01, 0.1, 1.0, 10.0, 100.0, 10_000.0)


def predict_platforms(
    events_df: DataFrame, platforms: Sequence[str], is_holdout: Column
) -> DataFrame:
    """Return ``predicted`` and ``confidence`` for events that are held out or have no platform.

    Session platform counts are smoothed towards the customer's distribution, which is smoothed
    towards the global one. The customer prior's weight is selected by leave-one-out likelihood.
    """
    session = when(~is_missing(col("session_id")), col("session_id")).alias("session")
    label = when(~is_holdout, col("platform")).alias("known")
    staged_df = write_scratch_table(
        events_df.select(ARRIVAL_NO_COL, CUSTOMER_ID_COL, session, "platform", label)
    )
    train_df = staged_df.filter(isnotnull("known"))
    platform_counts = array(
        *(count_if(col("known") == platform) for platform in platforms)
    )

    global_counts = train_df.agg(platform_counts).first()[0]
    global_prior = [
        lit((count + 1) / (sum(global_counts) + len(platforms)))
        for count in global_counts
    ]
    customer_counts_df = materialize(
        train_df.groupBy(CUSTOMER_ID_COL).agg(platform_counts.alias("by_customer"))
    )
    customer_prior = _smooth_counts(col("by_customer"), global_prior, 1.0)

    def join_customer_counts(df: DataFrame, spread_by: str) -> DataFrame:
        max_bytes = (CUSTOMER_ID_COUNT + 1) * 8 * (len(platforms) + 6)
        return lookup_join(
            df,
            customer_counts_df,
            [CUSTOMER_ID_COL],
            spread_by=spread_by,
            most_bytes=max_bytes,
        )

    sessions_df = materialize(
        train_df.filter(isnotnull("session"))
        .groupBy("session")
        .agg(
            platform_counts.alias("by_session"),
            F.min(CUSTOMER_ID_COL).alias(CUSTOMER_ID_COL),
        )
    )
    weight = _select_prior_weight(
        join_customer_counts(sessions_df, "session"), customer_prior
    )
    probabilities = array(*_smooth_counts(col("by_session"), customer_prior, weight))
    argmax_position = array_position("chances", array_max("chances")).cast("int")
    unlabelled_df = join_customer_counts(
        staged_df.filter(isnull("known")), ARRIVAL_NO_COL
    )
    return (
        lookup_join(
            unlabelled_df,
            sessions_df.drop(CUSTOMER_ID_COL),
            ["session"],
            most_bytes=estimate_size_bytes(sessions_df),
        )
        .withColumn("chances", probabilities)
        .select(
            ARRIVAL_NO_COL,
            "platform",
            element_at(lit(list(platforms)), argmax_position).alias("predicted"),
            array_max("chances").alias("confidence"),
        )
    )


def _smooth_counts(
    counts: Column, prior: Sequence[Column], weight: float
) -> list[Column]:
    """Convert an array of counts to probabilities, adding ``weight`` pseudo-counts from ``prior``."""
    observed = [coalesce(counts[index], lit(0)) for index in range(len(prior))]
    return [
        (count + weight * prob) / (sum(observed) + weight)
        for count, prob in zip(observed, prior)
    ]


def _select_prior_weight(
    sessions_df: DataFrame, customer_prior: Sequence[Column]
) -> float:
    """Return the prior weight that maximises the within-session leave-one-out log-likelihood."""
    observed = [col("by_session")[index] for index in range(len(customer_prior))]

    def compute_log_likelihood(weight: float) -> Column:
        probabilities = (
            (count - 1 + weight * col("habit")[index]) / (sum(observed) - 1 + weight)
            for index, count in enumerate(observed)
        )
        terms = (
            when(n > 0, n * log(prob)).otherwise(0)
            for n, prob in zip(observed, probabilities)
        )
        # Sum as decimals so that the result does not depend on row order.
        return F.sum(sum(terms).cast("decimal(28, 6)"))

    scores_df = sessions_df.withColumn("habit", array(*customer_prior)).agg(
        *map(compute_log_likelihood, _CUSTOMER_PRIOR_WEIGHTS)
    )
    return max(
        zip((score or 0 for score in scores_df.first()), _CUSTOMER_PRIOR_WEIGHTS)
    )[1]
