"""Event duration prediction from event type and platform."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
)

from feedsieve.columns import ARRIVAL_NO_COL, INGEST_DATE_COL
from feedsieve.operators.lookup import lookup_join
from feedsieve.session import materialize
from feedsieve.sources.staging import write_scratch_table

# Pseudo-count that shrinks each effect towards 0 to avoid overfitting rare event types.
_SHRINKAGE = 1.0
_BACKFIT_ITERATIONS = 2


def predict_durations(clean_events_df: DataFrame, is_holdout: Column) -> DataFrame:
    """Return actual and predicted log durations for holdout events, training on the rest.

    The model is a global mean plus event type and platform effects, fitted by backfitting on sums
    per type and platform. Event types have unbounded cardinality, so their effects stay in a
    DataFrame; only the few platform effects are collected to the driver.
    """
    with_duration_df = clean_events_df.filter(isnotnull("duration_ms"))
    actual = log(col("duration_ms") + 1).alias("actual_log")
    staged_df = write_scratch_table(
        with_duration_df.select(
            ARRIVAL_NO_COL, INGEST_DATE_COL, "event_type", "platform", actual
        )
    )
    group_stats_df = materialize(
        staged_df.filter(~is_holdout)
        .groupBy("event_type", "platform")
        .agg(
            count("*").alias("events"),
            _deterministic_sum(col("actual_log")).alias("log_sum"),
        )
    )
    event_count = col("events")
    log_sum = col("log_sum")
    mean = (
        group_stats_df.agg(
            try_divide(_deterministic_sum(log_sum), F.sum(event_count))
        ).first()[0]
        or 0.0
    )

    def estimate_effect(
        other_effect: Column, window: WindowSpec | None = None
    ) -> Column:
        residual_sum = _deterministic_sum(
            log_sum - event_count * (mean + other_effect), window
        )
        return residual_sum / (_deterministic_sum(event_count, window) + _SHRINKAGE)

    platform_effect = lit(0.0)
    for _ in range(_BACKFIT_ITERATIONS):
        type_effect = estimate_effect(platform_effect, Window.partitionBy("event_type"))
        by_platform = group_stats_df.withColumn("type_effect", type_effect).groupBy(
            "platform"
        )
        fitted_effects = by_platform.agg(estimate_effect(col("type_effect"))).collect()
        platform_effect = _platform_effect(dict(fitted_effects))

    type_effects_df = group_stats_df.groupBy("event_type").agg(
        estimate_effect(platform_effect).alias("type_effect")
    )
    predicted = mean + coalesce("type_effect", lit(0.0)) + platform_effect
    return (
        lookup_join(staged_df.filter(is_holdout), type_effects_df, ["event_type"])
        .select(
            ARRIVAL_NO_COL,
            INGEST_DATE_COL,
            "actual_log",
            predicted.alias("predicted_log"),
        )
        .withColumn("residual", col("actual_log") - col("predicted_log"))
    )


def _deterministic_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    total = F.sum(value.cast("decimal(28, 9)"))
    return (total.over(window) if window else total).cast("double")


def _platform_effect(effects: Mapping[str, float]) -> Column:
    cases = (
        when(col("platform") == platform, effect)
        for platform, effect in effects.items()
    )
    return coalesce(*cases, lit(0.0))
