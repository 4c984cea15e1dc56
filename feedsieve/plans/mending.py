"""Recover files that were quarantined because of a case mismatch in a column name."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    INGEST_DATE_COL,
    EXTRAS_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import CUSTOMERS, FACT_FEEDS, Feed
from feedsieve.functions.csv_fields import distinct_names
from feedsieve.operators.days import collect_distinct_days, on_days
from feedsieve.operators.rules import filter_clean_rows, is_clean
from feedsieve.plans.ingest import Deliveries
from feedsieve.plans.screening import get_screened_tables
from feedsieve.plans.store import Store
from feedsieve.policy import Policy
from feedsieve.session import run_concurrently
from feedsieve.sources.file_checks import header_reject_reason
from feedsieve.sources.landing import get_header_mapping
from feedsieve.sources.staging import write_scratch_table, staging


def replay_rejected(
    store: Store, customers: DataFrame, policy: Policy | None = None
) -> DataFrame:
    """Repair the stored records quarantined for missing columns and re-ingest the affected days.

    Records that now have every required column are added to the passed records for their day and
    feed, which are then deduplicated and validated against the raw ``customers``. The remaining
    records stay in quarantine unchanged.

    Returns every previously quarantined record with its repaired ``cells``, its ``outcome``
    (rejected, duplicate, clean or quarantined) and any ``reject_reason``. The quarantine is updated
    last, so a failed replay is safe to retry and rerunning a completed one is a no-op.
    """
    replay_tasks = (
        partial(_replay_feed, store, feed, customers, policy) for feed in FACT_FEEDS
    )
    return reduce(DataFrame.union, run_concurrently(store.spark, *replay_tasks))


def _replay_feed(
    store: Store, feed: Feed, customers: DataFrame, policy: Policy | None
) -> DataFrame:
    passed_table, quarantine_table = get_screened_tables(store, feed)
    with staging(store.spark) as stage:
        repaired_df = stage(
            _repair_column_case(
                quarantine_table.read().withColumn("before", struct("*")), feed
            )
        )
        recovered_df = filter_clean_rows(repaired_df).drop("before")
        days = collect_distinct_days(recovered_df)
        if days:
            existing_df = passed_table.read(days).join(
                recovered_df, [INGEST_DATE_COL, ARRIVAL_NO_COL], "left_anti"
            )
            combined_df = stage(existing_df.unionByName(recovered_df))
            raw_df = combined_df.select(
                ARRIVAL_NO_COL, INGEST_DATE_COL, EXTRAS_COL, *get_header_mapping([feed])
            )
            raw_by_feed = {CUSTOMERS: customers.filter(on_days(days)), feed: raw_df}
            store.ingest(Deliveries(raw_by_feed, policy, days), feed)
            passed_table.replace(combined_df, days)
            quarantine_table.replace(
                repaired_df.filter(~is_clean() & on_days(days)).select("before.*"), days
            )
        return write_scratch_table(
            _build_replay_outcomes(
                repaired_df, store.judged(feed, days=days)[feed], feed
            )
        )


def _repair_column_case(df: DataFrame, feed: Feed) -> DataFrame:
    """Map each missing column to its first case-insensitive match and revalidate the header."""
    header_mapping = get_header_mapping([feed])
    expected_names = lit(list(header_mapping.values()))
    lowercase_header = transform("header", lambda name: lower(name))

    def normalize_name(name: Column, index: Column) -> Column:
        is_missing = array_contains(array_except(expected_names, "header"), lower(name))
        is_first_match = array_position(lowercase_header, lower(name)) == index + 1
        return when(is_missing & is_first_match, lower(name)).otherwise(name)

    def is_extra(name: Column, value: Column) -> Column:
        return value.isNotNull() & ~array_contains(expected_names, name)

    column_values = {
        column: try_element_at("named", lit(name))
        for column, name in header_mapping.items()
    }
    return (
        df.withColumns(
            {
                "fields": _fields_in_header_order(feed),
                "header": transform("header", normalize_name),
            }
        )
        .withColumn("named", map_from_arrays(distinct_names(col("header")), "fields"))
        .withColumns({**column_values, EXTRAS_COL: map_filter("named", is_extra)})
        .withColumn(REJECT_REASON_COL, header_reject_reason([feed]))
        .drop("fields", "named")
    )


def _fields_in_header_order(feed: Feed) -> Column:
    """Return an array of a stored record's field values in header order."""
    header_mapping = get_header_mapping([feed])
    expected_fields = map_from_arrays(
        lit(list(header_mapping.values())), array(*header_mapping)
    )
    return transform(
        distinct_names(col("header")),
        lambda name: coalesce(
            try_element_at(expected_fields, name), try_element_at(EXTRAS_COL, name)
        ),
    )


def _build_replay_outcomes(
    repaired_df: DataFrame, validated_df: DataFrame, feed: Feed
) -> DataFrame:
    def build_sortable_field(name: Column, index: Column) -> Column:
        text = concat(name, lit("="), get("fields", index))
        return struct(name.alias("name"), index.alias("at"), text.alias("text"))

    results_df = validated_df.select(
        INGEST_DATE_COL, ARRIVAL_NO_COL, struct(REJECT_REASON_COL).alias("verdict")
    )
    validation_reason = col(f"verdict.{REJECT_REASON_COL}")
    outcome = (
        when(~is_clean(), "rejected")
        .when(isnull("verdict"), "duplicate")
        .when(validation_reason.isNull(), "clean")
        .otherwise("quarantined")
    )
    return (
        repaired_df.withColumn("fields", _fields_in_header_order(feed))
        .join(results_df, [INGEST_DATE_COL, ARRIVAL_NO_COL], "left")
        .select(
            *(INGEST_DATE_COL, FEED_COL, "file_id", "record_no"),
            array_join(
                sort_array(transform("header", build_sortable_field))["text"], "|"
            ).alias("cells"),
            outcome.alias("outcome"),
            coalesce(REJECT_REASON_COL, validation_reason).alias(REJECT_REASON_COL),
        )
    )
