"""Release quarantined orphan facts whose customer has a clean record on another day."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CUSTOMER_ID_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import CUSTOMERS, FACT_FEEDS, ORPHAN_RULE, Feed, union_feed_columns
from feedsieve.operators.days import collect_distinct_days
from feedsieve.operators.lookup import fits_broadcast, lookup_join, estimate_size_bytes
from feedsieve.plans.store import Store
from feedsieve.session import materialize, run_concurrently


def release_orphans(store: Store) -> DataFrame:
    """Move facts that fail only the orphan rule to their clean partition if a customer matches.

    Returns every candidate fact with its ``matched_day``, that day's ``country`` and ``released``.
    Stored metrics are not updated; use ``plans.audit.refresh_stale_days`` to refresh them.
    """
    quarantine_by_feed = {feed: store.quarantine(feed).read() for feed in FACT_FEEDS}
    orphans_df = union_feed_columns(
        quarantine_by_feed,
        ARRIVAL_NO_COL,
        INGEST_DATE_COL,
        CUSTOMER_ID_COL,
        REJECT_REASON_COL,
    )
    orphans_df = orphans_df.filter(col(REJECT_REASON_COL) == ORPHAN_RULE)
    matches_df = find_nearest_clean_day(orphans_df, store.clean(CUSTOMERS).read())
    decisions_df = materialize(
        lookup_join(orphans_df, matches_df, [CUSTOMER_ID_COL, INGEST_DATE_COL])
        .select(
            FEED_COL,
            ARRIVAL_NO_COL,
            INGEST_DATE_COL,
            CUSTOMER_ID_COL,
            "matched_day",
            "country",
        )
        .withColumn("released", isnotnull("matched_day"))
    )
    released_df = decisions_df.filter("released")
    run_concurrently(
        store.spark,
        *(partial(_move_to_clean, store, feed, released_df) for feed in FACT_FEEDS)
    )
    return decisions_df


def find_nearest_clean_day(
    facts_df: DataFrame, clean_customers_df: DataFrame
) -> DataFrame:
    """Match each customer and day in ``facts_df`` to the latest clean day on or before it.

    Falls back to the customer's earliest clean day. This is an as-of join implemented with a union
    and a window, with at most two rows per customer and day.
    """
    snapshot = struct(col(INGEST_DATE_COL).alias("matched_day"), "country").alias(
        "listing"
    )
    keys_df = facts_df.select(CUSTOMER_ID_COL, INGEST_DATE_COL).distinct()
    timeline_df = clean_customers_df.select(
        CUSTOMER_ID_COL, INGEST_DATE_COL, snapshot
    ).unionByName(keys_df, True)
    customer_window = Window.partitionBy(CUSTOMER_ID_COL)
    nearest_snapshot = coalesce(
        F.max("listing").over(customer_window.orderBy(INGEST_DATE_COL)),
        F.min("listing").over(customer_window),
    )
    matched_df = timeline_df.withColumn("nearest", nearest_snapshot).filter(
        isnull("listing")
    )
    return matched_df.select(CUSTOMER_ID_COL, INGEST_DATE_COL, "nearest.*")


def _move_to_clean(store: Store, feed: Feed, released: DataFrame) -> None:
    """Move a feed's released orphans from the quarantine table to the clean table.

    Rows are appended before they are removed, and rows already in the clean table are skipped, so
    a replay that fails between the two writes is safe to retry.

    A customer's orphans are released all or none, so customer ids are enough to select them from
    the stored files. Full rows are not shuffled as long as the ids are small enough to broadcast.
    """
    released_keys_df = materialize(
        released.filter(col(FEED_COL) == feed.name)
        .select(CUSTOMER_ID_COL, INGEST_DATE_COL)
        .distinct()
    )
    days = collect_distinct_days(released_keys_df)
    if not days:
        return
    clean_table = store.clean(feed)
    quarantine_table = store.quarantine(feed)
    clean_table.compact(days)
    clean_keys_df = clean_table.read(days).select(
        CUSTOMER_ID_COL, INGEST_DATE_COL, ARRIVAL_NO_COL
    )
    key_bytes = estimate_size_bytes(released_keys_df)
    existing_df = lookup_join(
        clean_keys_df,
        released_keys_df,
        [CUSTOMER_ID_COL, INGEST_DATE_COL],
        how="semi",
        most_bytes=key_bytes,
    )
    already_moved_df = materialize(existing_df.select(INGEST_DATE_COL, ARRIVAL_NO_COL))
    customer_ids_df = materialize(
        released_keys_df.select(CUSTOMER_ID_COL, lit(True).alias("_matched")).distinct()
    )
    id_bytes = estimate_size_bytes(customer_ids_df)
    moved_bytes = estimate_size_bytes(already_moved_df)

    quarantined_df = quarantine_table.read(days, all_columns=True)
    flagged_df = lookup_join(
        quarantined_df, customer_ids_df, [CUSTOMER_ID_COL], most_bytes=id_bytes
    )
    is_released = isnotnull("_matched") & col(REJECT_REASON_COL).eqNullSafe(ORPHAN_RULE)
    to_release_df = flagged_df.filter(is_released).drop("_matched", REJECT_REASON_COL)
    to_append_df = lookup_join(
        to_release_df,
        already_moved_df,
        [INGEST_DATE_COL, ARRIVAL_NO_COL],
        how="anti",
        most_bytes=moved_bytes,
    )
    needs_clustering = not fits_broadcast(flagged_df, max(id_bytes, moved_bytes))
    clean_table.append(to_append_df, needs_clustering)
    quarantine_table.replace(
        flagged_df.filter(~is_released).drop("_matched"), days, needs_clustering
    )
