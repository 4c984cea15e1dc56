"""Queries that track customers, events, sessions and orders across days."""

from pyspark.sql import DataFrame, SparkSession

from feedsieve.analytics import customers, events, orders
from feedsieve.columns import ARRIVAL_NO_COL, CUSTOMER_ID_COL, INGEST_DATE_COL
from feedsieve.feeds import CUSTOMERS, EVENTS, ORDERS
from feedsieve.operators.days import on_days
from feedsieve.plans.ingest import Deliveries
from feedsieve.plans.merge import CurrentCustomers, OrderState
from feedsieve.plans.replay import release_orphans
from feedsieve.plans.store import Store
from feedsieve.queries.inputs import ingest_all_feeds
from feedsieve.session import materialize
from feedsieve.sources.day_table import DayTable
from feedsieve.sources.tables import read_feed


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated version history for each customer from the daily snapshots."""
    return customers.build_customer_history(
        Deliveries.from_tables(spark, data_dir, CUSTOMERS).clean[CUSTOMERS]
    )


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers added, removed, quarantined, recovered or changed between snapshots."""
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS)
    return customers.diff_snapshots(deliveries.judged[CUSTOMERS])


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked by shared email addresses."""
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS)
    return customers.cluster_customers_by_email(deliveries.clean[CUSTOMERS])


def merge_current_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the last-known-good customer table and merge the latest snapshot into it.

    The final merge is idempotent and runs twice to simulate a retry.
    """
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS)
    days = deliveries.days
    current_customers = CurrentCustomers(Store.at(spark, output_dir))
    snapshots_df = materialize(deliveries.judged[CUSTOMERS])
    for batch_days in (days[:-1], days[-1:], days[-1:]):
        current_customers.merge(snapshots_df.filter(on_days(batch_days)))
    return current_customers.read()


def merge_order_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the current order state table and merge the latest two days in reverse order.

    The final merge runs twice to simulate a retry. Merges are idempotent and order-independent.
    """
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS, ORDERS)
    days = deliveries.days
    order_state = OrderState(Store.at(spark, output_dir))
    clean_orders_df = materialize(deliveries.clean[ORDERS])
    for batch_days in (days[:-2], days[-1:], days[-2:-1], days[-2:-1]):
        order_state.merge(clean_orders_df.filter(on_days(batch_days)))
    return order_state.read()


def near_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges: paid orders with the same customer and amount within a minute."""
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS, ORDERS)
    return orders.find_double_charges(deliveries.clean[ORDERS])


def daily_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean and quarantined order amounts by day, country, currency and status."""
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS, ORDERS)
    return orders.aggregate_daily_amounts(
        deliveries.judged[ORDERS], deliveries.clean[CUSTOMERS]
    )


def dedupe_events_across_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``events_by_date`` from deduplicated clean events, partitioned by event date."""
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS, EVENTS)
    deduped_df = events.deduplicate_events(deliveries.clean[EVENTS])
    path = f"{Store.at(spark, output_dir).root}/events_by_date"
    table = DayTable(spark, path, deduped_df.schema, day="event_date")
    table.rebuild(deduped_df)
    return table.read().select(
        EVENTS.key,
        ARRIVAL_NO_COL,
        INGEST_DATE_COL,
        CUSTOMER_ID_COL,
        EVENTS.time_utc,
        "event_date",
        "deliveries",
        "first_day",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions across deliveries, including their quarantined event counts."""
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS, EVENTS)
    return events.aggregate_sessions(deliveries.judged[EVENTS])


def resent_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that reprocessing the resent days would add, remove or change."""
    original_df, resent_df = (
        read_feed(spark, data_dir, EVENTS, delivery) for delivery in ("raw", "resent")
    )
    return events.compare_deliveries(original_df, resent_df)


def replay_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all feeds, then release orphans whose customer has a clean record on another day."""
    return release_orphans(ingest_all_feeds(spark, data_dir, output_dir))
