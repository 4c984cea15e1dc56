"""Loading and ingestion helpers shared by the queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedsieve.feeds import CUSTOMERS, EVENTS
from feedsieve.plans.ingest import Deliveries
from feedsieve.plans.store import Store


def load_clean_events_and_days(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequence[date]]:
    """Return the clean events and the dates spanned by the customer and event feeds."""
    deliveries = Deliveries.from_tables(spark, data_dir, CUSTOMERS, EVENTS)
    days = deliveries.days
    return deliveries.clean[EVENTS], days


def ingest_all_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Ingest all three feeds from ``data_dir`` into their clean and quarantine tables."""
    store = Store.at(spark, output_dir)
    store.ingest(Deliveries.from_tables(spark, data_dir))
    return store
