"""Current-state tables maintained by idempotent upserts of daily rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL
from feedsieve.feeds import CUSTOMERS, ORDERS, Feed
from feedsieve.operators.days import collect_distinct_days
from feedsieve.operators.rules import is_clean
from feedsieve.plans.store import Store
from feedsieve.session import materialize
from feedsieve.sources.day_table import DayTable
from feedsieve.sources.staging import staging


class OrderState:
    """One row per order, with its latest clean values and its first day and status.

    The table is partitioned by each order's first day. Refunds follow soon after payment, so a
    daily merge rewrites a few recent partitions and reads only the order ids from the rest.
    """

    _VALUES = (CUSTOMER_ID_COL, ORDERS.time_utc, "amount", "currency", "status")

    def __init__(self, store: Store):
        tracking_schema = "first_status string, first_day date, last_day date"
        schema = f"{_build_schema(ORDERS, self._VALUES)}, {tracking_schema}"
        self._table = DayTable(
            store.spark, f"{store.root}/current/orders", schema, day="first_day"
        )

    def read(self) -> DataFrame:
        """Read the current state, which is empty before the first merge."""
        return self._table.read()

    def merge(self, clean_orders_df: DataFrame) -> None:
        """Upsert orders by order id. Days may arrive out of order."""
        incoming_df = clean_orders_df.select(
            ORDERS.key,
            *self._VALUES,
            col("status").alias("first_status"),
            col(INGEST_DATE_COL).alias("first_day"),
            col(INGEST_DATE_COL).alias("last_day"),
        )
        with staging(clean_orders_df.sparkSession) as stage:
            merged_df, affected_days = self._merged_with(stage(incoming_df))
            self._table.replace(stage(merged_df), affected_days)

    def _merged_with(self, incoming_df: DataFrame) -> tuple[DataFrame, list[date]]:
        """Return the merged rows and the dates of the partitions affected by the incoming orders."""
        matched_df = self._table.read().join(incoming_df, ORDERS.key, "left_semi")
        affected_days = collect_distinct_days(
            matched_df.unionByName(incoming_df), "first_day"
        )

        # Break same-day ties in favour of the incoming row.
        stored_df = self._table.read(affected_days).withColumn("incoming", lit(False))
        latest = F.max(struct("last_day", "incoming", *self._VALUES))
        earliest = F.min(struct("first_day", ~col("incoming"), "first_status"))
        merged_df = (
            stored_df.unionByName(incoming_df.withColumn("incoming", lit(True)))
            .groupBy(ORDERS.key)
            .agg(
                *(latest[name].alias(name) for name in (*self._VALUES, "last_day")),
                *(earliest[name].alias(name) for name in ("first_status", "first_day")),
            )
        )
        return merged_df, affected_days


class CurrentCustomers:
    """The latest clean record and current state of each customer that has ever passed validation.

    Any merge can change the state of every row, and the table is small, so each merge writes a full
    copy under its latest snapshot date. A failed merge leaves the previous version intact.
    """

    _VALUES = ("email", CUSTOMERS.time_utc, "country", "status")

    def __init__(self, store: Store):
        tracking_schema = (
            "first_clean_day date, last_clean_day date, latest_state string, as_of date"
        )
        schema = f"{_build_schema(CUSTOMERS, self._VALUES)}, {tracking_schema}"
        self._table = DayTable(
            store.spark, f"{store.root}/current/customers", schema, day="as_of"
        )

    def read(self) -> DataFrame:
        """Read the current state, which is empty before the first merge."""
        return self._table.read(self._table.stored_days()[-1:]).drop("as_of")

    def merge(self, validated_df: DataFrame) -> None:
        """Merge customer snapshots, oldest first. Quarantined rows only update ``latest_state``."""
        days = collect_distinct_days(validated_df)
        if not days:
            return
        latest_partition = self._table.stored_days()[-1:]
        as_of = max(days + latest_partition)
        clean_day = when(is_clean(), col(INGEST_DATE_COL))
        incoming_df = validated_df.select(
            CUSTOMER_ID_COL,
            *self._VALUES,
            clean_day.alias("first_clean_day"),
            clean_day.alias("last_clean_day"),
            when(is_clean(), "clean").otherwise("quarantined").alias("latest_state"),
            col(INGEST_DATE_COL).alias("as_of"),
            lit(True).alias("incoming"),
        )
        stored_df = self._table.read(latest_partition).withColumn(
            "incoming", lit(False)
        )

        latest_clean = F.max(struct("last_clean_day", "incoming", *self._VALUES))
        current_state = F.max(
            when(col("as_of") == as_of, struct("incoming", "latest_state"))
        )
        merged_df = (
            stored_df.unionByName(incoming_df)
            .groupBy(CUSTOMER_ID_COL)
            .agg(
                *(
                    latest_clean[name].alias(name)
                    for name in (*self._VALUES, "last_clean_day")
                ),
                F.min("first_clean_day").alias("first_clean_day"),
                coalesce(current_state["latest_state"], lit("absent")).alias(
                    "latest_state"
                ),
            )
            .filter(isnotnull("last_clean_day"))
            .withColumn("as_of", lit(as_of))
        )
        self._table.replace(materialize(merged_df), [as_of])


def _build_schema(feed: Feed, value_cols: tuple[str, ...]) -> str:
    return ", ".join(
        f"{name} {feed.value_types[name]}" for name in (feed.key, *value_cols)
    )
