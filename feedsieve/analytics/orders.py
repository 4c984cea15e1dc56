"""Order analytics: daily totals and double-charge detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, unix_micros, when

from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL
from feedsieve.feeds import ORDERS
from feedsieve.functions.numbers import is_finite, sum_if
from feedsieve.metrics.volumes import NULL_CATEGORY
from feedsieve.operators.dedupe import top_n_per_group
from feedsieve.operators.ordering import with_previous_row
from feedsieve.operators.rules import is_clean


def find_double_charges(clean_orders: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find paid orders that closely follow another with the same customer, currency and amount."""
    charge_keys = [CUSTOMER_ID_COL, "currency", "amount"]
    sort_keys = [ORDERS.time_utc, ORDERS.key]
    paid_orders = top_n_per_group(
        clean_orders.filter("status = 'paid'"), [ORDERS.key], [INGEST_DATE_COL], 1
    )
    previous = col("previous")
    gap_micros = unix_micros(ORDERS.time_utc) - unix_micros(previous[ORDERS.time_utc])
    return (
        with_previous_row(
            paid_orders.select(*charge_keys, *sort_keys), charge_keys, sort_keys
        )
        .filter(gap_micros <= within_seconds * 1_000_000)
        .select(
            ORDERS.key,
            previous[ORDERS.key].alias("previous_order_id"),
            *charge_keys,
            floor(gap_micros / 1_000).alias("gap_ms"),
        )
    )


def aggregate_daily_amounts(
    validated_orders: DataFrame, clean_customers: DataFrame
) -> DataFrame:
    """Sum clean and quarantined order counts and amounts per day, country, currency and status.

    Orders are pre-aggregated per customer before the country lookup, so a high-volume customer
    contributes only a few rows to the join.
    """
    amount = when(is_finite(col("amount")), F.abs("amount"))
    aggregates = {
        "clean_orders": count_if(is_clean()),
        "clean_amount": sum_if(is_clean(), amount),
        "quarantined_orders": count_if(~is_clean()),
        "quarantined_amount": sum_if(~is_clean(), amount),
    }
    dimensions = ["country", "currency", "status"]
    return (
        validated_orders.groupBy(CUSTOMER_ID_COL, INGEST_DATE_COL, "currency", "status")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(
            clean_customers.select(CUSTOMER_ID_COL, INGEST_DATE_COL, "country"),
            [CUSTOMER_ID_COL, INGEST_DATE_COL],
            "left",
        )
        .fillna(NULL_CATEGORY, dimensions)
        .groupBy(INGEST_DATE_COL, *dimensions)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
