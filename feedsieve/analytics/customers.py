"""Track customers across daily snapshots.

After ingestion a customer has at most one row per day, so per-customer window partitions are
bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    map_from_arrays,
    struct,
    when,
)

from feedsieve.columns import CUSTOMER_ID_COL, INGEST_DATE_COL
from feedsieve.functions.text import concat_matching_names
from feedsieve.operators.components import connected_components
from feedsieve.operators.days import day_array, collect_distinct_days
from feedsieve.operators.rules import is_clean
from feedsieve.session import materialize

_TRACKED_COLUMNS = ("email", "country", "status")


def build_customer_history(clean_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of email, country and status; ``valid_to`` is exclusive."""
    date_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy(INGEST_DATE_COL)
    tracked_values = struct(*_TRACKED_COLUMNS)
    version_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("version")
    return (
        clean_customers.withColumn("email", lower("email"))
        .withColumn(
            "begins", ~tracked_values.eqNullSafe(lag(tracked_values).over(date_window))
        )
        .withColumn("version", count_if("begins").over(date_window).cast("int"))
        .groupBy(CUSTOMER_ID_COL, "version", *_TRACKED_COLUMNS)
        .agg(F.min(INGEST_DATE_COL).alias("valid_from"), count("*").alias("snapshots"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            CUSTOMER_ID_COL,
            "version",
            *_TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "snapshots"
        )
    )


def diff_snapshots(validated_customers: DataFrame) -> DataFrame:
    """Return the customer changes between consecutive snapshots.

    ``change_type`` is one of appeared, disappeared, quarantined, recovered or changed.
    """
    snapshots = materialize(
        validated_customers.filter(isnotnull(CUSTOMER_ID_COL))
        .withColumn("email", lower("email"))
        .select(
            CUSTOMER_ID_COL,
            INGEST_DATE_COL,
            struct(is_clean().alias("clean"), *_TRACKED_COLUMNS).alias("state"),
        )
    )
    days = collect_distinct_days(snapshots)
    next_day = map_from_arrays(day_array(days[:-1]), day_array(days[1:]))[
        col(INGEST_DATE_COL)
    ]
    previous_day = map_from_arrays(day_array(days[1:]), day_array(days[:-1]))[
        col(INGEST_DATE_COL)
    ]

    current, previous = col("now"), col("before")
    differences = concat_matching_names(
        {name: current[name] != previous[name] for name in _TRACKED_COLUMNS}, ","
    )
    changed_columns = when(current["clean"] & previous["clean"], differences)
    change_type = (
        when(previous.isNull(), "appeared")
        .when(current.isNull(), "disappeared")
        .when(previous["clean"] & ~current["clean"], "quarantined")
        .when(current["clean"] & ~previous["clean"], "recovered")
        .when(changed_columns.isNotNull(), "changed")
    )
    previous_snapshots = snapshots.select(
        CUSTOMER_ID_COL, next_day.alias(INGEST_DATE_COL), col("state").alias("before")
    )
    return (
        snapshots.withColumnRenamed("state", "now")
        .join(previous_snapshots, [CUSTOMER_ID_COL, INGEST_DATE_COL], "full")
        .select(
            INGEST_DATE_COL,
            CUSTOMER_ID_COL,
            previous_day.alias("previous_day"),
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )
        .dropna(subset=["previous_day", "change_type"])
    )


def cluster_customers_by_email(
    clean_customers: DataFrame, max_customers_per_email: int = 5
) -> DataFrame:
    """Cluster customers linked directly or transitively by shared email addresses.

    Addresses with more than ``max_customers_per_email`` customers are treated as placeholders and
    create no edges. Every other address links its customers to their lowest customer id, which
    connects them without generating all pairs.
    """
    customer_emails = materialize(
        clean_customers.select(
            CUSTOMER_ID_COL, lower("email").alias("email")
        ).distinct()
    )
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(F.min(CUSTOMER_ID_COL).alias("first_user"), count("*").alias("users"))
        .filter(col("users").between(2, max_customers_per_email))
    )
    components = connected_components(
        customer_emails.join(shared_emails, "email"), CUSTOMER_ID_COL, "first_user"
    )
    member_counts = components.groupBy(col("root").alias("cluster_id")).agg(
        count("*").alias("others")
    )
    return (
        customer_emails.groupBy(CUSTOMER_ID_COL)
        .agg(count("*").alias("emails"))
        .join(
            components.withColumnRenamed("node", CUSTOMER_ID_COL),
            CUSTOMER_ID_COL,
            "left",
        )
        .withColumn("cluster_id", coalesce("root", CUSTOMER_ID_COL))
        .join(member_counts, "cluster_id", "left")
        .withColumn("cluster_size", coalesce("others", lit(0)) + 1)
        .select(CUSTOMER_ID_COL, "cluster_id", "cluster_size", "emails")
    )
