"""A distributed ``lag`` that does not require each group to fit in one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    spark_partition_id,
    struct,
)

from feedsieve.session import materialize


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_cols`` of the preceding row in the group.

    Equivalent to ``lag``, but scales to groups of any size. Rows are range-partitioned by sort
    order, and each partition receives the last row of the previous one. ``order_cols`` must be
    unique within a group, and the keys must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    sort_key = struct(*order_cols)

    # Only a group that spans a partition boundary carries a row over: at most one per partition.
    cross_partition_window = Window.partitionBy(*keys).orderBy("_range")
    boundary_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.max(sort_key).alias("_last"))
        .select(
            *keys, "_range", lag("_last").over(cross_partition_window).alias("_handed")
        )
        .filter(col("_handed").isNotNull())
    )
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order_cols)
    return (
        partitioned_df.join(broadcast(boundary_df), [*keys, "_range"], "left")
        .withColumn("previous", coalesce(lag(sort_key).over(local_window), "_handed"))
        .drop("_range", "_handed")
    )
