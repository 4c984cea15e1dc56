"""Connected components using alternating large-star/small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from feedsieve.operators.lookup import lookup_join
from feedsieve.session import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration shortens all paths at once, so a chain of length n takes O(log n) iterations,
    and the edge count never grows. Each iteration is checkpointed.
    """
    edges_df = materialize(
        df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller.

    Most edges of a large component soon share the same smaller endpoint, making it a hot join key.
    """
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return lookup_join(edges_df, min_neighbours_df, ["root"], spread_by="node").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        edges_df.join(_find_min_neighbours(edges_df), "node")
        .select(relinked_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees_df.filter("points = 1 AND degree > 1").isEmpty()
