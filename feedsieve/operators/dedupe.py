"""Row deduplication and auditing of dropped duplicates."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, struct, when
from pyspark.sql.types import BooleanType

from feedsieve.columns import ARRIVAL_NO_COL
from feedsieve.operators.lookup import lookup_join


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies small window limits map-side, so each task shuffles at most ``n`` rows per
    group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= n)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str | Column], preferences: Iterable[Column]
) -> DataFrame:
    """Keep the top-ranked row per key, ordering by each of ``preferences`` descending.

    Null preference values rank last, and null keys form their own group. As in
    ``top_n_per_group``, each map task shuffles only its top-ranked row per key.
    """
    order_by = [sort_key.desc() for sort_key in _pack_flags(rows, list(preferences))]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, adding the latest ``arrival_no`` and the row count as ``copies``."""
    return rows.groupBy(*columns).agg(
        F.max(ARRIVAL_NO_COL).alias(ARRIVAL_NO_COL), count("*").alias("copies")
    )


def explain_dropped_duplicates(
    rows: DataFrame, keys: Sequence[str], preferences: Mapping[str, Column]
) -> DataFrame:
    """Return the rows ``deduplicate_by_key`` drops, with ``winner_arrival_no`` and ``decided_by``.

    ``decided_by`` names the first preference on which the row differs from the retained row.
    Retained rows are found by aggregation, and only duplicate keys are joined back.
    """
    sort_keys = struct(
        *(expr.alias(name) for name, expr in preferences.items()), ARRIVAL_NO_COL
    )
    candidates_df = rows.select(
        struct(*keys).alias("key"), ARRIVAL_NO_COL, sort_keys.alias("own")
    )
    duplicate_keys_df = (
        candidates_df.groupBy("key")
        .agg(F.max("own").alias("best"), count("*").alias("entrants"))
        .filter("entrants > 1")
        .drop("entrants")
    )
    candidate, retained = col("own"), col("best")
    differences = [
        when(~candidate[name].eqNullSafe(retained[name]), name) for name in preferences
    ]
    return (
        lookup_join(candidates_df, duplicate_keys_df, ["key"], how="inner")
        .filter(col(ARRIVAL_NO_COL) != retained[ARRIVAL_NO_COL])
        .select(
            "key.*",
            ARRIVAL_NO_COL,
            retained[ARRIVAL_NO_COL].alias("winner_arrival_no"),
            coalesce(*differences).alias("decided_by"),
        )
    )


def _pack_flags(rows: DataFrame, preferences: list[Column]) -> Iterator[Column]:
    """Bit-pack consecutive non-nullable booleans into one long, as each sort key costs eight bytes."""
    schema = rows.select(*preferences).schema
    is_flag = [
        field.dataType == BooleanType() and not field.nullable for field in schema
    ]
    for is_flag_group, group in groupby(zip(is_flag, preferences), key=itemgetter(0)):
        sort_keys = [sort_key for _, sort_key in group]
        if is_flag_group:
            yield reduce(
                lambda acc, bit: acc * 2 + bit,
                (flag.cast("long") for flag in sort_keys),
            )
        else:
            yield from sort_keys
