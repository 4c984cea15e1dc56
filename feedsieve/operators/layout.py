"""Deduplicate rows and partition them by day for writing, using a single shuffle."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from feedsieve.columns import ARRIVAL_NO_COL, INGEST_DATE_COL
from feedsieve.operators.lookup import rows_per_task

_TASK = "_task"
_SAMPLE_ONE_IN = 64
_MAX_HOT_KEYS_PER_DAY = 100
_BETWEEN_TEXTS, _NULL_TEXT = "\x1f", "\x1e"


def deduplicate_and_partition_by_day(
    df: DataFrame,
    keys: Sequence[str | Column],
    deduplicate: Callable[[DataFrame, Sequence[str | Column]], DataFrame],
) -> DataFrame:
    """Apply ``deduplicate(df, keys)``, placing each day in as few partitions as its size allows.

    ``deduplicate`` must keep one row per key, and ``keys`` must include the day. Rows are
    partitioned by day, and large days also by key hash, so ``deduplicate`` needs no shuffle of its
    own. Hot keys are deduplicated map-side first.

    Day sizes and hot keys are estimated eagerly from a sample. The estimates only affect
    partitioning, never which rows are kept.
    """
    # Halve the row limit because each task sorts twice, by key and then by day.
    max_rows = ceil(rows_per_task(df) / 2)
    key_hash = xxhash64(*keys)
    day_sizes, hot_key_hashes = _estimate_sizes_and_hot_keys(df, key_hash, max_rows)
    if hot_key_hashes:
        is_hot_key = key_hash.isin(hot_key_hashes)
        deduped_hot_df = deduplicate(df.filter(is_hot_key), keys)
        df = df.filter(~is_hot_key).unionByName(
            deduped_hot_df, allowMissingColumns=True
        )

    spans = _assign_days_to_partitions(
        day_sizes, max_rows, df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = max(
        (start + length for start, length in spans.values()), default=1
    )
    map_entries = ", ".join(f"DATE'{day}', array{span}" for day, span in spans.items())
    span = expr(
        f"try_element_at(cast(map({map_entries}) AS map<date, array<int>>), {INGEST_DATE_COL})"
    )
    partition_id = coalesce(
        span[0] + pmod(key_hash, span[1]),
        pmod(xxhash64(INGEST_DATE_COL), lit(num_partitions)),
    )
    assigned_df = df.withColumn(_TASK, partition_id.cast("int"))
    partitioned_df = shuffle_packed(
        assigned_df, lambda packed_df: packed_df.repartitionById(num_partitions, _TASK)
    )
    return deduplicate(partitioned_df, [*keys, _TASK]).drop(_TASK)


def shuffle_packed(
    df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``shuffle(df)`` with the string columns packed into one to reduce shuffle size.

    ``shuffle`` must not reference any string column. Each field of a shuffled row costs a word plus
    padding, and those words compress poorly. Rows that contain the delimiter, the null sentinel or
    invalid UTF-8 are packed as an array instead.
    """
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    if len(string_cols) < 2:
        return shuffle(df)
    string_array = array(*map(_quoted_column, string_cols))
    concatenated = concat_ws(" ", *map(_quoted_column, string_cols))
    has_reserved_char = concatenated.contains(_BETWEEN_TEXTS) | concatenated.contains(
        _NULL_TEXT
    )
    packed_df = df.withColumn(
        "_plain", is_valid_utf8(concatenated) & ~has_reserved_char
    ).withColumns(
        {
            "_listed": when(~col("_plain"), string_array),
            "_joined": when(
                col("_plain"), array_join(string_array, _BETWEEN_TEXTS, _NULL_TEXT)
            ),
        }
    )
    shuffled_df = shuffle(packed_df.drop("_plain", *string_cols))
    unpacked_cols = {
        name: coalesce(
            nullif(get("_parts", index), lit(_NULL_TEXT)), get("_listed", index)
        )
        for index, name in enumerate(string_cols)
    }
    return shuffled_df.withColumn("_parts", split("_joined", _BETWEEN_TEXTS)).select(
        *(
            (
                unpacked_cols[field.name].alias(field.name, metadata=field.metadata)
                if field.name in unpacked_cols
                else _quoted_column(field.name)
            )
            for field in df.schema
        )
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _estimate_sizes_and_hot_keys(
    df: DataFrame, key_hash: Column, max_rows: int
) -> tuple[dict[date, int], list[int]]:
    """Return the estimated row count per day and the hashes of the hot keys."""
    row_count = col("rows")
    is_hot_key = row_count > max(max_rows // _MAX_HOT_KEYS_PER_DAY, _SAMPLE_ONE_IN)
    hot_keys = sort_array(
        collect_list(when(is_hot_key, struct(row_count, "key"))), asc=False
    )
    row_id = (
        ARRIVAL_NO_COL
        if ARRIVAL_NO_COL in df.columns
        else monotonically_increasing_id()
    )
    day_stats = (
        df.filter(pmod(xxhash64(row_id, INGEST_DATE_COL), lit(_SAMPLE_ONE_IN)) == 0)
        .groupBy(INGEST_DATE_COL, key_hash.alias("key"))
        .agg((count("*") * _SAMPLE_ONE_IN).alias("rows"))
        .groupBy(INGEST_DATE_COL)
        .agg(F.sum(row_count), F.slice(hot_keys["key"], 1, _MAX_HOT_KEYS_PER_DAY))
        .collect()
    )
    day_sizes = {day: size for day, size, _ in day_stats if day}
    return day_sizes, [key for _, _, keys in day_stats for key in keys]


def _assign_days_to_partitions(
    day_sizes: Mapping[date, int], max_rows: int, parallelism: int
) -> dict[date, tuple[int, int]]:
    """Map each day to (first partition, partition count). Small days are combined, never split."""
    target_rows = min(max_rows, sum(day_sizes.values()) / parallelism)
    spans, partition_id, partition_rows = {}, 0, 0
    for day, size in sorted(day_sizes.items()):
        num_splits = ceil(size / max(target_rows, max_rows / 10))
        if partition_rows and (
            num_splits > 1
            or partition_rows >= target_rows
            or partition_rows + size > max_rows
        ):
            partition_id, partition_rows = partition_id + 1, 0
        spans[day] = (partition_id, num_splits)
        partition_id = partition_id + num_splits - 1
        partition_rows = partition_rows + size / num_splits
    return spans
