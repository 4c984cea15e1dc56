"""Weighted source mixing using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target sets the expected number of copies of each of its documents, such as 1.4. Rounding
each fraction independently would let the total drift. Instead, fractions are paired and expected
word count is transferred between them, in a random direction, until one of them is 0 or 1. This
preserves both expectations and their sum. Small groups are reduced to one residual each, and the
residuals are combined by tree reduction, so no task has to process an entire source.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedsieve.llm.batches import configure_python_workers
from feedsieve.llm.steps import (
    Stage,
    join_numeric_lookup,
    pack_row,
    unpack_row,
    staging_workspace,
)
from feedsieve.operators.lookup import lookup_join
from feedsieve.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_UNIT_KEYS = ["id_key", "content_key"]
_ROWS_PER_BATCH = 10_000
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Word budget and sampling settings for source mixing.

    The total target is ``budget`` times the corpus word count, with each source capped at
    ``most_epochs`` times its own. Each node of the reduction tree combines about ``fan_in``
    fractions.
    """

    budget: float = 1.5
    most_epochs: int = 2
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("fan_in must be 2 or more")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, null last."""
    sort_order = col("source").asc_nulls_last()
    sources = (
        docs.select(col("source").cast("string"))
        .distinct()
        .repartitionByRange(sort_order)
    )
    partitioned = materialize(sources.withColumn("part", spark_partition_id()))
    counts = dict(partitioned.groupBy("part").count().collect())
    partition_sizes = (
        counts.get(partition, 0) for partition in range(max(counts, default=0))
    )
    offset = lit(list(accumulate(partition_sizes, initial=0)))[col("part")]
    rank = (
        offset + row_number().over(Window.partitionBy("part").orderBy(sort_order)) - 1
    )
    weights = lit([float(weight) for weight in pattern])
    return partitioned.select("source", weights[rank % len(pattern)].alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies to sample of each row of ``doc_id``, ``source`` and full ``text``.

    ``weights`` has ``source`` and ``weight`` columns. Returns one row per input row with
    ``doc_id``, ``source``, ``size`` (word count), ``source_size``, the source's ``target``,
    ``copies`` and ``taken`` (sampled word count). Budget above a source's cap is redistributed to
    the others by weight. Each source's final residual is rounded half up, so the source is within
    half a document of its target. The result is deterministic for given rows and seed, regardless
    of row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate weight entries are summed. Text that is null or has no words has size 0 and no copies.
    Duplicate rows all count towards sizes and are sampled as one unit. Empty input gives empty
    output, and other columns are ignored.
    """
    return (
        _plan_sampling_units(docs, weights, config)
        .withColumn("repeat", explode(sequence(lit(1), "n_rows")))
        .withColumn("taken", col("copies") * col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate rows according to ``plan_mix``, adding or replacing a 1-based ``copy_no``."""
    copy_counts = (
        _plan_sampling_units(docs, weights, config)
        .filter("copies > 0")
        .select(*_UNIT_KEYS, "copies")
    )
    packed_rows = docs.select(*_unit_keys(), pack_row())
    return join_numeric_lookup(
        packed_rows, copy_counts, _UNIT_KEYS, "inner", spread_by="content_key"
    ).select(
        *unpack_row(docs, replaced=["copy_no"]),
        explode(sequence(lit(1), "copies")).alias("copy_no"),
    )


def _unit_keys() -> list[Column]:
    """Return two non-null hash keys that together identify a distinct (id, source, text)."""
    columns = [col(name).cast("string") for name in ("doc_id", "source", "text")]
    return [
        xxhash64(columns[0]).alias("id_key"),
        xxhash64(*columns, *(column.isNull() for column in columns)).alias(
            "content_key"
        ),
    ]


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _plan_sampling_units(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    word_count = coalesce(regexp_count(col("text").cast("string"), lit(_WORD)), lit(0))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    with staging_workspace(docs.sparkSession) as stage:
        units = stage(
            docs.groupBy(
                *_unit_keys(),
                "doc_id",
                _source_key(),
                word_count.cast("long").alias("size"),
            )
            .agg(count("*").alias("n_rows"))
            .withColumn("mass", col("size") * col("n_rows"))
        )
        sources = stage(
            units.groupBy("source_key")
            .agg(F.sum("mass").alias("source_size"), count("*").alias("n_units"))
            .join(source_weights, "source_key", "left")
            .withColumn("weight", greatest("weight", lit(0.0)))
        )
        targets = sources.withColumn(
            "target", _compute_target_words(sources, config)
        ).drop("weight")
        rate = when(col("mass") > 0, try_divide("target", "source_size")).otherwise(0.0)
        unrounded_units = lookup_join(
            units, targets, ["source_key"], spread_by="content_key"
        ).select(
            *_UNIT_KEYS,
            "doc_id",
            "source_key.source",
            *("size", "n_rows", "mass", "source_size", "n_units", "target"),
            floor(rate).alias("whole"),
            (rate - floor(rate)).alias("fraction"),
        )
        max_units = sources.agg(F.max("n_units")).first()[0] or 1
        rounded_units = _tree_reduce(unrounded_units, max_units, config, stage)
        copies = col("whole") + (col("fraction") >= 0.5).cast("long")
        return materialize(rounded_units.withColumn("copies", copies))


def _compute_target_words(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate words by water-filling until the budget is exhausted or every source is capped."""
    capacity = col("source_size") * float(config.most_epochs)
    weight = col("weight")
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget - capped_words) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level:
            return least(capacity, weight * level)
        level = next_level


def _tree_reduce(
    units: DataFrame, max_units: int, config: MixConfig, stage: Stage
) -> DataFrame:
    """Round every ``fraction`` to 0 or 1, leaving at most one residual per source."""
    configure_python_workers(units.sparkSession)
    is_fractional = (col("fraction") > 0) & (col("fraction") < 1)
    rounded_dfs, subtree_size = [], 1
    while subtree_size < max_units:
        subtree_size *= config.fan_in
        unit_hash = xxhash64("content_key", lit(f"{subtree_size} {config.seed}"))
        partitioned = (
            units.withColumn(
                "node", pmod(unit_hash, ceil(col("n_units") / subtree_size))
            )
            .withColumn("draw", pmod(xxhash64(unit_hash), 2**53) / 2**53)
            .repartition("source", "node")
            .sortWithinPartitions("source", "node", desc("mass"), *_UNIT_KEYS)
        )
        reduced = stage(
            partitioned.mapInArrow(_reduce_nodes, partitioned.schema).drop(
                "node", "draw"
            )
        )
        rounded_dfs.append(reduced.filter(~is_fractional))
        units = reduced.filter(is_fractional)
    return reduce(lambda acc, df: acc.unionByName(df), rounded_dfs, units)


def _reduce_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of rows sorted by node, keeping only the current residual as state."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    units = (
        unit for batch in chain([first_batch], batches) for unit in batch.to_pylist()
    )
    nodes = groupby(units, lambda unit: (unit["source"], unit["node"]))
    reduced = (unit for _, node_units in nodes for unit in _reduce_node(node_units))
    for chunk in batched(reduced, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), first_batch.schema)


def _reduce_node(units: Iterator[dict]) -> Iterator[dict]:
    residuals: list[dict] = []
    for unit in units:
        pair = [*residuals, unit]
        if residuals and 0 < unit["fraction"] < 1:
            _apply_pivotal_step(*pair)
        residuals = [item for item in pair if 0 < item["fraction"] < 1]
        yield from (item for item in pair if not 0 < item["fraction"] < 1)
    yield from residuals


def _apply_pivotal_step(left: dict, right: dict) -> None:
    """Randomly transfer mass, in place, until one fraction is 0 or 1, preserving expectations."""
    gain = min((1 - left["fraction"]) * left["mass"], right["fraction"] * right["mass"])
    loss = min(left["fraction"] * left["mass"], (1 - right["fraction"]) * right["mass"])
    transfer = gain if right["draw"] * (gain + loss) < loss else -loss
    for unit, delta in ((left, transfer), (right, -transfer)):
        fraction = unit["fraction"] + delta / unit["mass"]
        is_integer = math.isclose(
            fraction, round(fraction), abs_tol=_ROUNDING_TOLERANCE
        )
        unit["fraction"] = float(round(fraction)) if is_integer else fraction
