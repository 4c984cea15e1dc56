"""Exact set-containment join between text blocks and templates, in pure Spark SQL.

Based on PPJoin (Xiao, Wang, Lin and Yu, 2008). Tokens are ranked by block frequency across the
corpus, rarest first. A block that meets the containment threshold must contain a token from the
template's prefix, so only prefix tokens are indexed. These rarely occur in ordinary text.
"""

import math
from collections.abc import Sequence, Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_position,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    transform,
)

MAX_TEMPLATE_TOKENS = 1_000_000


def collect_vocabulary(templates: Sequence[Set[str]]) -> list[str]:
    """Return the sorted distinct tokens, raising if the templates are too large to broadcast."""
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_TOKENS} tokens")
    return sorted(set().union(*templates))


def containment_join(
    blocks: DataFrame, templates: Sequence[Set[str]], min_percent: int
) -> DataFrame:
    """Join blocks to templates when they contain at least ``min_percent`` of the template's tokens.

    ``blocks`` is read twice. It must have an id column ``block`` and a ``tokens`` column with the
    block's distinct tokens from ``collect_vocabulary(templates)``; other tokens cannot contribute
    to an overlap. Tokens must not contain spaces. Empty templates match nothing.

    Each output row has ``block``, the ``template`` index, the ``containment`` ratio, and the ranks
    of the shared tokens in ``common``.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("least_percent must be from 1 to 100")
    spark = blocks.sparkSession
    block_freq = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    rarest_first = sorted(
        collect_vocabulary(templates), key=lambda token: block_freq.get(token, 0)
    )
    token_ranks = {token: rank for rank, token in enumerate(rarest_first)}
    template_rows = [
        (
            index,
            sorted(map(token_ranks.get, tokens)),
            math.ceil(len(tokens) * min_percent / 100),
        )
        for index, tokens in enumerate(templates)
        if tokens
    ]
    templates_df = spark.createDataFrame(
        template_rows, "template int, wanted array<long>, needed int"
    )
    prefixes_df = templates_df.select(
        "template",
        "needed",
        size("wanted").alias("size"),
        posexplode(F.slice("wanted", 1, size("wanted") - col("needed") + 1)).alias(
            "template_at", "rank"
        ),
    )

    # Put the most frequent tokens first so that most lookups finish within a few comparisons.
    by_freq = split(lit(" ".join(reversed(rarest_first))), " ")
    ranks = transform(
        "tokens", lambda token: len(token_ranks) - array_position(by_freq, token)
    )
    min_overlap = min((overlap for _, _, overlap in template_rows), default=1)
    block_prefix = F.slice(
        "ranks", 1, greatest(size("ranks") - min_overlap + 1, lit(0))
    )
    length_filter = size("ranks") >= col("needed")
    max_overlap = least(size("ranks") - col("at"), col("size") - col("template_at"))
    candidates_df = (
        blocks.filter(size("tokens") >= min_overlap)
        .select("block", sort_array(ranks).alias("ranks"))
        .select("block", "ranks", posexplode(block_prefix).alias("at", "rank"))
        .join(broadcast(prefixes_df), "rank")
        .filter(length_filter & (max_overlap >= col("needed")))
    )

    # A pair can join on several tokens. Keep only the rarest to deduplicate without a shuffle.
    return (
        candidates_df.join(broadcast(templates_df.drop("needed")), "template")
        .withColumn("common", array_intersect("ranks", "wanted"))
        .filter(
            (size("common") >= col("needed")) & (array_min("common") == col("rank"))
        )
        .withColumn("containment", size("common") / col("size"))
        .select("block", "template", "containment", "common")
    )
