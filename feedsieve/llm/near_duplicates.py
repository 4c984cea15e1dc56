"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each document has a left and a
right set of half-keys, and every left-right pair forms the key for one table (Andoni and Indyk,
2006; Christiani, 2019). By default, 2 x 28 half-keys (224 minhashes) produce 784 tables, which
would otherwise require 6,272 minhashes.

1. Exact duplicates are reduced to one representative document.
2. A half-key unique to one document cannot be part of a shared table key, so it is dropped before
   the keys are paired. This eliminates most documents.
3. Each LSH bucket is assigned in full to one candidate *pool*. Buckets from the same near-duplicate
   cluster usually map to the same pool, so each text is fetched about once and candidate pairs are
   never enumerated.
4. Pools are verified against the full shingle sets, in size-bounded blocks that return only a
   spanning forest. The blocks of a large pool overlap, which connects most of it in linear time.
5. Unmatched documents, those still outside a large pool's main component, are compared with the
   entire pool, block by block. This keeps the result exact at a cost of O(unmatched x pool size).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from feedsieve.llm.batches import Columns, map_slices
from feedsieve.llm.shingles import Shingles, SimilarityConfig, reduce_to_spanning_edges
from feedsieve.llm.steps import (
    Stage,
    join_numeric_lookup,
    select_id_and_text,
    pack_row,
    find_duplicate_key_rows,
    staging_workspace,
)
from feedsieve.operators.components import connected_components
from feedsieve.session import materialize

BLOCK_WORDS = 2**17

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, halves array<long>"
_SKETCH_SLICE_BYTES = 2**19
_BYTES_PER_WORD = 6
# Fixed cost added to each document's word count, which bounds the size of a block's matrix.
_DOCUMENT_OVERHEAD_WORDS = 1024
# Unmatched documents are compared with every block in their pool; larger blocks replicate less text.
_UNMATCHED_BLOCK_FACTOR = 4


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Cluster near-duplicate documents by their full text.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row. Text is split
    on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum id in a connected
    component of near-duplicates, and the document with that id is kept. The similarity threshold
    is inclusive. Text that is null or has no words has no shingles and no matches.

    Rows with a null id are not compared: they have no component and are kept. Rows with the same id
    share a component. Empty input gives empty output, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    with staging_workspace(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(texts, config))
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        exact_edges = stage(_link_exact_duplicates(valid_sketches, stage))
        duplicate_keys = exact_edges.select(col("node").alias("doc_id"), "tag")
        unique_sketches = join_numeric_lookup(
            valid_sketches, duplicate_keys, ["doc_id", "tag"], "anti", spread_by="tag"
        )
        pools = _build_candidate_pools(unique_sketches, config, stage)
        members = stage(
            join_numeric_lookup(
                texts, pools, ["doc_id"], "inner", spread_by="text"
            ).select(
                "pool",
                col("doc_id").alias("node"),
                _document_weight(block_words).alias("weight"),
                "text",
            )
        )
        edges = _build_verified_links(members, config, block_words, stage)
        roots = connected_components(
            edges.unionByName(exact_edges.drop("tag")), "node", "root"
        )
        roots = roots.withColumnRenamed("node", "doc_id")
        return materialize(
            join_numeric_lookup(
                sketches, roots, ["doc_id"], "left", spread_by="tag"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("root", "doc_id").alias("component_id"),
                col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as kept, unchanged.

    Kept rows are also deduplicated on id and text.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs, config, block_words)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
        .drop("count")
    )
    packed_rows = docs.select(col("doc_id").cast("long"), "text", pack_row())
    unique_rows = join_numeric_lookup(
        packed_rows, duplicate_ids, ["doc_id"], "anti", spread_by="text"
    ).select("row.*")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_rows
    duplicate_rows = join_numeric_lookup(
        packed_rows, duplicate_ids.filter("kept"), ["doc_id"], "semi", spread_by="text"
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id", "text").orderBy(to_json("row"))
    )
    return unique_rows.union(
        duplicate_rows.withColumn("turn", row_num).filter("turn = 1").select("row.*")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles = Shingles(batch["text"], config)
        half_keys = shingles.half_keys()
        half_key_lists = pa.FixedSizeListArray.from_arrays(
            half_keys.ravel(), half_keys.shape[1]
        )
        return batch["doc_id"], shingles.set_sizes(), shingles.digests(), half_key_lists

    # The tag column distinguishes different texts that share a doc_id.
    sketches = map_slices(
        texts, sketch_batch, _SKETCH_SCHEMA, slice_bytes=_SKETCH_SLICE_BYTES
    )
    return sketches.withColumn("tag", xxhash64("digest"))


def _link_exact_duplicates(sketches: DataFrame, stage: Stage) -> DataFrame:
    """Return an edge from each exact duplicate to the lowest-id document with identical words."""
    digests = sketches.select(col("doc_id").alias("node"), "tag", "digest")
    return (
        find_duplicate_key_rows(
            digests, "digest", F.min("node").alias("root"), stage=stage
        )
        .filter(col("node") != col("root"))
        .select("node", "root", "tag")
    )


def _build_candidate_pools(
    sketches: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return ``pool`` and ``doc_id`` rows such that documents with a common table key share a pool.

    A half-key's ``head`` is the minimum id among documents with that key. A document's ``leader``
    is the minimum head common to its left and right half-keys. Each bucket is assigned to the pool
    of the minimum leader among its members.
    """
    with staging_workspace(sketches.sparkSession) as temp_stage:
        half_keys = sketches.select(
            "doc_id", posexplode("halves").alias("slot", "half")
        ).select(
            "doc_id", "half", (col("slot") < config.halves_per_side).alias("is_left")
        )
        shared_half_keys = find_duplicate_key_rows(
            half_keys, "half", F.min("doc_id").alias("head"), stage=temp_stage
        )
        entry = struct("half", "head")
        leader = array_min(array_intersect("lefts.head", "rights.head"))
        half_keys_by_doc = temp_stage(
            shared_half_keys.groupBy("doc_id")
            .agg(
                collect_list(when(col("is_left"), entry)).alias("lefts"),
                collect_list(when(~col("is_left"), entry)).alias("rights"),
            )
            .filter((size("lefts") > 0) & (size("rights") > 0))
            .select(
                "doc_id",
                coalesce(leader, "doc_id").alias("leader"),
                col("lefts.half").alias("lefts"),
                col("rights.half").alias("rights"),
            )
        )
        table_keys = (
            half_keys_by_doc.withColumn("left", explode("lefts"))
            .withColumn("right", explode("rights"))
            .select("doc_id", "leader", xxhash64("left", "right").alias("table_key"))
        )
        buckets = find_duplicate_key_rows(
            table_keys, "table_key", F.min("leader").alias("pool"), stage=temp_stage
        )
        return stage(buckets.select("pool", "doc_id").distinct())


def _document_weight(block_words: int) -> Column:
    estimated_words = (octet_length("text") / _BYTES_PER_WORD).cast("long")
    return least(estimated_words + _DOCUMENT_OVERHEAD_WORDS, lit(block_words))


def _build_verified_links(
    members: DataFrame, config: SimilarityConfig, block_words: int, stage: Stage
) -> DataFrame:
    """Return (``node``, ``root``) edges that connect all near-duplicates within each pool."""
    large_pools = stage(
        members.groupBy("pool")
        .agg(ceil(F.sum("weight") / block_words).alias("ways"))
        .filter("ways > 1")
    )
    # Hash each large pool into blocks twice, with different salts, so every block overlaps many others.
    salts = when(col("ways").isNull(), lit([0])).otherwise(lit([0, 1]))
    block_members = (
        join_numeric_lookup(members, large_pools, ["pool"], "left", spread_by="node")
        .withColumn("deal", explode(salts))
        .withColumn("block", pmod(xxhash64("node", "deal"), "ways"))
    )
    edges = stage(_link_within_blocks(block_members, ["pool", "deal", "block"], config))
    if large_pools.isEmpty():
        return edges
    roots = connected_components(edges, "node", "root")
    large_pool_members = join_numeric_lookup(
        members, large_pools, ["pool"], "semi", spread_by="node"
    )
    with_roots = join_numeric_lookup(
        large_pool_members, roots, ["node"], "left", spread_by="pool"
    )
    with_roots = stage(with_roots.withColumn("root", coalesce("root", "node")))
    block_pairs = _pair_unmatched_blocks(
        with_roots, block_words * _UNMATCHED_BLOCK_FACTOR, stage
    )
    return roots.unionByName(
        stage(_link_within_blocks(block_pairs, ["pool", "low", "high"], config))
    )


def _pair_unmatched_blocks(
    members: DataFrame, block_words: int, stage: Stage
) -> DataFrame:
    """Replicate members so each unmatched block is paired once with every other block in its pool.

    The output ``node`` is the member's component id, since edges within a component are redundant.
    """
    block_plans = stage(
        members.groupBy("pool", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pool")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "root")).alias("main"),
        )
        .select(
            "pool",
            col("main.root").alias("main_root"),
            ceil(col("main.weight") / block_words).alias("main_ways"),
            ceil((col("total") - col("main.weight")) / block_words).alias("stray_ways"),
        )
        .filter("stray_ways > 0")
    )
    is_unmatched = col("root") != col("main_root")
    n_unmatched_blocks = col("stray_ways")
    node_hash = xxhash64("node")
    block_id = when(is_unmatched, pmod(node_hash, n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + pmod(node_hash, "main_ways")
    )
    n_partners = n_unmatched_blocks + when(is_unmatched, col("main_ways")).otherwise(0)
    return (
        join_numeric_lookup(members, block_plans, ["pool"], "inner", spread_by="node")
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter(col("partner") != col("block"))
        .select(
            "pool",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            col("root").alias("node"),
            "text",
        )
    )


def _link_within_blocks(
    df: DataFrame, block_keys: list[str], config: SimilarityConfig
) -> DataFrame:
    def find_edges(members: pa.Table) -> pa.Table:
        edges = Shingles(members["text"], config).links()
        return pa.table(
            list(reduce_to_spanning_edges(edges, members["node"].to_numpy())),
            ["node", "root"],
        )

    grouped = df.select(*block_keys, "node", "text").groupBy(*block_keys)
    return grouped.applyInArrow(find_edges, "node long, root long")
