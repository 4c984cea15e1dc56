"""Bounded, deterministic sampling of labelled rows for model training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from feedsieve.llm.steps import select_id_and_text


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of rows and bytes of text in a training sample.

    Rows are sampled in content hash order, so the sample is independent of IDs and partitioning,
    and duplicates count only once. Texts are never truncated.
    """

    rows: int
    text_bytes: int


def sample_rows(df: DataFrame, limits: SampleLimits) -> pa.Table:
    """Sample distinct rows from a DataFrame of text columns, dropping rows with nulls."""
    hashed_df = df.dropna().withColumn("draw", xxhash64(*df.columns))
    n_bytes = sum(octet_length(name).cast("long") for name in df.columns)
    sample = _select_within_limits(
        hashed_df.select("draw", n_bytes.alias("n_bytes")), limits
    )
    return _fetch_sampled_rows(hashed_df, sample).select(df.columns)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and their labels, dropping null texts and labels other than 0 or 1."""
    hashed_df = select_id_and_text(docs).dropna().withColumn("draw", xxhash64("text"))
    numeric_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    )
    candidates = (
        hashed_df.select("doc_id", "draw", octet_length("text").alias("n_bytes"))
        .join(numeric_labels.filter(col("label").isin(0, 1)), "doc_id")
        .drop("doc_id")
    )
    sample = _select_within_limits(candidates, limits)
    texts = _fetch_sampled_rows(hashed_df.drop("doc_id"), sample)["text"]
    return texts.combine_chunks(), sample["label"].to_numpy()


def _select_within_limits(candidates: DataFrame, limits: SampleLimits) -> pa.Table:
    top_rows = (
        candidates.distinct().orderBy(*candidates.columns).limit(limits.rows).toArrow()
    )
    remaining_bytes, keep_mask = limits.text_bytes, []
    for n_bytes in top_rows["n_bytes"].to_pylist():
        keep_mask.append(n_bytes <= remaining_bytes)
        remaining_bytes -= n_bytes if keep_mask[-1] else 0
    return top_rows.filter(pa.array(keep_mask, pa.bool_()))


def _fetch_sampled_rows(hashed_df: DataFrame, sample: pa.Table) -> pa.Table:
    hashes = sample["draw"].combine_chunks()
    keys_df = hashed_df.sparkSession.createDataFrame(pa.table({"draw": hashes}))
    matched = (
        hashed_df.join(broadcast(keys_df), "draw", "left_semi")
        .dropDuplicates(["draw"])
        .toArrow()
    )
    return matched.take(pc.index_in(hashes, matched["draw"].combine_chunks()))
