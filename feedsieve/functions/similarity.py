"""Fuzzy matching of text against a short list of labels."""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.types import DoubleType, StringType, StructType

_MATCH_SCHEMA = StructType().add("label", StringType()).add("score", DoubleType())
_MATCH_CACHE_SIZE = 20_000


def closest_label(text: Column, labels: Sequence[str]) -> Column:
    """Return a struct of the most similar ``label`` and its Ratcliff/Obershelp ``score``.

    Ties resolve to the earlier label. Null or empty input returns null in both fields.

    Spark has no built-in for this metric, so it runs in an Arrow UDF. Each task scores each
    distinct value once and maps the results back to its rows. Unlike scoring the distinct values
    and joining them back, this avoids a shuffle and skew from hot keys.
    """
    labels = tuple(labels)

    @arrow_udf(_MATCH_SCHEMA)
    def match_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_type = pa.struct([("label", pa.string()), ("score", pa.float64())])

        @lru_cache(maxsize=_MATCH_CACHE_SIZE)
        def find_best_match(value: str) -> tuple[str | None, float | None]:
            if not value:
                return None, None
            scores = [
                SequenceMatcher(None, value, label, False).ratio() for label in labels
            ]
            return labels[scores.index(max(scores))], max(scores)

        for batch in batches:
            encoded = batch.fill_null("").dictionary_encode()
            matches = [
                find_best_match(value) for value in encoded.dictionary.to_pylist()
            ]
            yield pa.array(matches, match_type).take(encoded.indices)

    return match_labels(text)


def accepted_label(match: Column, threshold: float) -> Column:
    """Return the label of a ``closest_label`` match scoring at least ``threshold``, else null."""
    return when(match["score"] >= threshold, match["label"])
