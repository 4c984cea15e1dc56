"""Scan documents for licence notices in pure Spark SQL.

Phrases are matched word for word. Templates are matched to the blocks of each text with an exact
containment join, so a notice is detected even if it is reordered, interrupted, or missing a few
words.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from feedsieve.llm.containment import containment_join, collect_vocabulary
from feedsieve.llm.license_notices import PHRASES, TEMPLATES
from feedsieve.llm.steps import staging_workspace
from feedsieve.session import materialize

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n\s*\n"

LabelledTexts = Sequence[tuple[str, str]]

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PHRASE_POSITIONS_TYPE = "array<struct<word: long, label: string>>"
_NOTICES_TYPE = "array<struct<block: int, label: string, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    min_percent: int = 80,
    block_break: str = LINE_SEPARATOR,
) -> DataFrame:
    """Scan the full ``text`` of each row for licence phrases and notices.

    Returns one row per input row, with ``doc_id``, ``n_words`` and:

    - ``places``: the zero-based start ``word`` and ``label`` of every phrase occurrence.
    - ``notices``: the zero-based ``block``, ``label`` and ``containment`` of every block containing
      at least ``min_percent`` of a template's distinct words. A partial match is dropped if a match
      with higher containment in the same block covers all of its words.
    - ``labels``: the sorted distinct labels from both lists.
    - ``score``: 1 if a phrase matched, otherwise the highest containment, or 0 with no matches.

    ``block_break`` must match only between words. Use ``PARAGRAPH_SEPARATOR`` for wrapped lines.

    Null text is treated as empty and gives empty lists. Duplicate rows and rows with null ids are
    preserved. Empty input gives empty output, and other columns are ignored.
    """
    token_sets = [frozenset(_tokenize(template_text)) for _, template_text in templates]
    text = coalesce(col("text").cast("string"), lit(""))
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    words_by_block = transform(split(lowercased, block_break), _words)
    with staging_workspace(docs.sparkSession) as stage:
        # Row ids are assigned once, when the table is staged, so a retry cannot change them.
        scanned_df = stage(
            docs.select("doc_id", words_by_block.alias("blocks"))
            .withColumn("words", flatten("blocks"))
            .select(
                monotonically_increasing_id().alias("row_no"),
                "doc_id",
                size("words").cast("long").alias("n_words"),
                _find_phrase_positions(col("words"), phrases).alias("places"),
                _extract_known_tokens(
                    col("blocks"), collect_vocabulary(token_sets)
                ).alias("blocks"),
            )
        )
        blocks_df = scanned_df.select(
            "row_no", posexplode("blocks").alias("number", "tokens")
        ).select(struct("row_no", "number").alias("block"), "tokens")
        matches_df = containment_join(blocks_df, token_sets, min_percent)
        notices_df = _select_best_notices(matches_df, [label for label, _ in templates])
        has_phrase = (size("places") > 0).cast("double")
        return materialize(
            scanned_df.join(notices_df, "row_no", "left")
            .withColumn("notices", coalesce("notices", array().cast(_NOTICES_TYPE)))
            .select(
                *("doc_id", "n_words", "places", "notices"),
                sort_array(array_union("places.label", "notices.label")).alias(
                    "labels"
                ),
                greatest(has_phrase, array_max("notices.containment")).alias("score"),
            )
        )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _extract_known_tokens(blocks: Column, vocabulary: list[str]) -> Column:
    def filter_to_vocabulary(words: Column) -> Column:
        return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    return transform(blocks, filter_to_vocabulary)


def _find_phrase_positions(words: Column, phrases: LabelledTexts) -> Column:
    no_matches = array().cast(_PHRASE_POSITIONS_TYPE)

    def find_phrase(label: str, phrase: list[str]) -> Column:
        def match_at(word: Column, i: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, i + 1, len(phrase)) == lit(phrase)
            )
            position = struct(i.cast("long").alias("word"), lit(label).alias("label"))
            return when(is_match, position)

        positions = array_compact(transform(words, match_at))
        return when(array_contains(words, phrase[0]), positions).otherwise(no_matches)

    tokenized = [
        (label, phrase) for label, text in phrases if (phrase := _tokenize(text))
    ]
    return sort_array(concat(no_matches, *(find_phrase(*entry) for entry in tokenized)))


def _select_best_notices(matches_df: DataFrame, labels: list[str]) -> DataFrame:
    """Collect notices per matched row, dropping those subsumed by a better match in their block."""

    def is_not_subsumed(match: Column) -> Column:
        def subsumes_match(other: Column) -> Column:
            covers_tokens = size(array_except(match["common"], other["common"])) == 0
            return (other["containment"] > match["containment"]) & covers_tokens

        return ~exists("matches", subsumes_match)

    label = lit(labels).cast("array<string>")[col("template")]
    notice = struct(
        col("block.number").alias("block"), label.alias("label"), "containment"
    )
    return (
        matches_df.groupBy("block")
        .agg(collect_list(struct("template", "containment", "common")).alias("matches"))
        .select("block", inline(F.filter("matches", is_not_subsumed)))
        .groupBy("block.row_no")
        .agg(sort_array(collect_set(notice)).alias("notices"))
    )
