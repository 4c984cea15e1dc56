import random

import pytest

from feedsieve.llm.containment import containment_join, collect_vocabulary
from feedsieve.llm.licenses import PARAGRAPH_SEPARATOR, scan_licenses
from tests.builders import collect_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    records,
    with_conflicting_columns,
)


@pytest.mark.parametrize("least_percent", [50, 80, 100])
def test_containment_join_returns_each_matching_pair_once(spark, least_percent):
    rng = random.Random(least_percent)

    def sample_tokens(size_limit):
        return {
            f"t{int(rng.expovariate(0.2))}" for _ in range(rng.randrange(size_limit))
        }

    templates = [sample_tokens(14) for _ in range(25)]
    blocks = [
        sample_tokens(40) & set(collect_vocabulary(templates)) for _ in range(300)
    ]
    blocks_df = table(
        spark, "block int, tokens array<string>", enumerate(map(sorted, blocks))
    )
    result_df = containment_join(blocks_df, templates, least_percent)
    assert collect_rows(result_df, "block", "template", "containment") == [
        (
            block_id,
            template_id,
            len(block_tokens & template_tokens) / len(template_tokens),
        )
        for block_id, block_tokens in enumerate(blocks)
        for template_id, template_tokens in enumerate(templates)
        if template_tokens
        and 100 * len(block_tokens & template_tokens)
        >= least_percent * len(template_tokens)
    ]


def test_matches_phrases_across_lines_and_templates_within_a_line(spark):
    texts = [
        "Ça: CC-BY; all\nRights reserved. cc cc by",
        "intro\nThis is free, unencumbered software, hereby released to the public domain.",
        "MIT\nunder the License",
        "Licensed under the GNU General Public License.",
    ]
    phrase_row, reworded_row, multiline_row, gpl_row = records(
        scan_licenses(make_documents(spark, texts))
    )
    assert [tuple(match.values()) for match in phrase_row["places"]] == [
        (1, "cc-by"),
        (3, "reserved"),
        (7, "cc-by"),
    ]
    assert (phrase_row["n_words"], phrase_row["score"]) == (9, 1)
    assert phrase_row["labels"] == ["cc-by", "reserved"]
    assert reworded_row["notices"] == [
        {"block": 1, "label": "unlicense", "containment": 9 / 11}
    ]
    assert (multiline_row["labels"], multiline_row["score"], gpl_row["labels"]) == (
        [],
        0,
        ["gpl"],
    )


def test_keeps_match_at_threshold_unless_superseded_by_better_match(spark):
    templates = [
        ("red", "free under the red licence"),
        ("blue", "free under the blue licence"),
    ]
    docs_df = make_documents(
        spark, ["free under the\nred licence", "free under the licence"]
    )
    result_df = scan_licenses(
        docs_df, phrases=[], templates=templates, block_break=PARAGRAPH_SEPARATOR
    )
    assert collect_rows(result_df, "doc_id", "labels", "score") == [
        (0, ["red"], 1),
        (1, ["blue", "red"], 0.8),
    ]


def test_handles_null_empty_duplicate_and_long_documents(spark):
    long_text = f"{generate_text(0, 200_000)} all rights reserved"
    rows = [(0, None, None, None), (1, "", "en", "a"), (2, long_text, "en", "a")]
    rows += [(None, "Released under the MIT License.", None, "a")] * 2
    result_df = scan_licenses(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert collect_rows(result_df, "doc_id", "n_words", "places.word", "labels") == [
        *[(None, 5, [], ["mit"])] * 2,
        (0, 0, [], []),
        (1, 0, [], []),
        (2, 200_003, [200_000], ["reserved"]),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(scan_licenses(make_documents(spark, []))) == []
