import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsieve.llm.decontamination import (
    SearchSizeLimits,
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from feedsieve.llm.suffix_array import SuffixArray
from feedsieve.llm.words import WHITESPACE_TABLE, Words
from tests.builders import collect_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    tokenize,
    generate_text,
    records,
    with_conflicting_columns,
)

TINY_SEARCH_SIZES = SearchSizeLimits(shard_bytes=2_000, block_bytes=400)


def make_benchmark(spark, *items):
    return table(spark, "item_id long, text string", items)


@pytest.fixture(scope="module")
def repetitive():
    """Generate documents and benchmark items from a three-word vocabulary so matches overlap."""
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "B,", "é"], k=rng.randrange(30))) for _ in range(40)
    ]
    items = [
        " ".join(rng.choices("Abé", k=size)) for size in (0, 2, 3, 4, 9, 9, 14, 20)
    ]
    return texts, [*items, "a a a a a a a unseen a"]


def find_common_spans(text, item):
    words, item = tokenize(text), tokenize(item)
    for start in range(len(words)):
        for item_start in range(len(item)):
            is_maximal = (
                0 in (start, item_start) or words[start - 1] != item[item_start - 1]
            )
            length = len(commonprefix([words[start:], item[item_start:]]))
            yield start, length, item_start, is_maximal


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), max_size=25).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_suffixes_are_sorted(texts):
    index = SuffixArray(Words.of(pa.array(texts), WHITESPACE_TABLE))
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_matches_equal_brute_force_across_shards_and_blocks(spark, repetitive):
    texts, items = repetitive
    result_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, *enumerate(items)),
        window=4,
        sizes=TINY_SEARCH_SIZES,
    )
    for text, row in zip(texts, records(result_df), strict=True):
        expected = sorted(
            (start, length, str(item_id), item_start)
            for item_id, item in enumerate(items)
            for start, length, item_start, is_maximal in find_common_spans(text, item)
            if is_maximal and length >= min(4, len(tokenize(item)))
        )
        assert [tuple(match.values()) for match in row["matches"]] == expected
        assert row["n_hit"] == len(
            {s + offset for s, length, *_ in expected for offset in range(length)}
        )


def test_finds_longest_match_per_suffix_across_shards(spark, repetitive):
    texts, items = repetitive
    result_df = find_longest_matches(
        make_documents(spark, texts),
        make_benchmark(spark, *enumerate(items)),
        TINY_SEARCH_SIZES,
    )
    spans = {
        (str(item_id), item_start, length, doc_id, start)
        for item_id, item in enumerate(items)
        for doc_id, text in enumerate(texts)
        for start, length, item_start, _ in find_common_spans(text, item)
        if length
    }
    max_lengths = {span[:2]: span[2] for span in sorted(spans)}
    rows = collect_rows(result_df)
    assert {row[:2]: row[2] for row in rows} == max_lengths and set(rows) <= spans


def test_contamination_requires_five_percent_overlap_and_full_ngram_match(spark):
    item = generate_text(0, 13)
    twelve_words, last_word = item.rsplit(" ", 1)
    texts = [
        f"{generate_text(1, 247)} {item.upper()}",
        f"{generate_text(2, 248)} {item}",
        twelve_words,
        last_word,
        f"{generate_text(3, 300_000)} {item}",
    ]
    result_df = find_contamination(
        make_documents(spark, texts).coalesce(1), make_benchmark(spark, (7, item))
    )
    assert [(row["n_hit"], row["contaminated"]) for row in records(result_df)] == [
        (13, True),
        (13, False),
        (0, False),
        (0, False),
        (13, False),
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    benchmark_df = make_benchmark(
        spark, *[(1, "two words")] * 2, (None, "lone"), (2, None), (3, "?")
    )
    rows = [(0, None, None, None), (1, "", "en", "a"), (None, "Lone", None, "a")]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows + [(2, "two, words", "en", "a")] * 2)
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert collect_rows(result_df, "doc_id", "n_words", "matches.item_id", "found") == [
        (None, 1, [None], "theirs"),
        (0, 0, [], "theirs"),
        (1, 0, [], "theirs"),
        *[(2, 2, ["1"], "theirs")] * 2,
    ]
    assert collect_rows(decontaminate(docs_df, benchmark_df)) == collect_rows(
        docs_df.filter("doc_id < 2")
    )


def test_handles_empty_input(spark):
    docs_df = make_documents(spark, ["some text"])
    benchmark_df = make_benchmark(spark, (1, "some text"))
    assert collect_rows(decontaminate(docs_df, benchmark_df.limit(0))) == collect_rows(
        docs_df
    )
    assert collect_rows(find_contamination(docs_df.limit(0), benchmark_df)) == []
    assert collect_rows(find_longest_matches(docs_df, benchmark_df.limit(0))) == []
