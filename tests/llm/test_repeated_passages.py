import random
from collections import Counter

import pyarrow as pa
import pytest

from feedsieve.llm import automata
from feedsieve.llm.repeated_passages import remove_repeated_passages
from feedsieve.llm.words import WHITESPACE_TABLE, Words
from feedsieve.operators.lookup import ROWS_PER_TASK_SETTING
from tests.builders import collect_rows, table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    records,
    split_on_whitespace,
    ngrams,
    with_conflicting_columns,
)


def deduplicate_by_brute_force(texts, ngram_size):
    tokenized_texts = [split_on_whitespace(text) for text in texts]
    ngram_counts = Counter(
        ngram for words in tokenized_texts for ngram in ngrams(words, ngram_size)
    )
    for words in tokenized_texts:
        starts = [
            i
            for i, ngram in enumerate(ngrams(words, ngram_size))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        yield [word for i, word in enumerate(words) if i not in removed_indices]


@pytest.mark.parametrize(("size", "alphabet"), [(8, "abcd"), (17, "aA")])
def test_matches_brute_force_on_random_repeats_and_frequent_passage(
    spark, configure, size, alphabet
):
    configure(ROWS_PER_TASK_SETTING, 5)
    rng = random.Random(size)
    frequent_passage = generate_text(0, 300).split()
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(60)]
    for doc_id in range(0, 60, 3):
        texts[doc_id] += " " + " ".join(
            frequent_passage[rng.randrange(50) : rng.randrange(200, 300)]
        )
    texts += ["x " * (size + 1), "y " * size, "p q r " * 100]
    actual = records(
        remove_repeated_passages(make_documents(spark, texts), size, shard_bytes=3_000)
    )
    expected = list(deduplicate_by_brute_force(texts, size))
    assert [split_on_whitespace(row["text"]) for row in actual] == expected
    assert [row["n_words"] - row["n_removed"] for row in actual] == list(
        map(len, expected)
    )


def test_preserves_whitespace_and_reports_removed_spans_on_edge_case_rows(spark):
    passage = generate_text(0, 35)
    short_text = generate_text(1, 34)
    duplicate_text = generate_text(2, 40)
    long_text = generate_text(3, 200_000)
    texts = [
        f" Grüße\t{passage}\n\n😀  end\n",
        f"{long_text} {passage}",
        short_text,
        short_text,
        None,
        "",
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    rows += [(6, duplicate_text, "en", "a")] * 2 + [(None, passage, "en", "a")]
    result_df = remove_repeated_passages(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert [(row["text"], row["removed"]) for row in records(result_df)] == [
        ("", [{"start": 0, "length": 35}]),
        (" Grüße\t😀  end\n", [{"start": 1, "length": 35}]),
        (f"{long_text} ", [{"start": 200_000, "length": 35}]),
        *[(text, []) for text in texts[2:]],
        *[("", [{"start": 0, "length": 40}])] * 2,
    ]


def test_handles_empty_input(spark):
    assert collect_rows(remove_repeated_passages(make_documents(spark, []))) == []


def test_multiple_automata_match_single_automaton_and_respect_text_boundaries(
    monkeypatch,
):
    words = Words.of(pa.array(["a b c d", "e a", "b c x"]), WHITESPACE_TABLE)
    passages = pa.array(["a b", "b c", "d e"])
    expected = [True, True, True, False, False, False, True, True, False]
    assert automata.flag_words_in_passages(words, passages).tolist() == expected
    monkeypatch.setattr(automata, "_AUTOMATON_BYTES", 1)
    assert automata.flag_words_in_passages(words, passages).tolist() == expected
