import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsieve.llm import ngrams
from feedsieve.llm.batches import iter_slices
from feedsieve.llm.optimize import minimize
from feedsieve.llm.sampling import SampleLimits, sample_labelled
from feedsieve.llm.words import (
    WHITESPACE_TABLE,
    LOWER_ALPHANUMERIC_TABLE,
    Words,
    encode_composite_keys,
)
from tests.builders import table
from tests.llm.corpus import (
    make_documents,
    tokenize,
    generate_text,
    split_on_whitespace,
)

TEXTS = st.lists(
    st.none() | st.text("aB1 \t\n\x0b\x00\x1c\xa0,_É😀", max_size=12), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    for byte_table, tokenizer in (
        (WHITESPACE_TABLE, split_on_whitespace),
        (LOWER_ALPHANUMERIC_TABLE, tokenize),
    ):
        words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], byte_table)
        joined = words.joined(np.arange(len(words)), words.counts).to_pylist()
        assert joined == [" ".join(tokenizer(text)) for text in texts]


@settings(database=None, deadline=None)
@given(TEXTS, st.text(max_size=8))
def test_ngrams_are_independent_of_other_texts_in_batch(other_texts, text):
    def vectorize_last_text(texts):
        terms = ngrams.character_ngrams(
            *ngrams.to_code_points(pa.array(texts, pa.string())), 4
        )
        return ngrams.sqrt_term_frequencies(terms, len(texts), 8).dense()[-1]

    assert np.array_equal(
        vectorize_last_text([*other_texts, text]), vectorize_last_text([text])
    )


def test_composite_keys_preserve_uniqueness_and_order_beyond_64_bits():
    columns = np.random.default_rng(0).choice([0, 5, 2**40], (4, 200))
    keys = encode_composite_keys(*columns)
    assert len(set(keys)) == len(set(zip(*columns)))
    assert list(zip(*columns[:, np.argsort(keys)])) == sorted(zip(*columns))


def test_slices_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["a", None, "x" * 5_000, "b", "c"])
    assert list(iter_slices(texts, 4_000)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_slices(texts[:0])) == []


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    solution = minimize(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3), 50
    )
    assert np.allclose(solution, 2, atol=1e-3)


def test_sampling_respects_both_limits_and_deduplicates_texts(spark):
    texts = (
        [generate_text(n, 20) for n in range(30)]
        + ["copy"] * 30
        + [generate_text(99, 5_000), None]
    )
    labels_df = table(
        spark, "doc_id long, quality int", ((n, int(n < 30)) for n in range(62))
    )
    docs_df = make_documents(spark, texts)
    sampled_texts, sampled_labels = sample_labelled(
        docs_df, labels_df, "quality", SampleLimits(100, 10_000)
    )
    assert sorted(zip(sampled_texts.to_pylist(), sampled_labels)) == sorted(
        zip(texts[:31], [1] * 30 + [0])
    )
    assert (
        len(sample_labelled(docs_df, labels_df, "quality", SampleLimits(7, 2**20))[0])
        == 7
    )
