"""Tests for the column functions. Email addresses and malformed values are synthetic."""

import csv
import math
import random
from difflib import SequenceMatcher
from itertools import product

from pyspark.sql.functions import lit

from feedsieve import Vocabulary
from feedsieve.functions import categories
from feedsieve.functions.identifiers import extract_customer_id, is_valid_email
from feedsieve.functions.numbers import parse_number
from feedsieve.functions.similarity import accepted_label, closest_label
from feedsieve.functions.text import (
    NULL_TOKENS,
    WHITE_SPACE,
    is_missing,
    null_if_token,
    strip,
)
from tests.builders import evaluate


def assert_cases(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(1, max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    texts = [
        "",
        *generate_all_strings(" \t\xa0\u3000\u200bà~!", 3),
        f"{WHITE_SPACE}a b{WHITE_SPACE}",
    ]
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]


def test_null_tokens_must_match_exactly(spark):
    unchanged = {text: text for text in (" NA", "na", "Null", "none", " ")}
    assert_cases(spark, null_if_token, dict.fromkeys(NULL_TOKENS) | unchanged)


def test_is_missing_matches_placeholders_ignoring_case_and_padding(spark):
    missing = dict.fromkeys([None, "", " \t", "NaN", "\xa0NONE\n", "null"], True)
    assert_cases(
        spark,
        is_missing,
        missing | dict.fromkeys([" N/A", "nul", "null null", "0"], False),
    )


def test_extract_customer_id_returns_first_match_anywhere_in_text(spark):
    variants = ["c00512", " C00512", "crm/C00512/v2", "c005128", "cc00512"]
    matched = dict.fromkeys(variants, "c00512")
    unmatched = dict.fromkeys([None, "c0051", "00512", "visitor", "c٠٠٥١٢"])
    assert_cases(
        spark, extract_customer_id, matched | unmatched | {"c1 c22222 c33333": "c22222"}
    )


def test_valid_email_requires_one_at_sign_dotted_domain_and_no_whitespace(spark):
    valid = [
        "a@b.c",
        " A@B.example\t",
        "é@ü.ß",
        "a@b..c",
        "a@...",
        "x" * 5_000 + "@b.c",
    ]
    invalid = [None, "", "a.b", "@b.c", "a@b", "a@.c", "a@b.", "a@b@c.d", "a\xa0b@c.d"]
    assert_cases(
        spark,
        is_valid_email,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_vocabularies_map_only_known_aliases(spark):
    assert_cases(
        spark,
        categories.COUNTRIES.canonical,
        {" United States": "US", "UK": "GB", "BR": None},
    )
    assert_cases(
        spark,
        categories.PLATFORMS.canonical,
        {"iPhone": "ios", "i os": None, None: None},
    )
    assert_cases(
        spark,
        categories.CURRENCIES.canonical,
        {"US $": "USD", "€": "EUR", "us\xa0$": None},
    )
    assert_cases(
        spark,
        categories.ORDER_STATUSES.canonical,
        {"Succeeded": "paid", "processing": None},
    )
    custom_vocabulary = Vocabulary({"BRL": ("R $", "real")}, ignore_spaces=True)
    assert_cases(
        spark, custom_vocabulary.canonical, {"r$": "BRL", "REAL": "BRL", "usd": None}
    )


def test_parse_number_matches_python_float(spark):
    def parse_float(text):
        try:
            return None if math.isnan(float(text)) else float(text)
        except ValueError:
            return None

    edge_cases = [
        "inf",
        "-INFINITY",
        "nan",
        "2.5f",
        "7d",
        "0x1F",
        "1,5",
        "1e999",
        "\xa012\t",
    ]
    texts = [*generate_all_strings("1_.e-+ ", 5), *edge_cases, "9" * 9_000]
    assert evaluate(spark, parse_number, texts) == [parse_float(text) for text in texts]


def test_parse_number_accepts_only_ascii_digits(spark):
    assert_cases(
        spark, parse_number, {"١٢": None, "１２": None, "ınf": None, None: None}
    )


def test_misspelled_statuses_are_corrected_at_or_above_similarity_threshold(spark):
    def correct_status(text):
        return accepted_label(closest_label(text, categories.CUSTOMER_STATUSES), 0.8)

    corrections = {
        "acti": "active",
        "nactive": "inactive",
        "deactive": "active",
        "baned": "banned",
    }
    assert_cases(
        spark, correct_status, corrections | dict.fromkeys(["ban", "enabled", "", None])
    )


def test_closest_label_scores_every_row_and_breaks_ties_by_label_order(spark):
    rng, labels = random.Random(1), ("abc", "cba")
    texts = ["".join(rng.choices("abc😀", k=rng.randint(1, 5))) for _ in range(500)]
    for text, match in zip(
        texts, evaluate(spark, lambda col: closest_label(col, labels), texts)
    ):
        scores = [SequenceMatcher(None, text, label).ratio() for label in labels]
        assert match == {"label": labels[scores[1] > scores[0]], "score": max(scores)}


def test_functions_accept_non_string_columns(spark):
    assert evaluate(spark, lambda _: parse_number(lit(12.5)), ["any"]) == [12.5]
