"""Tests for main text extraction, using synthetic HTML pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedsieve.llm.crf import CRFModel, ChainItem, fit_crf
from feedsieve.llm.html_blocks import extract_leaf_blocks
from feedsieve.llm.main_text import (
    extract_main_text,
    label_by_landmarks,
    train_extractor,
)
from tests.builders import collect_rows, table
from tests.llm.corpus import generate_text, records, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string, text string"
HTML_FRAGMENTS = [
    *"<>/=\"' &#;![]-9",
    "<p",
    "</p",
    "<h1>",
    "<article>",
    "<nav>",
    "<script>",
    "<![",
    "word",
]


def make_page(number, n_paragraphs=None):
    """Return (page ID, HTML, main text) for a synthetic page seeded by `number`."""
    rng = random.Random(number)

    def random_text(max_words):
        return generate_text(rng.randrange(10**9), rng.randint(1, max_words))

    lines = [
        random_text(8),
        *(random_text(60) for _ in range(n_paragraphs or rng.randint(1, 6))),
    ]
    advert = f'<div class="ad-slot">{random_text(20)}</div>'
    body = "".join(f"<p>{line}{advert * (rng.random() < 0.2)}" for line in lines[1:])
    boilerplate = [
        f"<nav><ul><li><a>{random_text(2)}</a><li><a>{random_text(2)}</a></ul></nav>",
        f'<div id="cookieNotice">{random_text(30)}</div>',
        f"<aside><p>{random_text(50)}</p></aside>",
        f'<section class="comments"><article><p>{random_text(90)}</p></article></section>',
        f"<form><label>{random_text(3)}</label><input></form>",
        f"<footer>&copy; {random_text(6)}</footer>",
    ]
    parts = [
        *rng.sample(boilerplate, 4),
        f"<article><h1>{lines[0]}</h1>{body}</article>",
    ]
    rng.shuffle(parts)
    return (
        number,
        f"<html><title>{lines[0]}</title><body>{''.join(parts)}",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        table(
            spark,
            PAGES_SCHEMA,
            [*map(make_page, range(80)), (1, None, "x"), make_page(1)],
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n &amp;amp;&#233;&nbsp;<b>b</b>c<br>d </p>", ["a &amp;é bc d"]),
        (
            "<div>one<p><b>two<br><p>three</b></div>four",
            ["one", "two", "three", "four"],
        ),
        ('<script>"</p>"</script><style>p{}</style><!-- c -->x</span></p>y', ["xy"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><button>c</button>d',
            ["d"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><h1>d</h2>e < f",
            ["a", "b", "c", "d", "e < f"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("a<![odd[ x ]]>b<?xml ?>c<!>d<!-->e</ f>g", ["abcdeg"]),
        (f"&#{'9' * 5_000};&#{'0' * 5_000}65;", ["\N{REPLACEMENT CHARACTER}A"]),
        ("<p>whole</p>" + "<a " * 200_000, ["whole"]),
        ("<p>whole</p>" + "<!-- <p " * 200_000, ["whole"]),
        ("""<P title="1 > 0" ID=it's>a<svg/>b<SCRIPT>"<p>"</Script >c""", ["abc"]),
        ('<p>before <span class="ad">buy this</span> after', ["before after"]),
    ],
    ids=[
        *(
            "entities",
            "unclosed",
            "invisible",
            "hidden",
            "table",
            "deep",
            "declarations",
        ),
        *(
            "long references",
            "torn tags",
            "torn comments",
            "attributes",
            "inline advert",
        ),
    ],
)
def test_extract_leaf_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


def test_zones_derive_from_tags_and_attributes_and_reset_at_main_landmark():
    html = (
        '<div class="sidebarLayout">a<main>b<div class="post has-ads">c<p id="ad_1">d'
    )
    assert [set(block.element.zones) for block in extract_leaf_blocks(html)] == [
        {"sidebar"},
        {"main"},
        {"main", "article"},
        {"main", "article", "advert"},
    ]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_yields_non_empty_normalized_blocks(html):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_leaf_blocks(html)
    )


def test_extracts_only_the_article_despite_misleading_markup(spark, model):
    lines = [generate_text(n, 30 if n else 4) for n in range(3)]
    article = f"<h1>{lines[0]}</h1><p>{lines[1]}</p><p>{lines[2]}</p>"
    boilerplate = generate_text(9, 40)
    html_pages = [
        f'<article class="post comments-open">{article}</article>',
        f'<div class="content-sidebar-wrap"><article>{article}</article><aside>{boilerplate}</aside></div>',
        f"<nav><ul><li><a>home</a></ul><article>{article}</article>",
        f'<article>{article}<div id="comments"><article><p>{boilerplate}</p></article></div></article>',
        f"<article>{article}</article><aside><article><h1>teaser</h1><p>{boilerplate * 3}</article>",
        f"<article>{article.replace('<h1>', '<h1 id=social-history>')}</article>",
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, html, None) for n, html in enumerate(html_pages)]
    )
    actual = records(extract_main_text(pages_df, model), "page_id")
    assert [row["text"] for row in actual] == ["\n".join(lines)] * len(html_pages)


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(2, 3, 3))
    model = CRFModel({str(n): n for n in range(4)}, weights, transitions)
    chains = [
        [
            ChainItem([str(rng.integers(4)), "unknown"], rng.integers(2))
            for _ in range(length)
        ]
        for length in (5, 0, 1, 6, 3)
    ]
    for chain, decoded_path in zip(chains, model.decode(chains), strict=True):
        scores = {
            path: sum(
                weights[int(item.features[0]), state]
                for item, state in zip(chain, path)
            )
            + sum(
                transitions[item.link, a, b]
                for item, a, b in zip(chain[1:], path, path[1:])
            )
            for path in product(range(3), repeat=len(chain))
        }
        assert tuple(decoded_path) == max(scores, key=scores.get)


def test_crf_learns_transitions_for_items_without_features():
    chains = [
        [ChainItem([feature], 0), ChainItem([], 0), ChainItem([], 1), ChainItem([], 0)]
        for feature in ("on", "off")
    ]
    states = [[1, 1, 0, 0], [0, 0, 1, 1]]
    assert [
        path.tolist() for path in fit_crf(chains, states, 2, 2).decode(chains)
    ] == states


def test_extracts_full_text_of_held_out_pages_regardless_of_length(spark, model):
    pages = [*map(make_page, range(100, 160)), make_page(200, n_paragraphs=5_000)]
    actual = records(
        extract_main_text(table(spark, PAGES_SCHEMA, pages), model), "page_id"
    )
    assert [row["text"] for row in actual] == [text for _, _, text in pages]


def test_labels_only_pages_with_landmarks(spark):
    landmark_pages = list(map(make_page, range(10)))
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [*landmark_pages, (10, "<p>no landmark", None), (11, None, None)],
    )
    assert collect_rows(label_by_landmarks(pages_df)) == sorted(
        row[1:] for row in landmark_pages
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    _, html, text = make_page(500)
    rows = [(0, None, "x"), (1, "", "x"), (2, "<nav><a>home</a></nav>", "x")]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows + [(None, html, None)] * 2)
    )
    assert collect_rows(
        extract_main_text(pages_df, model), "page_id", "text", "row"
    ) == [
        *[(None, text, "theirs")] * 2,
        *[(page_id, "", "theirs") for page_id in range(3)],
    ]
    assert collect_rows(extract_main_text(pages_df.limit(0), model)) == []
    untrained_model = train_extractor(label_by_landmarks(pages_df.limit(0)))
    assert set(collect_rows(extract_main_text(pages_df, untrained_model), "text")) == {
        ("",)
    }
