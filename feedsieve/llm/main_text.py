"""Main text extraction from web pages using a conditional random field (CRF) over leaf blocks.

Block features cover ancestor tags and zones, text statistics, and position relative to the page's
headline and highest-scoring container. All features are language-independent. Transitions depend on
how close two blocks are in the DOM tree, so a one-word paragraph is labelled with its article, and
a long user comment with the other comments.
"""

from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedsieve.llm.batches import Columns, with_text_columns
from feedsieve.llm.crf import CRFModel, ChainItem, fit_crf
from feedsieve.llm.html_blocks import CONTENT_ZONES, Block, Element, extract_leaf_blocks
from feedsieve.llm.sampling import SampleLimits, sample_rows
from feedsieve.llm.words import decode_texts

TRAINING_SAMPLE = SampleLimits(rows=2_000, text_bytes=32 * 2**20)

_SIBLINGS, _COUSINS, _STRANGERS = _LINKS = range(3)
_SENTENCE_TERMINATORS = frozenset('.!?…。！？؟।"”»')


def train_extractor(
    labelled_df: DataFrame, sample_limits: SampleLimits = TRAINING_SAMPLE
) -> CRFModel:
    """Train a CRF on a bounded sample of ``html`` and ``text`` (one main content block per line).

    Rows containing nulls are dropped and the rest are deduplicated. A model trained on no pages
    extracts nothing. The feature set is fixed, so a model has only a few hundred weights.
    """
    pages = sample_rows(labelled_df.select("html", "text"), sample_limits)
    sequences, labels = [], []
    for html, text in zip(decode_texts(pages["html"]), decode_texts(pages["text"])):
        blocks = extract_leaf_blocks(html)
        sequences.append(_extract_block_features(blocks))
        labels.append(_label_blocks(blocks, text))
    return fit_crf(sequences, labels, n_states=2, n_links=len(_LINKS))


def label_by_landmarks(
    pages: DataFrame, sample_limits: SampleLimits = TRAINING_SAMPLE
) -> DataFrame:
    """Generate weak labels for the pages in a bounded sample that have an ``<article>`` element.

    The main text is the text of that element, excluding parts marked as boilerplate.
    """
    labelled_rows = []
    for html in decode_texts(
        sample_rows(pages.select(col("html").cast("string")), sample_limits)["html"]
    ):
        lines = [
            block.text
            for block in extract_leaf_blocks(html)
            if _is_marked_as_main(block.element)
        ]
        if lines:
            labelled_rows.append((html, "\n".join(lines)))
    return pages.sparkSession.createDataFrame(labelled_rows, "html string, text string")


def extract_main_text(pages: DataFrame, model: CRFModel) -> DataFrame:
    """Add a ``text`` column with the main blocks of the full ``html``, in order, one per line.

    Also adds ``n_blocks`` (visible blocks) and ``n_main_blocks`` (extracted blocks). Null, empty
    and boilerplate-only pages produce empty text, and blocks with tied scores are dropped.
    Duplicate rows are preserved, and empty input gives empty output. Other columns pass through,
    unless they share a name with one of the three output columns.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        pages,
        lambda htmls: _extract_batch(htmls, broadcast_model.value),
        "text string, n_blocks long, n_main_blocks long",
        column="html",
    )


def _extract_batch(htmls: pa.Array, model: CRFModel) -> Columns:
    pages = [extract_leaf_blocks(html) for html in decode_texts(htmls)]
    predictions = model.decode([_extract_block_features(blocks) for blocks in pages])
    main_lines = [
        [block.text for block, is_main in zip(blocks, labels.tolist()) if is_main]
        for blocks, labels in zip(pages, predictions)
    ]
    return (
        ["\n".join(lines) for lines in main_lines],
        list(map(len, pages)),
        list(map(len, main_lines)),
    )


def _is_marked_as_main(element: Element) -> bool:
    header_zone = element.tags & {"header"}
    return "article" in element.tags and element.zones <= CONTENT_ZONES | header_zone


def _label_blocks(blocks: list[Block], text: str) -> list[int]:
    """Label blocks 1 if they match a line of ``text``, breaking ties by highest prose score."""
    line_counts = Counter(" ".join(line.split()) for line in text.split("\n"))
    labels = [0] * len(blocks)
    for i in sorted(range(len(blocks)), key=lambda i: -_prose_score(blocks[i])):
        labels[i] = int(line_counts[blocks[i].text] > 0)
        line_counts[blocks[i].text] -= 1
    return labels


def _prose_score(block: Block) -> float:
    """Return the non-link character count, heavily down-weighted in boilerplate zones."""
    return (len(block.text) - block.linked) * (
        1 if block.element.zones <= CONTENT_ZONES else 0.01
    )


def _find_container(block: Block) -> Element:
    """Return the innermost element that contains this block and at least one other."""
    element = block.element
    while element.box and element.end - element.start < 2:
        element = element.box
    return element


def _extract_block_features(blocks: list[Block]) -> list[ChainItem]:
    if not blocks:
        return []
    containers = [_find_container(block) for block in blocks]
    scores: Counter[Element] = Counter()
    for block, container in zip(blocks, containers):
        scores[container] += _prose_score(block)
    top_container = max(scores, key=scores.get)
    total_score = scores.total() or 1
    headline_indices = [
        i for i, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    headline_idx = max(
        headline_indices, key=lambda i: _prose_score(blocks[i]), default=None
    )
    central_element = (
        top_container if headline_idx is None else blocks[headline_idx].element
    )
    central_zones = (central_element.zones | top_container.zones) & CONTENT_ZONES

    items = []
    for i, (block, container) in enumerate(zip(blocks, containers)):
        element = block.element
        container_position = _relative_position(i, top_container)
        link_density_bucket = min(
            4 * block.linked // len(block.text) + (block.linked > 0), 4
        )
        headline_position = (
            "none"
            if headline_idx is None
            else _relative_position(i, containers[headline_idx])
        )
        features = [
            *_ancestor_features(
                element.tag, element.tags, element.zone, element.zones, central_zones
            ),
            f"length={min((len(block.text) // 8).bit_length(), 7)}",
            f"links={link_density_bucket}",
            f"sentence={block.text[-1] in _SENTENCE_TERMINATORS}",
            f"copyright={'©' in block.text}",
            f"share={int(4 * scores[container] / total_score)}",
            f"heaviest={container_position}",
            f"child={container is top_container}",
            f"heaviest={container_position} headline={headline_position}",
            f"headline={'none' if headline_idx is None else (i > headline_idx) - (i < headline_idx)}",
        ]
        items.append(ChainItem(features, _classify_link(containers[i - 1], container)))
    return items


@lru_cache(maxsize=4096)
def _ancestor_features(
    tag: str,
    tags: frozenset[str],
    zone: str,
    zones: frozenset[str],
    central_zones: frozenset[str],
) -> tuple[str, ...]:
    return (
        f"tag={tag}",
        f"zone={zone}",
        f"zone={zone} article={'article' in zones}",
        f"clutter={not zones <= CONTENT_ZONES}",
        *(f"under={name}" for name in sorted(tags)),
        *(f"within={name}" for name in sorted(zones)),
        *(f"outside={name}" for name in sorted(central_zones - zones)),
    )


def _relative_position(index: int, element: Element) -> str:
    return (
        "before"
        if index < element.start
        else "inside" if index < element.end else "after"
    )


def _classify_link(previous: Element, current: Element) -> int:
    if previous is current:
        return _SIBLINGS
    return (
        _COUSINS if previous.box is current or current.box is previous else _STRANGERS
    )
