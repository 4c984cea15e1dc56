"""Split an HTML page into leaf blocks: the runs of text between block element boundaries."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, compress

from feedsieve.llm.markup import tokenize_html

# Tags grouped by their effect on the text, following the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tags, roles, classes and ids that identify page zones. If an element matches
# several zones, the first one listed takes precedence.
_ZONE_KEYWORDS = {
    "comments": "comment comments commentlist reply replies discussion disqus responses feedback",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog disclaimer paywall",
    "form": "form newsletter subscribe signup login search",
    "links": "share sharing social related recommended popular trending tags pagination pager",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toolbar skip",
    "sidebar": "aside sidebar side widget rail complementary",
    "footer": "footer foot contentinfo copyright colophon legal",
    "header": "header masthead topbar banner logo",
    "article": "article post entry story",
    "main": "main content",
}
CONTENT_ZONES = frozenset({"article", "main"})

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled|free)(?!\S))"
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the context inherited from its ancestors.

    ``box`` is the nearest block-level ancestor, and ``named`` is the zone inferred from the
    element's own tag and attributes. ``tags`` and ``zones`` cover the element and all its
    ancestors, and ``zone`` is the innermost zone. The element spans ``blocks[start:end]``.
    """

    tag: str
    box: "Element | None" = None
    named: str | None = None
    is_main: bool = False
    hidden: bool = False
    start: int = 0
    end: int = 0
    tags: frozenset[str] = frozenset()
    zones: frozenset[str] = frozenset()
    zone: str = "none"


@dataclass(slots=True)
class Block:
    """A leaf block: its text, the number of characters inside links, and its block element."""

    text: str
    linked: int
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Unclosed, unmatched and malformed tags are tolerated. ``<br>`` is whitespace within its block.
    """
    parser = _BlockParser()
    for token in tokenize_html(html.removeprefix("\N{BYTE ORDER MARK}")):
        if isinstance(token, str):
            parser.add_text(token)
        elif token.closes:
            parser.end(token.name)
        else:
            parser.begin(token.name, token.attributes)
    parser.close()
    _propagate_tags_and_zones(parser.boxes)
    if article := _find_article_in_boilerplate(parser.boxes, parser.blocks):
        _clear_boilerplate_zones(article)
        _propagate_tags_and_zones(parser.boxes)
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.boxes: list[Element] = []
        self._open = [Element("body")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def begin(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                unclosed := self._box().tag
            ) == "p" or unclosed in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(unclosed)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        # Ignore heading ids: they are usually slugs of the heading text, unrelated to the layout.
        role = attributes.get("role")
        html_id = None if tag in _HEADING_TAGS else attributes.get("id")
        zone = _classify_zone(tag, role, html_id, attributes.get("class"))
        hidden = (
            self._open[-1].hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        element = Element(
            tag, self._box(), zone, "main" in (tag, role), hidden, len(self.blocks)
        )
        if tag in _BLOCK_TAGS:
            self.boxes.append(element)
        elif zone == "advert":
            # Hide inline ads, since they cannot be classified separately from the surrounding text.
            element.hidden = True
        self._open.append(element)
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._box().tag in _HEADING_TAGS:
            tag = self._box().tag
        # A misnested inline end tag does not close the visible blocks opened inside its element.
        closes_blocks = tag in _BLOCK_TAGS or self._open[-1].hidden
        depth = self._open_tags[tag]
        while 0 < depth == self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                if not closes_blocks:
                    return
                self._end_block()
            element = self._open.pop()
            element.end = len(self.blocks)
            self._open_tags[element.tag] -= 1

    def add_text(self, text: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(text)
            if self._open_tags["a"]:
                self._linked += len(text.strip())

    def close(self) -> None:
        self._end_block()
        for element in self._open:
            element.end = len(self.blocks)

    def _box(self) -> Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in _BLOCK_TAGS else innermost.box or innermost

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._linked, len(text)), self._box())
                )
            self._pieces, self._linked = [], 0


def _propagate_tags_and_zones(elements: list[Element]) -> None:
    """Propagate tags and zones to descendants. A comments zone overrides nested zone keywords."""
    for element in elements:
        parent, own_zone = element.box, element.named
        element.tags = parent.tags | {element.tag}
        if element.is_main:
            # An explicit main tag or role overrides a wrapper with a name like ``sidebar-layout``.
            element.zone, element.zones = "main", frozenset({"main"})
        elif own_zone and parent.zone != "comments":
            element.zone, element.zones = own_zone, parent.zones | {own_zone}
        else:
            element.zone, element.zones = parent.zone, parent.zones


def _find_article_in_boilerplate(
    elements: list[Element], blocks: list[Block]
) -> Element | None:
    """Find an article misclassified as boilerplate because of a wrapper or an unclosed tag.

    Applies only when there is no ``h1`` outside boilerplate. The article must contain an ``h1`` and
    more non-link text than all non-boilerplate blocks combined.
    """
    is_content = [block.element.zones <= CONTENT_ZONES for block in blocks]
    is_h1 = [block.element.tag == "h1" for block in blocks]
    if any(compress(is_h1, is_content)):
        return None
    lengths = [len(block.text) - block.linked for block in blocks]
    cum_length, cum_h1 = (
        list(accumulate(values, initial=0)) for values in (lengths, is_h1)
    )
    article_lengths = {
        element: cum_length[element.end] - cum_length[element.start]
        for element in elements
        if "article" in (element.tag, element.named)
        and cum_h1[element.end] > cum_h1[element.start]
    }
    longest = max(article_lengths, key=article_lengths.get, default=None)
    return (
        longest
        if article_lengths.get(longest, 0) > sum(compress(lengths, is_content))
        else None
    )


def _clear_boilerplate_zones(article: Element) -> None:
    """Mark the element as an article and clear boilerplate zones from its ancestors."""
    article.named, ancestor = "article", article
    while ancestor := ancestor.box:
        if ancestor.named not in CONTENT_ZONES:
            ancestor.named = None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attributes.get("style") or ""))
    )


@lru_cache(maxsize=4096)
def _classify_zone(*names: str | None) -> str | None:
    """Return the first zone matching ``names``, ignoring state classes such as ``has-sidebar``."""
    filtered_names = _STATE_CLASS.sub("", " ".join(filter(None, names)))
    words = {word.lower() for word in _NAME_WORD.findall(filtered_names)}
    return next(
        (
            zone
            for zone, keywords in _ZONE_KEYWORDS.items()
            if words & set(keywords.split())
        ),
        None,
    )
