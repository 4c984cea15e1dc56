"""Single-pass HTML tokenizer that tolerates malformed markup.

The standard library's parser raises an error on some declarations and takes quadratic time on
unterminated tags. In a crawl, one such page would fail or stall the whole job.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# As in a browser, unterminated markup consumes the rest of the page, which avoids backtracking.
_MARKUP = re.compile(
    r"""
    <(?P<closes>/?)(?P<name>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_END_OF_RAW_TEXT = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in ("script", "style", "textarea")
}
# Truncate to eight digits: that already exceeds the Unicode range, and Python's int conversion
# rejects strings with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Tag(NamedTuple):
    """An HTML start or end tag, with lowercase tag and attribute names."""

    name: str
    closes: bool
    attributes: dict[str, str]


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield tags and entity-decoded text in document order.

    Skips comments, declarations and the contents of ``script``, ``style`` and ``textarea``
    elements. A self-closing tag yields a start tag followed by an end tag.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        if pos < match.start():
            yield _decode_entities(html[pos : match.start()])
        pos, (closing_slash, name, attributes) = match.end(), match.groups()
        if not name:
            continue
        name = name.lower()
        if not closing_slash:
            attr_matches = reversed(_ATTRIBUTE.findall(attributes))
            yield Tag(
                name,
                False,
                {key.lower(): "".join(value) for key, *value in attr_matches},
            )
        if closing_slash or _is_self_closing(attributes):
            yield Tag(name, True, {})
        elif name in _END_OF_RAW_TEXT:
            pos = _END_OF_RAW_TEXT[name].search(html, pos).start()
    yield _decode_entities(html[pos:])


def _is_self_closing(attributes: str) -> bool:
    """Check for a trailing slash, ignoring one that ends an unquoted value like ``href=/news/``."""
    return attributes.endswith("/") and attributes[-2:-1] in "\"' \t\r\n"


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
