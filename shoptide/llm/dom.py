"""A lenient HTML parser that builds a minimal element tree for text extraction."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr"})

# Void elements (no end tag) and document-level wrapper elements.
_VOID_TAGS = frozenset(
    "area base col embed frame img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the elements it implicitly closes and the scope boundaries that prevent this.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_PARAGRAPH_SCOPE_TAGS = ("button", "noscript", "object", "svg", "template")

# Python rejects integer strings with thousands of digits, and no valid code point is this long.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Its children are elements and text with character references decoded."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    """Builds the tree in constant time per step, regardless of how deeply unclosed tags nest."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close(("p",), _PARAGRAPH_SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._open[-1])
        self._open[-1].children.append(element)
        self.elements.append(element)
        if tag not in BREAK_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close(tuple(HEADING_TAGS) if tag in HEADING_TAGS else (tag,), ())

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tags: tuple[str, ...], scope_tags: tuple[str, ...]) -> None:
        depth = max([self._depths[tag][-1] for tag in tags])
        if depth and all(self._depths[tag][-1] < depth for tag in scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()


def parse(html: str) -> list[Element]:
    """Parse HTML into a list of elements in document order. The first is the root ``body``."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    return builder.elements
