"""A lenient HTML parser that keeps only block elements and the text between their tags."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table td th tr ul""".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Text nested beyond this depth is attached to the deepest open element, as in browsers.
MAX_DEPTH = 120
# Sentinel added to ``Element.names`` for hidden elements.
HIDDEN_MARKER = "(hidden)"


class Block(NamedTuple):
    """A text block with its position in document order and its count of non-link characters."""

    place: int
    text: str
    unlinked: int


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``names`` are the words in its class, id and role, without digits.

    ``labels`` are its full class names and roles.
    """

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    labels: frozenset[str] = frozenset()

    def descendants(self) -> Iterator[Element]:
        """Yield this element and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += reversed(element.children)


def parse_html(html: str | None) -> Element:
    """Parse a page into an element tree, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    # Treat marked sections as comments, as browsers do; the standard parser may reject them.
    parser.feed((html or "").replace("<![", "<!_"))
    parser.close()
    parser.end_block()
    return parser.open[0]


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("body")]
        self.pieces: list[str] = []
        self.linked = self.places = 0
        self.in_link = False
        self.unread: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread:
            if tag == self.unread[0] or tag in BLOCK_TAGS:
                self.unread.append(tag)
        elif tag in BLOCK_TAGS:
            self.end_block()
            self._end_implied(tag)
            if len(self.open) < MAX_DEPTH:
                element = Element(
                    tag, _extract_names(attrs), labels=_extract_labels(attrs)
                )
                self.open[-1].children.append(element)
                self.open.append(element)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in IGNORED_TAGS or (tag in ("a", "span") and _is_hidden(attrs)):
            self.unread.append(tag)
        elif tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.unread:
            while self.unread.pop() != tag:
                pass
        elif tag in BLOCK_TAGS:
            # Closing a block also closes any unclosed elements inside it.
            self.end_block()
            self.in_link, self.unread = False, []
            self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.in_link else 0

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary to the innermost open element."""
        if text := " ".join("".join(self.pieces).split()):
            self.places += 1
            self.open[-1].blocks.append(
                Block(self.places, text, max(len(text) - self.linked, 0))
            )
        self.pieces, self.linked = [], 0

    def _end_implied(self, tag: str) -> None:
        if self.open[-1].tag == "p" or self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        if tag in IMPLIED_END_TAGS:
            self._end(*IMPLIED_END_TAGS[tag])

    def _end(self, tags: set[str], scope_tags: set[str] = frozenset()) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in scope_tags:
                return


def _extract_names(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    if not attrs:
        return frozenset()
    values = " ".join(
        value or "" for name, value in attrs if name in ("class", "id", "role")
    )
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", values)
    }
    return frozenset(words | {HIDDEN_MARKER} if _is_hidden(attrs) else words)


def _extract_labels(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    values = " ".join(value or "" for name, value in attrs if name in ("class", "role"))
    return frozenset(values.lower().split())


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and re.search(r"display\s*:\s*none", value or ""))
        for name, value in attrs
    )
