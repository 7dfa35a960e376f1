"""Lenient HTML parser that builds a tree of block elements with lines of text as leaves."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Page-specific numbers in names such as "post-1017" would prevent alignment across pages.
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}|(?<=post-)\d+|(?<=page-)\d+")
# Python rejects integer strings with thousands of digits; eight already exceed any code point.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML element categories.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption section".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    FLOW_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "main article div center address hgroup details summary fieldset".split()
    )
    | frozenset("table thead tbody tfoot tr td th".split())
)
_NON_TEXT_TAGS = frozenset(
    "button select svg canvas template object audio video".split()
)
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Elements with optional end tags: start tag -> (open tags it closes, tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related
    notice alert cookie cookies consent popup modal dialog newsletter subscribe signup login search
    ad ads advert adverts advertisement sponsor sponsored promo share social
    comment comments reply replies respond discussion
    """.split())


class Element(NamedTuple):
    """A parsed start tag. Elements from different pages can be aligned if they are equal."""

    tag: str
    name: str = ""
    is_furniture: bool = False
    is_hidden: bool = False


TEXT_ELEMENT = Element("#text")


@dataclass(slots=True, eq=False)
class Node:
    """An element with its children, or a line of text with its position in the page."""

    element: Element
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0
    position: int = 0

    def descendants(self) -> Iterator[Node]:
        for child in self.children:
            yield child
            if child.children:
                yield from child.descendants()


def parse_html(html: str) -> Node:
    """Parse visible content into a tree, decoding character references and collapsing whitespace."""
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            builder.add_text(html[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(
                _parse_element(tag, "" if tag == "a" else attributes),
                attributes[-1:] == "/",
            )
    builder.add_text(html[offset:])
    builder.end_line()
    return builder.root


@lru_cache(maxsize=1024)
def _parse_element(tag: str, attributes: str) -> Element:
    tag = tag.lower()
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(names)})
    return Element(
        tag,
        _SERIAL_NUMBER_PATTERN.sub(
            "", attrs.get("class") or attrs.get("id") or attrs.get("role", "")
        ),
        is_furniture=tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words),
        is_hidden=tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
    )


class _TreeBuilder:
    """Stack-based tree builder. Inline elements create no nodes, but can hide their text."""

    def __init__(self) -> None:
        self.root = Node(Element("body"))
        self._open = [self.root]
        self._hiding_tag, self._hiding_depth, self._hidden_in = "", 0, self.root
        self._in_link = False
        self._pieces: list[str] = []
        self._linked_chars = self._lines = 0

    def add_text(self, raw_text: str) -> None:
        if not self._hiding_depth:
            self._pieces.append(
                unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw_text))
            )
            if self._in_link:
                self._linked_chars += len(self._pieces[-1].strip())

    def end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            linked_chars = min(self._linked_chars, len(text))
            self._open[-1].children.append(
                Node(TEXT_ELEMENT, [], text, linked_chars, self._lines)
            )
            self._lines += 1
        self._pieces, self._linked_chars = [], 0

    def start(self, element: Element, is_self_closing: bool) -> None:
        tag = element.tag
        if tag in _BLOCK_TAGS:
            self._start_block(element)
        elif tag == "a":
            self._in_link = not is_self_closing
        elif tag in ("br", "hr"):
            self.end_line()
        elif is_self_closing or tag in _IGNORED_TAGS:
            return
        elif self._hiding_depth:
            self._hiding_depth += tag == self._hiding_tag
        elif element.is_hidden:
            self._hiding_tag, self._hiding_depth, self._hidden_in = (
                tag,
                1,
                self._open[-1],
            )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            self._close({tag}, within=())
        elif tag == "a":
            self._in_link = False
        elif self._hiding_depth and tag == self._hiding_tag:
            self._hiding_depth -= 1

    def _start_block(self, element: Element) -> None:
        self.end_line()
        if self._open[-1].element.tag == "p":
            self._close({"p"}, within=())
        if element.tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[element.tag])
        # As in browsers, elements past the depth limit become siblings of their parent. No text is lost.
        del self._open[_MAX_DEPTH:]
        node = Node(element)
        if not element.is_hidden:
            self._open[-1].children.append(node)
        self._open.append(node)

    def _close(self, tags: set[str], within: Container[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].element.tag
            if tag in tags:
                if self._hiding_depth and self._hidden_in in self._open[depth:]:
                    self._hiding_depth = 0
                del self._open[depth:]
            if tag in tags or tag in within:
                return
