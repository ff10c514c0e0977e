"""Parse an HTML page into a layout (a tree of block elements) and its text blocks.

A layout is serialized as one element per line in document order: depth, tag and class/id/role
words. Elements without text are omitted, and consecutive siblings with the same structure are
collapsed into one. Pages that share a template therefore have the same layout at any length.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that delimit a text block. All others are treated as inline.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
# Elements whose content is not readable text.
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADINGS, HEADINGS)
# Without a class or id, siblings with these tags are usually page regions rather than list items.
REGION_TAGS = frozenset("div section table td tr".split())

WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# References this long can exceed Python's integer parsing limit and are not real characters anyway.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


class Block(NamedTuple):
    """A text block, with the index of its layout node and its number of link characters."""

    node: int
    text: str
    link_chars: int


@dataclass(eq=False)
class Node:
    """A layout node. ``number`` is its line index and ``end`` the exclusive end of its subtree."""

    number: int
    tag: str
    words: frozenset[str]
    end: int = 0
    children: list["Node"] = field(default_factory=list)


def parse_page(html: str) -> tuple[str, list[Block]]:
    """Return a page's layout and text blocks, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.finish()


def parse_layout(layout: str) -> list[Node]:
    """Parse a serialized layout into nodes in document order, starting with the root."""
    nodes, path = [], []
    for index, line in enumerate(layout.splitlines()):
        depth, tag, *words = line.split(" ")
        nodes.append(Node(index, tag, frozenset(words)))
        for closed_node in path[int(depth) :]:
            closed_node.end = index
        path[int(depth) :] = [nodes[-1]]
        if len(path) > 1:
            path[-2].children.append(nodes[-1])
    for closed_node in path:
        closed_node.end = len(nodes)
    return nodes


@dataclass(eq=False)
class _Element:
    """A parsed element, with its children in the layout and its line offset from its parent.

    Elements whose subtrees serialize identically share the same ``shape`` id.
    """

    tag: str
    parent: "_Element | None" = None
    words: str = ""
    is_silent: bool = False
    has_text: bool = False
    children: list["_Element"] = field(default_factory=list)
    shape: int = 0
    n_lines: int = 1
    line: int = 0

    def layout(self) -> str:
        lines, stack = [], [(0, self)]
        while stack:
            depth, element = stack.pop()
            lines.append(f"{depth} {element.tag}{element.words}\n")
            stack += [(depth + 1, child) for child in reversed(element.children)]
        return "".join(lines)


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element("body")]
        self._open_tags: Counter[str] = Counter()
        self._shapes: dict[tuple, int] = {}
        self._elements: list[_Element] = []
        self._blocks: list[tuple[_Element, str, int]] = []
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attr_map or bool(
            HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_element()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._in_link = "href" in attr_map
        is_ignored = tag in IGNORED_TAGS or (is_hidden and tag not in ("html", "body"))
        if (tag in BLOCK_TAGS or is_ignored) and tag not in VOID_TAGS:
            attr_text = " ".join(
                attr_map.get(name, "") for name in ("class", "id", "role")
            )
            words = "".join(
                sorted({f" {word.lower()}" for word in WORD_PATTERN.findall(attr_text)})
            )
            parent = self._open[-1]
            self._open.append(
                _Element(tag, parent, words, is_ignored or parent.is_silent)
            )
            self._open_tags[tag] += 1
            self._elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        target = None
        if self._open_tags.get(tag):
            target = next(
                element for element in reversed(self._open) if element.tag == tag
            )
        # Close any ignored elements left open inside the target first, to preserve its own text.
        while target and self._open[-1] is not target and self._open[-1].is_silent:
            self._close_element()
        if tag in BLOCK_TAGS:
            self._end_block()
        while target and self._close_element() is not target:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> tuple[str, list[Block]]:
        """Close any open elements, assign line numbers, and return the layout and text blocks."""
        while len(self._open) > 1:
            self._end_block()
            self._close_element()
        self._end_block()
        for element in self._elements:
            element.line += element.parent.line
        blocks = [
            Block(element.line, text, link_chars)
            for element, text, link_chars in self._blocks
        ]
        return self._open[0].layout(), blocks

    def _end_block(self) -> None:
        element = self._open[-1]
        if self._pieces and not element.is_silent:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append((element, text, min(self._link_chars, len(text))))
                element.has_text, self._in_link = True, False
            self._pieces, self._link_chars = [], 0

    def _close_element(self) -> _Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.has_text:
            parent = self._open[-1]
            shape = (
                element.tag,
                element.words,
                *[child.shape for child in element.children],
            )
            element.shape = self._shapes.setdefault(shape, len(self._shapes))
            is_region = element.tag in REGION_TAGS and not element.words
            if (
                is_region
                or not parent.children
                or parent.children[-1].shape != element.shape
            ):
                parent.children.append(element)
                parent.n_lines += element.n_lines
            parent.has_text, element.line = True, parent.n_lines - element.n_lines
        return element
