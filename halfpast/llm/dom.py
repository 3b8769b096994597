"""Parse HTML into a tree of block elements, with visible text runs as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how browsers render or close them. All others are treated as inline.
_TEXT_BLOCKS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th".split()
)
_BLOCKS = _TEXT_BLOCKS | frozenset(
    "address article aside blockquote br center details dialog dir div dl fieldset figure footer "
    "form header hgroup hr legend main menu nav ol search section table tbody td tfoot thead tr "
    "ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "annotation annotation-xml audio button canvas datalist iframe noembed noframes noscript "
    "object script select style svg template textarea title video".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_LINE_BREAKS = frozenset({"br", "hr"})
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Start tag -> (elements it implicitly closes, containers that prevent this if opened after them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Modifier classes, such as "tag-cookies", describe an element's topic or state, not its role.
_MODIFIER = re.compile(
    r"(category|tag|topic|has|no|with|without)[-_]|.*-(open|closed)$", re.I
)

# Character references with thousands of digits exceed Python's integer conversion limit.
_PADDED_REFERENCE = re.compile(r"&#0+(?=[0-9])")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """A block element with its attribute tokens, or a run of ``text`` within a block."""

    parent: int
    tag: str
    tokens: tuple[str, ...] = ()
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, parents before children. Node 0 is the root.

    Character references are decoded and whitespace is collapsed. A block element or a line break
    ends a text run. Missing end tags are implied, unmatched ones are ignored, and nesting depth is
    unlimited.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("�", _PADDED_REFERENCE.sub("&#", html)))
    builder.close()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state inherited by the text inside it."""

    tag: str
    block: int
    hidden: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, "body")]
        self._stack = [_OpenElement("body", 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            return
        is_block = tag in _BLOCKS or ("-" in tag and self._is_between_blocks(tag))
        if is_block and not self._stack[-1].hidden:
            self._end_text()
        if tag in _LINE_BREAKS:
            return
        if is_block:
            self._imply_ends(tag)
        _, block, hidden, in_link = self._stack[-1]
        hidden = (
            hidden
            or tag in _NON_TEXT_TAGS
            or any(_is_hidden_attribute(*attribute) for attribute in attrs)
        )
        if is_block and not hidden:
            if tag not in _BLOCKS:
                attrs = [*attrs, ("class", tag)]
            self.nodes.append(Node(block, tag, _tokens(attrs) if attrs else ()))
            block = len(self.nodes) - 1
        self._places[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, block, hidden, in_link or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(_HEADINGS if tag in _HEADINGS else (tag,))
        # A misnested inline end tag must not close a block opened inside that element.
        block = self._stack[depth].block
        parent_block = self._stack[depth - 1].block
        is_inline = block == parent_block and not self._stack[depth].hidden
        if depth and not (is_inline and block != self._stack[-1].block):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data) * self._stack[-1].linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; older versions of the parser fail on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_text()

    def _is_between_blocks(self, tag: str) -> bool:
        """Return whether a custom element is outside running text and should count as a block."""
        in_text_block = self.nodes[self._stack[-1].block].tag in _TEXT_BLOCKS
        return not (
            in_text_block or tag in _NON_TEXT_TAGS or any(map(str.strip, self._pieces))
        )

    def _imply_ends(self, tag: str) -> None:
        paragraph_depth = self._innermost(("p",))
        if (
            paragraph_depth
            and self._stack[paragraph_depth].hidden == self._stack[-1].hidden
        ):
            self._close(paragraph_depth)
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, container_depth = map(
                self._innermost, _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > container_depth:
                self._close(sibling_depth)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        max_depth = 0
        for tag in tags:
            if (depths := self._places.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close(self, depth: int) -> None:
        if self._stack[depth - 1].block != self._stack[-1].block:
            self._end_text()
        while len(self._stack) > depth:
            self._places[self._stack.pop().tag].pop()

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._stack[-1].block
                link_chars = min(self._link_chars, len(text))
                self.nodes.append(
                    Node(block, self.nodes[block].tag, (), text, link_chars)
                )
            self._pieces, self._link_chars = [], 0


def _is_hidden_attribute(name: str, value: str | None) -> bool:
    return name == "hidden" or (
        name == "style" and bool(_HIDDEN_STYLE.search(value or ""))
    )


def _tokens(attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """Tokenise naming attributes into dot-prefixed full names and their component words."""
    values = " ".join(
        value for name, value in attrs if value and name in _NAMING_ATTRIBUTES
    )
    # In a BEM name such as "story__share", the prefix names the container, not the element.
    names = [
        name.rpartition("__")[2] for name in values.split() if not _MODIFIER.match(name)
    ]
    full_names = (f".{name}" for name in names)
    return tuple(
        token.lower() for token in (*full_names, *_NAME_PART.findall(" ".join(names)))
    )
