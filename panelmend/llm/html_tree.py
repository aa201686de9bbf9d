"""A lenient, linear-time HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Tags that contain no text or are represented by the root element.
_SKIPPED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Tags whose content is never rendered as body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)

# Open elements that a new block implicitly closes when their end tags are omitted.
_PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY = {
    "li": _PARAGRAPH_TAGS | {"li"},
    **dict.fromkeys(("dd", "dt"), _PARAGRAPH_TAGS | {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), _PARAGRAPH_TAGS | {"td", "th"}),
    "tr": _PARAGRAPH_TAGS | {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?i:(script|style|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z))
      | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_AD_LABEL_PATTERN = re.compile(
    r"(?:^|[-_])(?:ads?|adsby\w+|advert\w*|sponsored)(?:$|[-_\d])"
)


class Tag(NamedTuple):
    """A parsed start tag."""

    name: str
    labels: tuple[str, ...]
    """The element's classes as `.name` and its id as `#name`."""

    role: str
    is_block: bool
    is_unread: bool


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Elements are numbered in document order, so a parent comes before its children."""

    tag: Tag
    number: int
    parent: int
    n_links: int = 0


class TextBlock(NamedTuple):
    """The text between two block tags, with entities decoded and whitespace collapsed."""

    element: int
    text: str
    link_chars: int


def parse_html(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into elements and text blocks in document order. The first element is the body."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    for is_end_tag, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            builder.close(name.lower())
        elif name:
            builder.open(_parse_tag(name, attributes))
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.elements, builder.blocks


@lru_cache(maxsize=1024)
def _parse_tag(name: str, source: str) -> Tag:
    name = name.lower()
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE_PATTERN.findall(source)
    }
    labels = [f".{label}" for label in attributes.get("class", "").split()]
    labels += [f"#{label}" for label in attributes.get("id", "").split()]
    skip_text = (
        name in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "").lower())
        or (
            name not in _BLOCK_TAGS
            and any(_AD_LABEL_PATTERN.search(label[1:].lower()) for label in labels)
        )
    )
    if source.endswith("/") and name in _NON_TEXT_TAGS:
        skip_text = False
    role = attributes.get("role") or attributes.get("itemprop", "")
    return Tag(name, tuple(labels), role.lower(), name in _BLOCK_TAGS, bool(skip_text))


class _OpenTag(NamedTuple):
    """An open tag and the parser state for the text inside it."""

    name: str
    element: Element
    element_depth: int
    is_unread: bool
    is_link: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element(Tag("body", (), "", True, False), 0, -1)]
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenTag("body", self.elements[0], 0, False, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def open(self, tag: Tag) -> None:
        name = tag.name
        if name == "br":
            self._pieces.append(" ")
        elif name == "hr":
            self.end_block()
        elif name not in _SKIPPED_TAGS:
            if name == "a":
                self.close(name)
            elif tag.is_block:
                self._close_implied_by(name)
            self._push(tag)

    def close(self, name: str) -> None:
        """Close a tag, ignoring unmatched end tags and plain inline tags opened outside the current block."""
        depths = self._depths.get(name)
        if not depths:
            return
        depth = depths[-1]
        if depth > self._stack[-1].element_depth:
            self._pop_to(depth)
        elif name in _BLOCK_TAGS or name == "a" or self._stack[depth].is_unread:
            self.end_block()
            self._pop_to(depth)

    def add_text(self, text: str) -> None:
        top = self._stack[-1]
        if not top.is_unread:
            text = unescape(text) if "&" in text else text
            self._pieces.append(text)
            if top.is_link:
                self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(
                        self._stack[-1].element.number,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _close_implied_by(self, name: str) -> None:
        top = self._stack[-1]
        if top.is_unread and not self._stack[top.element_depth].is_unread:
            return
        self.end_block()
        tags_to_close = _CLOSED_BY.get(name, _PARAGRAPH_TAGS)
        while self._stack[-1].element.tag.name in tags_to_close:
            self._pop_to(self._stack[-1].element_depth)

    def _push(self, tag: Tag) -> None:
        _, element, element_depth, skip_text, is_link = self._stack[-1]
        if tag.is_block:
            self.end_block()
            element = Element(tag, len(self.elements), element.number)
            element_depth = len(self._stack)
            self.elements.append(element)
        elif tag.name == "a":
            element.n_links += 1
            is_link = True
        self._depths[tag.name].append(len(self._stack))
        self._stack.append(
            _OpenTag(
                tag.name, element, element_depth, skip_text or tag.is_unread, is_link
            )
        )

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().name].pop()
