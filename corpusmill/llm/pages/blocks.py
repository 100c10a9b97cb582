"""Parse HTML into a sequence of leaf blocks: the visible text between block-level tags.

The parser accepts any string. Missing end tags are inferred as in browsers, unmatched end tags are
ignored, and an unterminated tag or comment at the end of the input is dropped. Parsing takes linear
time regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
BLOCK_TAGS = frozenset(HEADINGS).union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Elements whose content is neither parsed as markup nor treated as visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Maps a start tag to (sibling tags, container tags). The start tag implicitly closes an open
# sibling, unless one of the containers is open inside that sibling.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Guards against Python's limit on the number of digits in string-to-integer conversion.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning blocks ``first:last``. ``names`` holds its class, id and role."""

    tag: str
    names: str = ""
    parent: Element | None = None
    depth: int = 0
    block_depth: int = 0
    hidden: bool = False
    first: int = 0
    last: int = 0


@dataclass
class Block:
    """A text block with its innermost enclosing element and link character count."""

    text: str
    element: Element
    link_chars: int


class Page:
    """A parsed page with ``blocks`` in document order and ``elements`` in pre-order."""

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body")]
        self._stack = self.elements.copy()
        self._depths = defaultdict(list)
        self._parts = []
        self._holders = []
        self._link_chars = 0
        pos = 0
        while match := _MARKUP.search(source, pos):
            self._text(source[pos : match.start()])
            closing_slash, tag, attributes = match.groups()
            pos, tag = match.end(), tag and tag.lower()
            if not tag or tag in _DOCUMENT_TAGS:
                continue
            if tag == "br":
                self._text(" ")
            elif closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(source, pos).start()
            else:
                self._start(tag, attributes)
        self._text(source[pos:])
        self._finish_block()
        self._close_from(1)
        self.elements[0].last = len(self.blocks)

    def _text(self, text: str) -> None:
        if not text or self._stack[-1].hidden:
            return
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        if text and not text.isspace():
            self._holders.append(self._stack[-1])
            if self._depths["a"]:
                self._link_chars += len(text.strip())

    def _finish_block(self) -> None:
        if self._holders:
            text = " ".join("".join(self._parts).split())
            ancestor = _common_ancestor(self._holders[0], self._holders[-1])
            self.blocks.append(Block(text, ancestor, min(self._link_chars, len(text))))
        self._parts, self._holders, self._link_chars = [], [], 0

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        if self._holders and depth <= self._stack[-1].block_depth:
            self._finish_block()
        while len(self._stack) > depth:
            element = self._stack.pop()
            element.last = len(self.blocks)
            self._depths[element.tag].pop()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._finish_block()
            enclosing_block = self._stack[self._stack[-1].block_depth]
            if enclosing_block.tag == "p" or enclosing_block.tag in HEADINGS:
                self._close_from(enclosing_block.depth)
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, container_depth = map(
                self._innermost, _IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > container_depth:
                self._close_from(sibling_depth)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag != "a" and not is_block
        ):
            return
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            values[name] for name in ("class", "id", "role") if name in values
        )
        hidden_by_attribute = "hidden" in values or _HIDING_STYLE.search(
            values.get("style", "")
        )
        parent, depth = self._stack[-1], len(self._stack)
        block_depth = depth if is_block else parent.block_depth
        hidden = parent.hidden or tag in _NON_TEXT_TAGS or bool(hidden_by_attribute)
        element = Element(
            tag, names, parent, depth, block_depth, hidden, len(self.blocks)
        )
        self.elements.append(element)
        self._stack.append(element)
        self._depths[tag].append(depth)

    def _end(self, tag: str) -> None:
        depth = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        if tag in BLOCK_TAGS:
            self._finish_block()
        elif (
            depth <= self._stack[-1].block_depth
            and tag not in _NON_TEXT_TAGS
            and tag != "a"
        ):
            # An inline end tag such as </b> or </i> does not close blocks opened in that element.
            return
        if depth:
            self._close_from(depth)


def _common_ancestor(left: Element, right: Element) -> Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return left
