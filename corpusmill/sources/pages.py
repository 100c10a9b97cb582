"""Extract text from the HTML elements that match a CSS selector."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import Column

from corpusmill.functions.text import WHITE_SPACE
from corpusmill.sources.entries import Entry, ItemParseError, parse_with

DEFAULT_SELECTOR = "p"

# HTML elements that have no end tag, and those whose content is not visible text.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_ELEMENTS = frozenset({"script", "style"})

_SELECTOR_STEP_PATTERN = re.compile(r"(\*|[\w-]+)?((?:[.#][\w-]+)*)")


def _parse_selector(selector: str) -> list[set[str]]:
    """Parse each step into a set of simple selectors, e.g. ``{"div", ".review", "#main"}``."""
    matches = [_SELECTOR_STEP_PATTERN.fullmatch(step) for step in selector.split()]
    if not matches or not all(matches):
        raise ItemParseError(f"unsupported selector {selector!r}")
    return [
        {(match[1] or "*").lower(), *re.findall(r"[.#][\w-]+", match[2])}
        for match in matches
    ]


class _OpenElement(NamedTuple):
    tag: str
    steps_met: int
    is_selected: bool


class _TextCollector(HTMLParser):
    """Collects the text nodes of matching elements in one pass, without building a DOM tree.

    Each open element tracks how many leading selector steps it and its ancestors have matched.
    An end tag also closes any unclosed descendants.
    """

    def __init__(self, selector: str):
        super().__init__()
        *self._ancestors, self._target = _parse_selector(selector)
        self._open = [_OpenElement("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._filling: list[list[str]] = []
        self.selected: list[list[str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_ELEMENTS:
            return
        attributes = dict(attrs)
        classes = (attributes.get("class") or "").split()
        selectors = {
            "*",
            tag,
            f"#{attributes.get('id') or ''}",
            *(f".{name}" for name in classes),
        }
        matched_steps = self._open[-1].steps_met
        is_selected = (
            matched_steps == len(self._ancestors) and self._target <= selectors
        )
        if (
            matched_steps < len(self._ancestors)
            and self._ancestors[matched_steps] <= selectors
        ):
            matched_steps += 1
        self._open.append(_OpenElement(tag, matched_steps, is_selected))
        self._open_tags[tag] += 1
        if is_selected:
            self.selected.append([])
            self._filling.append(self.selected[-1])

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.is_selected:
                self._filling.pop()
            if element.tag == tag:
                break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, even if the base class does not recognize it."""
        try:
            end = super().parse_marked_section(i, report)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding a truncated tag or comment at the end of the input."""
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in HIDDEN_ELEMENTS:
            for text_nodes in self._filling:
                text_nodes.append(data.strip(WHITE_SPACE))


def parse_page(html: str, selector: str | None, label: str | None) -> list[Entry]:
    """Return one entry per matching element with text, concatenating its stripped text nodes."""
    collector = _TextCollector(DEFAULT_SELECTOR if selector is None else selector)
    # Escape any "<" that does not start a tag, or the parser would split the text node in three.
    escaped_html = re.sub(r"<(?![A-Za-z/!?])", "&lt;", html)
    try:
        collector.feed(escaped_html)
        collector.close()
    except (AssertionError, ValueError):
        raise ItemParseError("unreadable markup") from None
    return [(text, label) for text in map("".join, collector.selected) if text]


def read_page(body: Column) -> Column:
    """Return a page's parse result, using its source's ``selector`` and ``fixed_label``."""
    return parse_with(parse_page, body, "selector", "fixed_label")
