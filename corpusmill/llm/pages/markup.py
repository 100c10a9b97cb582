"""Classify page sections using HTML tags and class, id and role attributes."""

from __future__ import annotations

import re
from itertools import accumulate, compress

from corpusmill.llm.pages.blocks import Element, Page

# Maps each section type to its semantic HTML tag and common class, id and role keywords.
CUES = {
    "main": ("main", "main content primary"),
    "article": ("article", "article post entry story prose body text"),
    "menu": (
        "nav",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination",
    ),
    "header": (
        "header",
        "header head hdr masthead banner topbar toolbar logo brand byline meta",
    ),
    "footer": (
        "footer",
        "footer foot ftr contentinfo copyright legal colophon imprint",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside complementary rail widget related recommended popular trending teaser "
        "share sharing social tags",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert dialog popup modal disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising adsbygoogle adslot adbox sponsor "
        "sponsored promo promotion",
    ),
    "form": ("form", "form search login signup subscribe newsletter"),
    "comments": (
        "",
        "comment comments commentlist reply replies respond responses discussion",
    ),
}
CONTENT = frozenset(("main", "article"))

_BY_TAG = {tag: cue for cue, (tag, _) in CUES.items()}
_BY_WORD = {word: cue for cue, (_, words) in CUES.items() for word in words.split()}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's type.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


def collect_cues(page: Page) -> dict[Element, tuple[str, ...]]:
    """Return the distinct cues on each element and its ancestors, outermost first.

    An element that wraps the main content is not treated as boilerplate, regardless of its names.
    """
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    ancestors = {tag: _ancestors_of(page, tag) for tag in ("main", "article", "h1")}

    def wraps_content(element: Element) -> bool:
        if element.tag in ("nav", "header", "footer", "aside"):
            return element in ancestors["main"]
        has_most_text = (
            2 * (char_offsets[element.last] - char_offsets[element.first])
            > char_offsets[-1]
        )
        has_titled_content = element in ancestors["h1"] and (
            has_most_text or element in ancestors["article"]
        )
        return has_titled_content or element in ancestors["main"]

    cues_by_element = {None: ()}
    for element in page.elements:
        cues, parent_cues = _own_cues(element), cues_by_element[element.parent]
        if cues - CONTENT:
            cues = cues & CONTENT if wraps_content(element) else cues - CONTENT
        cues_by_element[element] = (
            *(cue for cue in parent_cues if cue not in cues),
            *sorted(cues),
        )
    return cues_by_element


def infer_labels_from_markup(page: Page) -> list[bool] | None:
    """Return a main-content label for each block, or None if the markup is inconclusive.

    Content that spans multiple containers is inconclusive, since any of them may be boilerplate.
    """
    tags = {element.tag for element in page.elements}
    cues = collect_cues(page)
    block_elements = [block.element for block in page.blocks]
    for landmark in ("article", "main"):
        labels = [
            _is_marked_as_content(cues[element], element, landmark)
            for element in block_elements
        ]
        if landmark in tags and any(labels):
            containers = {
                _find_container(el)
                for el in compress(block_elements, labels)
                if el.tag != "h1"
            }
            return labels if len(containers) == 1 else None
    return None


def _find_container(element: Element) -> Element:
    while element.tag not in ("div", "section", "article", "main", "body"):
        element = element.parent
    return element


def _is_marked_as_content(
    cues: tuple[str, ...], element: Element, landmark: str
) -> bool:
    is_title = element.tag == "h1" and cues[-1:] == ("header",)
    return landmark in cues and CONTENT.issuperset(cues[:-1] if is_title else cues)


def _own_cues(element: Element) -> set[str]:
    words = (
        _NAME_WORD.findall(_MODIFIER.sub("", element.names)) if element.names else ()
    )
    return {
        _BY_TAG.get(element.tag),
        *(_BY_WORD.get(word.lower()) for word in words),
    } - {None}


def _ancestors_of(page: Page, tag: str) -> set[Element]:
    """Return the elements with the given tag and all of their ancestors."""
    ancestors = set()
    for element in page.elements:
        if element.tag == tag:
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
    return ancestors
