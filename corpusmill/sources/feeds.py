"""RSS and Atom feeds: one entry per item, labelled by its first category."""

from __future__ import annotations

from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, transform

from corpusmill.functions.text import WHITE_SPACE
from corpusmill.sources.entries import (
    Entry,
    ItemParseError,
    entry,
    make_parse_result,
    parse_with,
)

# The element that is an entry in RSS and in Atom, and its child that holds the text.
SUMMARY_ELEMENTS = {"item": "description", "entry": "summary"}


def _get_element_text(element: ElementTree.Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())


def _find_child(entry: ElementTree.Element, name: str) -> ElementTree.Element | None:
    """The entry's own child of that name; extensions use the same names in other namespaces."""
    namespace, brace, _ = entry.tag.rpartition("}")
    return next(
        (child for child in entry if child.tag in (namespace + brace + name, name)),
        None,
    )


def parse_feed(xml: str) -> list[Entry]:
    """Each entry's summary, or its title if that is blank, and its first category."""
    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        raise ItemParseError("not well-formed XML") from None

    entries = []
    for element in root.iter():
        name = element.tag.rpartition("}")[2]
        if name not in SUMMARY_ELEMENTS:
            continue
        summary = _get_element_text(_find_child(element, SUMMARY_ELEMENTS[name])) or ""
        text = summary.strip(WHITE_SPACE) or _get_element_text(
            _find_child(element, "title")
        )
        category = _find_child(element, "category")
        is_atom_category = name == "entry" and category is not None
        entries.append(
            (
                text,
                (
                    category.get("term")
                    if is_atom_category
                    else _get_element_text(category)
                ),
            )
        )
    return entries


def read_feed(body: Column) -> Column:
    """The outcome of reading a feed, with categories mapped through its source's ``label_map``."""

    def labeled(item: Column) -> Column:
        pairs = F.filter("label_map", lambda pair: pair["term"] == item["label"])
        return entry(item["text"], get(pairs, 0)["label"])

    parsed = parse_with(parse_feed, body)
    return make_parse_result(parsed["problem"], transform(parsed["entries"], labeled))
