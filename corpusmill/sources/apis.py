"""Reader for JSON API responses: an array of objects, either top-level or inside an envelope."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    isnotnull,
    isnull,
    lit,
    parse_json,
    to_json,
    transform,
    try_element_at,
    when,
)

from corpusmill.functions.expressions import bind
from corpusmill.functions.json_values import as_list, as_object, as_text, at, is_object
from corpusmill.sources.entries import entry, make_parse_result

# Envelope keys that may hold the records, in priority order.
ENVELOPE_KEYS = ("items", "results", "data")

# JSON values treated as empty, so the lookup falls through to the next key.
_EMPTY_VALUES = ("null", "false", "0", "0.0", '""', "[]", "{}")


def _null_if_empty(value: Column) -> Column:
    # Short-circuit on non-empty arrays to avoid serializing them to JSON.
    return when(
        isnotnull(at(value, "$[0]")) | ~to_json(value).isin(*_EMPTY_VALUES), value
    )


def _extract_records(document: Column) -> Column:
    """Extract a response's records as an array of maps; unexpected JSON types become null."""
    candidates = (
        bind(at(document, f"$.{key}"), _null_if_empty) for key in ENVELOPE_KEYS
    )
    empty_fallback = when(is_object(document), parse_json(lit("[]")))
    return transform(
        as_list(coalesce(*candidates, empty_fallback, document)), as_object
    )


def _record_to_entry(members: Column) -> Column:
    text = try_element_at(members, coalesce("text_field", lit("text")))
    return entry(as_text(text), as_text(try_element_at(members, "label_field")))


def read_api(document: Column, is_valid_json: Column) -> Column:
    """Return a response's parse result, using its source's ``text_field`` and ``label_field``."""

    def parse_records(records: Column) -> Column:
        return when(
            forall(records, isnotnull),
            make_parse_result(lit(None), transform(records, _record_to_entry)),
        ).otherwise(
            make_parse_result(lit("entries are not a list of objects"), lit(None))
        )

    error_message = when(is_valid_json, "valid JSON, but too large to read").otherwise(
        "not valid JSON"
    )
    parse_result = bind(_extract_records(document), parse_records)
    return when(
        isnull(document), make_parse_result(error_message, lit(None))
    ).otherwise(parse_result)
