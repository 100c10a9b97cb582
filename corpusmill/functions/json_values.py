"""Schemaless JSON parsing with Spark's VARIANT type. Type mismatches return null and never raise.

Results are independent of the session config. Duplicate keys resolve to the last value, and strings
may be of any length. The whole document must fit within the 128 MiB VARIANT size limit.
"""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    isnotnull,
    isnull,
    like,
    lit,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from corpusmill.functions.expressions import bind, evaluate_once

# Spark's parser rejects strings of 20 million UTF-16 units. Strings longer than _CHUNK_LENGTH are
# split into chunks and passed to it as an object with the chunk array under _CHUNKS_KEY.
_CHUNK_LENGTH = 8_000_000
_CHUNKS_KEY = "corpusmill_pieces_of_a_long_string"


class _RawNumber(str):
    """A JSON number that preserves its original text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _serialize(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(key)}:{_serialize(v)}" for key, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize, value)) + "]"
    if isinstance(value, _RawNumber):
        return value
    if isinstance(value, str) and len(value) > _CHUNK_LENGTH:
        offsets = range(0, len(value), _CHUNK_LENGTH)
        return json.dumps(
            {_CHUNKS_KEY: [value[start : start + _CHUNK_LENGTH] for start in offsets]}
        )
    return json.dumps(value)


def _normalize_documents(documents: pa.Array) -> pa.Array:
    """Deduplicate keys and chunk long strings in each document. Invalid documents become null."""

    def normalize(text: str) -> str | None:
        try:
            number_hooks = {
                "parse_int": _RawNumber,
                "parse_float": _RawNumber,
                "parse_constant": _reject_constant,
            }
            return _serialize(json.loads(text, **number_hooks))
        except (ValueError, RecursionError):
            return None

    normalized = [normalize(text) if text else None for text in documents.to_pylist()]
    return pa.array(normalized, pa.string())


def with_json(
    df: DataFrame, output_col: str, *texts: Column, valid: str | None = None
) -> DataFrame:
    """Parse the first of ``texts`` that is exactly one JSON document into ``output_col``, else null.

    Parsing runs in the JVM, with a Python fallback only for rejected input. The optional ``valid``
    column distinguishes documents that are too large for a VARIANT from invalid JSON.
    """
    parsed_df = df.withColumn(
        output_col, evaluate_once(coalesce(*map(_parse_strict, texts)))
    )
    normalize_udf = arrow_udf(_normalize_documents, "string")
    fallback_json = coalesce(
        *(normalize_udf(when(isnull(output_col), text)) for text in texts)
    )
    normalized_df = parsed_df.withColumn("_rewritten", evaluate_once(fallback_json))
    result_columns = {output_col: coalesce(output_col, try_parse_json("_rewritten"))}
    if valid:
        result_columns[valid] = isnotnull(output_col) | isnotnull("_rewritten")
    return normalized_df.withColumns(result_columns).drop("_rewritten")


def _parse_strict(text: Column) -> Column:
    """Parse the text, returning null unless it is exactly one valid JSON document.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """

    def parse_with_sentinel(source: Column) -> Column:
        sentinel = xxhash64(source)
        wrapped = concat(lit("["), source, lit(","), sentinel.cast("string"), lit("]"))
        return bind(
            try_parse_json(wrapped),
            lambda parsed: when(
                try_variant_get(parsed, "$[1]", "bigint") == sentinel,
                at(parsed, "$[0]"),
            ),
        )

    return bind(text, parse_with_sentinel)


def extract_bracketed(text: Column | str, opening: str, closing: str) -> Column:
    """Extract the span from the first ``opening`` to the last ``closing`` bracket; empty if none."""
    return regexp_extract(text, rf"(?s)^[^\{opening}]*+(\{opening}.*\{closing})", 1)


def at(value: Column, path: str) -> Column:
    """Return the value at a JSON path. Missing paths are SQL null; JSON nulls are preserved."""
    return try_variant_get(value, path, "variant")


def as_list(value: Column, path: str = "$") -> Column:
    """Return the elements of the JSON array at ``path``."""
    return try_variant_get(value, path, "array<variant>")


def as_object(value: Column) -> Column:
    """Convert a JSON object to a map keyed by its literal field names."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    return isnotnull(as_object(value))


def _join_string_chunks(value: Column) -> Column:
    return array_join(try_variant_get(value, f"$.{_CHUNKS_KEY}", "array<string>"), "")


def as_string(value: Column) -> Column:
    """Return the content of a JSON string."""
    is_string = schema_of_variant(value) == "STRING"
    return when(is_string, value.cast("string")).otherwise(_join_string_chunks(value))


def as_integer(value: Column) -> Column:
    """Cast a JSON number to bigint if it has no fraction or exponent and fits in 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_text(value: Column) -> Column:
    """Return a JSON string's content, or the serialized JSON of any other non-null value.

    Serialization is canonical so that equal values produce equal labels: no spaces or trailing
    zeros, and sorted keys. However, ``1.0`` remains distinct from ``1``.
    """
    is_whole_decimal = like(schema_of_variant(value), lit("DECIMAL(%,0)"))
    needs_decimal_suffix = is_whole_decimal & isnotnull(value.try_cast("bigint"))
    serialized = concat(
        value.cast("string"), when(needs_decimal_suffix, ".0").otherwise("")
    )
    return coalesce(_join_string_chunks(value), serialized)
