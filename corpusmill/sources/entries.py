"""Row format and parsing helpers shared by all readers.

An item is one staged input: a hub record, an archive file or an HTTP response. A reader emits
one row per entry with non-blank text. Each item that fails to parse produces a single row with a
``problem`` instead of a text, so malformed input is reported without failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from corpusmill.functions.text import strip

# Sort keys that define the collection order.
COLLECTION_ORDER = ("source_id", "item_id", "position")

# A (text, label) pair.
Entry = tuple[str | None, str | None]

_ENTRY_TYPE = pa.struct({"text": pa.string(), "label": pa.string()})
_PARSE_RESULT_TYPE = pa.struct(
    {"problem": pa.string(), "entries": pa.list_(_ENTRY_TYPE)}
)


class ItemParseError(ValueError):
    """Raised when an item cannot be parsed. The message is reported in the ``problem`` column."""


def entry(text: Column, label: Column) -> Column:
    return struct(text.alias("text"), label.alias("label"))


def make_parse_result(error_message: Column, entries: Column) -> Column:
    """Build an item's parse result: a struct with either an error message or its entries."""
    return struct(error_message.alias("problem"), entries.alias("entries"))


def parse_with(
    parser: Callable[..., list[Entry]], *input_columns: Column | str
) -> Column:
    """Run a Python parser as an Arrow UDF, for formats that Spark's built-ins cannot parse.

    Returns the same struct as :func:`make_parse_result`. The first input column is the item's
    content; null content produces a null result.
    """

    def try_parse(content: str | None, *options: str | None) -> dict | None:
        if content is None:
            return None
        try:
            return {"entries": parser(content, *options)}
        except ItemParseError as error:
            return {"problem": str(error)}

    def parse_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(try_parse, *(column.to_pylist() for column in columns)),
            _PARSE_RESULT_TYPE,
        )

    return arrow_udf(parse_batch, from_arrow_type(_PARSE_RESULT_TYPE))(*input_columns)


def explode_entries(
    items_df: DataFrame, parse_result: Column, *extra_columns: str
) -> DataFrame:
    """Explode parse results into rows. ``position`` is 1-based and counts dropped blank entries."""
    metadata_columns = ["source_id", "item_id", "source", "fetched_at", *extra_columns]
    # A generator blocks predicate pushdown. With a plain projection, each pushed-down filter
    # would parse the item again.
    parsed_df = items_df.select(*metadata_columns, inline(array(parse_result)))
    exploded_df = parsed_df.select(
        *metadata_columns, "problem", posexplode_outer("entries")
    )
    entries_df = exploded_df.select(
        *metadata_columns,
        (col("pos") + 1).alias("position"),
        strip("col.text").alias("text"),
        "col.label",
        "problem",
    )
    return entries_df.where(isnotnull("problem") | (col("text") != ""))


def select_text_rows(entries_df: DataFrame) -> DataFrame:
    """Return the successfully parsed text rows from a reader's output."""
    return entries_df.where(isnull("problem")).drop("problem")


def select_error_rows(entries_df: DataFrame) -> DataFrame:
    """Return the error rows from a reader's output, one per unreadable item."""
    return entries_df.where(isnotnull("problem")).drop("position", "text", "label")
