"""Reader for dataset archives staged as one row per file. Only the largest CSV in each is read."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from corpusmill.operators.joins import join_lookup
from corpusmill.sources.columns import (
    CSV_LABEL_COLUMN_CANDIDATES,
    CSV_TEXT_COLUMN_CANDIDATES,
    resolve_column,
)
from corpusmill.sources.entries import (
    Entry,
    ItemParseError,
    explode_entries,
    make_parse_result,
    parse_with,
)
from corpusmill.sources.specs import ARCHIVE, filter_sources_by_type

_NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def _parse_csv_records(content: str) -> list[list[str]]:
    """Parse CSV content into records, including the header and skipping empty lines."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 2))
    # Append an empty line as a sentinel: it parses as an empty record unless a quote is unclosed.
    *records, sentinel = csv.reader(
        io.StringIO(content.removeprefix("\ufeff") + "\n\n", newline="")
    )
    if sentinel:
        raise ItemParseError("unclosed quote")
    return [record for record in records if record]


def parse_csv(
    content: str, text_field: str | None, label_field: str | None
) -> list[Entry]:
    """Parse CSV content into (text, label) entries. Empty and missing fields become null."""
    header, *records = _parse_csv_records(content) or [[]]
    if any(len(record) > len(header) for record in records):
        raise ItemParseError("record wider than the header")

    def get_column_values(name: str) -> list[str | None]:
        index = header.index(name)
        return [
            record[index] or None if index < len(record) else None for record in records
        ]

    def iter_string_columns() -> Iterator[str]:
        for name in header:
            if any(
                value and not _NUMBER_PATTERN.fullmatch(value)
                for value in get_column_values(name)
            ):
                yield name

    def find_column(explicit_name: str | None, candidates: Sequence[str]) -> str | None:
        try:
            return resolve_column(
                header, explicit_name, candidates, iter_string_columns()
            )
        except KeyError:
            raise ItemParseError(f"no column named {explicit_name!r}") from None

    text_column = find_column(text_field, CSV_TEXT_COLUMN_CANDIDATES)
    label_column = find_column(label_field, CSV_LABEL_COLUMN_CANDIDATES)
    if text_column is None:
        raise ItemParseError("no text column")
    labels = (
        [None] * len(records)
        if label_column is None
        else get_column_values(label_column)
    )
    return list(zip(get_column_values(text_column), labels, strict=True))


def read_archives(specs: DataFrame, files: DataFrame) -> DataFrame:
    """Return entry rows from the largest ``.csv`` file in each download, with its ``download_id``.

    Ties are broken by the lowest ``file_id``. Each task shuffles only one file per download.
    """
    sources_df = filter_sources_by_type(specs, ARCHIVE).select(
        "source_id", "source", "text_field", "label_field"
    )
    is_csv = col("file_path").endswith(".csv") & isnotnull("content")
    sort_key = when(is_csv, struct(-octet_length("content"), "file_id"))
    file_struct = struct(col("file_id").alias("item_id"), "content", "fetched_at")
    downloads_df = (
        join_lookup(files, sources_df, ["source_id"])
        .groupBy("download_id", *sources_df.columns)
        .agg(min_by(file_struct, sort_key).alias("file"))
        .select("download_id", *sources_df.columns, "file.*")
    )
    parsed_csv = parse_with(parse_csv, "content", "text_field", "label_field")
    parse_result = coalesce(
        parsed_csv, make_parse_result(lit("no CSV file"), lit(None))
    )
    return explode_entries(downloads_df, parse_result, "download_id")
