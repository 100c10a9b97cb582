"""Write reports and documents as single files, regardless of table size."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    isnull,
    lit,
    regexp_replace,
    replace,
    when,
)

from corpusmill.storage.folders import Location
from corpusmill.storage.workspace import scratch_space

# A document fragment: literal text, or an ordered single-column DataFrame with one row per line.
DocumentPart = str | DataFrame


def _format_cell(value: Any) -> str:
    if value is None:
        return "n/a"
    if isinstance(value, float):
        return f"{value:.4f}"
    return " ".join(str(value).splitlines()).replace("|", "\\|")


def markdown_table(header: Sequence[str], rows: Iterable[Sequence[Any]]) -> str:
    """Render a Markdown table, formatting floats to four decimal places."""
    lines = [header, ["---"] * len(header), *rows]
    return "\n".join(
        "| " + " | ".join(map(_format_cell, line)) + " |" for line in lines
    )


def dataframe_to_markdown(
    header: Sequence[str], sorted_df: DataFrame
) -> list[DocumentPart]:
    """Render all rows of ``sorted_df`` as a Markdown table, formatting the lines in Spark."""

    def format_column(value: Column, dtype: str) -> Column:
        text = (
            format_string("%.4f", value) if dtype == "double" else value.cast("string")
        )
        escaped = replace(regexp_replace(text, r"\R", " "), lit("|"), lit("\\|"))
        return when(isnull(value), "n/a").otherwise(escaped)

    renamed_df = sorted_df.toDF(*(f"cell{index}" for index in range(len(header))))
    cells = (format_column(col(name), dtype) for name, dtype in renamed_df.dtypes)
    lines = renamed_df.select(format_string("| %s |", concat_ws(" | ", *cells)))
    return [markdown_table(header, []) + "\n", lines]


def format_signed_change(difference: float, percent: float) -> str:
    """Format a signed difference and percentage, e.g. ``-12 (-3.4%)``."""
    if difference == 0:
        return "0 (0.0%)"
    amount = f"{difference:+.4f}".rstrip("0").rstrip(".")
    return f"{amount} ({percent:+.1f}%)"


def format_json_prefix(fields: Mapping[str, Any]) -> str:
    """Serialize ``fields`` as an unclosed JSON object so that more fields can be appended."""
    return json.dumps(fields, ensure_ascii=False, indent=2).removesuffix("\n}") + ",\n"


def to_comma_separated_lines(df: DataFrame, key: str, text: Column) -> DataFrame:
    """Build the body lines of a JSON array or object, sorted by ``key``, which must be unique."""
    comma = when(col(key) < df.agg(F.max(key)).scalar(), ",").otherwise("")
    return df.orderBy(key).select(concat(lit("    "), text, comma))


def write_document(file: Location, parts: Sequence[DocumentPart]) -> None:
    """Concatenate the parts into one file, first writing each DataFrame to Spark part files."""

    def materialize_parts(staging_dir: Location) -> Iterator[bytes | Location]:
        for index, part in enumerate(parts):
            if isinstance(part, str):
                yield part.encode("utf-8")
            else:
                part_dir = staging_dir / str(index)
                part.toDF("value").write.text(part_dir.path)
                file_names = [
                    name for name in part_dir.names() if name.startswith("part-")
                ]
                yield from (part_dir / name for name in sorted(file_names, key=len))

    with scratch_space(file.spark) as scratch:
        file.write_parts(list(materialize_parts(scratch.folder)))


def write_report(
    file: Location, title: str, sections: Mapping[str, str | list[DocumentPart]]
) -> None:
    """Write a Markdown document with one heading per section."""
    parts: list[DocumentPart] = [f"# {title}\n"]
    for heading, body in sections.items():
        parts += [
            f"\n## {heading}\n\n",
            *([f"{body}\n"] if isinstance(body, str) else body),
        ]
    write_document(file, parts)
