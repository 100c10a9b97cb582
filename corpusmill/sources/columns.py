"""Resolve the text and label columns of a dataset."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Common text and label column names, in priority order. CSV files use the shorter lists.
TEXT_COLUMN_CANDIDATES = ("text", "sentence", "content", "review", "article", "body")
LABEL_COLUMN_CANDIDATES = ("label", "category", "class", "target", "sentiment")
CSV_TEXT_COLUMN_CANDIDATES = ("text", "sentence", "content", "review", "article")
CSV_LABEL_COLUMN_CANDIDATES = ("label", "category", "class", "target")


def resolve_column(
    columns: Sequence[str],
    explicit_name: str | None,
    candidates: Sequence[str],
    string_columns: Iterable[str],
) -> str | None:
    """Return ``explicit_name``, else the first matching candidate, else the first string column.

    Raises ``KeyError`` if ``explicit_name`` is given but is not in ``columns``.
    """
    if explicit_name is not None:
        if explicit_name not in columns:
            raise KeyError(explicit_name)
        return explicit_name
    matches = [name for name in candidates if name in columns]
    return matches[0] if matches else next(iter(string_columns), None)
