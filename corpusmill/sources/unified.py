"""Normalize text datasets to the corpus schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from corpusmill.functions.text import strip

CORPUS_COLUMNS = ("text", "label", "source", "collected_at")


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_corpus(
    df: DataFrame,
    source: str,
    text_column: str | None = "text",
    label_column: str | None = None,
    *,
    class_names: Sequence[str] | None = None,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Select the corpus columns plus those in ``keep``, dropping rows with null or blank text.

    Labels are cast to strings, with class IDs mapped through ``class_names`` if provided.
    ``collected_at`` is the time of this call. Raises ``ValueError`` if the text column is missing.
    """
    if text_column not in df.columns:
        raise ValueError(f"Source {source!r} has no text column.")
    label = lit(None) if label_column is None else _quoted_column(label_column)
    if class_names is not None:
        label = get(lit(list(class_names)), label.try_cast("int"))
    corpus_df = df.select(
        strip(_quoted_column(text_column).cast("string")).alias("text"),
        label.cast("string").alias("label"),
        lit(source).alias("source"),
        lit(datetime.now(UTC).isoformat(timespec="microseconds")).alias("collected_at"),
        *keep,
    )
    return corpus_df.filter(col("text") != "")
