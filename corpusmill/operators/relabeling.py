"""Normalization and correction of source labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, lower, when

from corpusmill.functions.expressions import lookup
from corpusmill.functions.labels import CANONICAL_LABELS, normalize_label
from corpusmill.operators.joins import join_lookup, create_local_dataframe
from corpusmill.storage.workspace import stage

# Maps raw labels to canonical labels: a dict, or a DataFrame of ``spelling`` and ``canonical``.
LabelMap = Mapping[str, str] | DataFrame

# Map literal lookups are linear scans; above this size a hash join is faster.
_MAX_INLINE_ENTRIES = 32

_OPPOSITE_LABELS = {"pos": "neg", "neg": "pos"}


def normalize_labels(
    rows: DataFrame, label_map: LabelMap = CANONICAL_LABELS
) -> DataFrame:
    """Replace each ``label`` found in ``label_map`` with its canonical label, ignoring case.

    A small dict is inlined as an expression; a larger dict or a DataFrame is joined. Duplicate
    keys resolve to the first canonical label in code point order.
    """
    if not isinstance(label_map, DataFrame):
        if len(label_map) <= _MAX_INLINE_ENTRIES:
            pairs = sorted(
                ((key.lower(), value) for key, value in label_map.items()), reverse=True
            )
            return rows.withColumn("label", normalize_label("label", dict(pairs)))
        schema = "spelling string, canonical string"
        label_map = create_local_dataframe(rows.sparkSession, label_map.items(), schema)
    by_spelling = label_map.groupBy(lower("spelling").alias("_spelling"))
    lookup_df = stage(by_spelling.agg(F.min("canonical").alias("_canonical")))
    return (
        join_lookup(
            rows.withColumn("_spelling", lower("label")),
            lookup_df,
            ["_spelling"],
            "left",
        )
        .withColumn("label", coalesce("_canonical", "label"))
        .drop("_spelling", "_canonical")
    )


def find_inverted_sources(rows: DataFrame) -> DataFrame:
    """Return sources where a majority of pos/neg labels disagree with ``auto_label``."""
    polarity_labels = list(_OPPOSITE_LABELS)
    agreement_score = when(col("label") == col("auto_label"), 1).otherwise(-1)
    return (
        rows.filter(
            col("label").isin(polarity_labels) & col("auto_label").isin(polarity_labels)
        )
        .groupBy("source")
        .agg(F.sum(agreement_score).alias("votes"))
        .filter(isnotnull("source") & (col("votes") < 0))
        .select("source")
    )


def swap_labels(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Swap pos and neg labels in rows from ``sources`` and flag them as ``source_inverted``."""
    inverted_sources = stage(
        sources.select("source", lit(True).alias("source_inverted")).distinct()
    )
    swapped_label = when(col("source_inverted"), lookup(_OPPOSITE_LABELS, col("label")))
    return join_lookup(rows, inverted_sources, ["source"], "left").withColumns(
        {
            "label": coalesce(swapped_label, "label"),
            "source_inverted": isnotnull("source_inverted"),
        }
    )
