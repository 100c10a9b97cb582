"""Jobs that clean, deduplicate and filter the raw corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnotnull, lit

from corpusmill.functions.labels import CANONICAL_LABELS
from corpusmill.functions.text import (
    clean_text,
    digest,
    normalize_punctuation,
    normalize_case_and_whitespace,
)
from corpusmill.operators import relabeling
from corpusmill.operators.cleaning import (
    CleaningPreset,
    clean,
    clean_by_zscore,
    handle_missing,
    summarize_removals,
)
from corpusmill.operators.dedup import deduplicate_with_counts
from corpusmill.operators.joins import union_all
from corpusmill.sources.tables import read_table
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder

__all__ = [
    "clean_aggressive",
    "clean_balanced",
    "clean_conservative",
    "clean_corpus",
    "clean_text_noise",
    "clean_zscore_preset",
    "dedup_exact",
    "dedup_near_punctuation",
    "dedup_near_whitespace",
    "fill_or_drop_nulls",
    "normalize_labels",
    "preset_removal_summary",
    "swap_inverted_labels",
]


def clean_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: CleaningPreset | str = "balanced",
    label_map: relabeling.LabelMap = CANONICAL_LABELS,
) -> DataFrame:
    """Clean the raw texts with the given preset and write them to the ``cleaned`` table."""
    cleaned = clean(read_table(spark, data_dir, "raw_texts"), preset, label_map)
    return VersionedTable(output_folder(spark, out_dir, "clean") / "cleaned").write(
        cleaned
    )


def clean_conservative(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize labels, strip markup and drop exact duplicates, keeping every distinct text."""
    return clean_corpus(spark, data_dir, out_dir, "conservative")


def clean_balanced(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean labels and text, then drop exact duplicates and length outliers (3 * IQR rule)."""
    return clean_corpus(spark, data_dir, out_dir, "balanced")


def clean_aggressive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean labels and text; drop exact and near duplicates, length outliers and short texts."""
    return clean_corpus(spark, data_dir, out_dir, "aggressive")


def clean_zscore_preset(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Fill nulls and drop duplicates, z-score length outliers and blanks, without editing texts."""
    return clean_by_zscore(read_table(spark, data_dir, "raw_texts"), deviations)


def preset_removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning preset would remove at each step, to help choose a preset."""
    return summarize_removals(read_table(spark, data_dir, "raw_texts"))


def clean_text_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML entities, tags and control characters from every text and flag changed rows."""
    raw = read_table(spark, data_dir, "raw_texts")
    rows = raw.withColumn("repaired", clean_text(col("text")))
    changed = ~equal_null("repaired", "text")
    return rows.select(
        "row_id", col("repaired").alias("text"), changed.alias("changed")
    )


def normalize_labels(
    spark: SparkSession,
    data_dir: str,
    label_map: relabeling.LabelMap = CANONICAL_LABELS,
) -> DataFrame:
    """Map raw labels to canonical labels and flag changed rows."""
    raw = read_table(spark, data_dir, "raw_texts")
    labels = raw.select("row_id", col("label").alias("raw_label"), "label")
    normalized = relabeling.normalize_labels(labels, label_map)
    return normalized.withColumn("changed", ~equal_null("label", "raw_label"))


def swap_inverted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap pos and neg for sources whose labels are inverted relative to ``auto_label``."""
    rows = read_table(spark, data_dir, "labeled_texts").withColumn(
        "old_label", col("label")
    )
    swapped = relabeling.swap_labels(rows, relabeling.find_inverted_sources(rows))
    return swapped.select("text_id", "source", "source_inverted", "old_label", "label")


def fill_or_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``drop`` and ``fill`` null policies to the raw texts and union the results."""
    raw = read_table(spark, data_dir, "raw_texts")
    return union_all(
        handle_missing(raw, policy).select(lit(policy).alias("policy"), "*")
        for policy in ("drop", "fill")
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the first row with occurrence and distinct label counts."""
    texts = read_table(spark, data_dir, "raw_texts").filter(isnotnull("text"))
    return deduplicate_with_counts(texts, "text", col("label"), "n_labels")


def _dedup_by_form(spark: SparkSession, data_dir: str, form: Column) -> DataFrame:
    texts = read_table(spark, data_dir, "raw_texts").filter(isnotnull("text"))
    projected = texts.select("row_id", "text", "label")
    return deduplicate_with_counts(projected, form, digest("text"), "n_spellings")


def dedup_near_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in case or whitespace, keeping the first."""
    return _dedup_by_form(spark, data_dir, normalize_case_and_whitespace("text"))


def dedup_near_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in punctuation, case or whitespace, keeping the first."""
    return _dedup_by_form(spark, data_dir, normalize_punctuation("text"))
