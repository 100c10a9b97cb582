"""Clean a corpus with columns ``row_id``, ``text``, ``label``, ``source`` and ``collected_at``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    stddev_samp,
    struct,
    when,
)

from corpusmill.functions.expressions import safe_divide, total
from corpusmill.functions.labels import CANONICAL_LABELS
from corpusmill.functions.text import (
    MIN_LENGTH,
    clean_text,
    digest,
    is_blank,
    normalize_case_and_whitespace,
)
from corpusmill.operators.dedup import deduplicate_by_text
from corpusmill.operators.distributions import (
    count_lengths,
    iqr_bounds,
    summarize_lengths,
)
from corpusmill.operators.joins import union_all
from corpusmill.operators.relabeling import LabelMap, normalize_labels
from corpusmill.storage.workspace import stage

# Nulls in these columns count as missing values; a null label only means "not labeled yet".
REQUIRED_COLUMNS = ("text", "source", "collected_at")


@dataclass(frozen=True)
class CleaningPreset:
    """Filters to apply in addition to dropping null texts and exact duplicates."""

    drop_near_copies: bool = False
    outlier_ranges: float | None = None
    min_length: int = 0


PRESETS = {
    "conservative": CleaningPreset(),
    "balanced": CleaningPreset(outlier_ranges=3.0),
    "aggressive": CleaningPreset(
        drop_near_copies=True, outlier_ranges=1.5, min_length=MIN_LENGTH
    ),
}


def resolve_preset(preset: CleaningPreset | str) -> CleaningPreset:
    """Resolve a preset name or instance, raising ``ValueError`` for an unknown name."""
    if isinstance(preset, CleaningPreset):
        return preset
    if preset not in PRESETS:
        raise ValueError(
            f"Unknown cleaning preset {preset!r}; choose from {', '.join(PRESETS)}."
        )
    return PRESETS[preset]


def normalize_corpus(
    df: DataFrame, label_map: LabelMap = CANONICAL_LABELS
) -> DataFrame:
    """Drop null texts, strip markup and normalize labels."""
    non_null_df = df.filter(isnotnull("text"))
    return normalize_labels(non_null_df, label_map).withColumn(
        "text", clean_text(col("text"))
    )


def drop_iqr_outliers(df: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Keep texts whose length is at most ``iqr_multiplier`` IQRs below Q1 or above Q3."""
    lower, upper = iqr_bounds(iqr_multiplier)
    summary = summarize_lengths(df, F.length("text"))
    bounds = summary.select(struct(lower.alias("lower"), upper.alias("upper"))).scalar()
    return df.filter(F.length("text").between(bounds["lower"], bounds["upper"]))


def drop_zscore_outliers(df: DataFrame, max_zscore: float = 3.0) -> DataFrame:
    """Keep texts whose length is at most ``max_zscore`` standard deviations from the mean."""
    length = F.length("text")
    stddev = nullif(stddev_samp(length), lit(0.0))
    stats = df.agg(struct(avg(length).alias("mean"), stddev.alias("std"))).scalar()
    is_inlier = F.abs(length - stats["mean"]) <= stats["std"] * max_zscore
    return df.filter(coalesce(is_inlier, lit(True)))


def handle_missing(df: DataFrame, policy: str) -> DataFrame:
    """Handle nulls in required columns: ``drop`` the rows or ``fill`` with an empty string."""
    if policy == "drop":
        return df.dropna(subset=list(REQUIRED_COLUMNS))
    if policy == "fill":
        return df.fillna("", subset=list(REQUIRED_COLUMNS))
    raise ValueError(
        f"Unknown policy {policy!r} for missing values; choose drop or fill."
    )


def clean(
    df: DataFrame,
    preset: CleaningPreset | str = "balanced",
    label_map: LabelMap = CANONICAL_LABELS,
) -> DataFrame:
    """Normalize, deduplicate (keeping the first row), then apply the preset's length filters.

    Exact duplicates are also near-duplicates, so one shuffle removes both. The quartiles reuse
    that shuffle's output, so the texts are scanned and normalized only once.
    """
    config = resolve_preset(preset)
    dedup_key = (
        normalize_case_and_whitespace("text")
        if config.drop_near_copies
        else col("text")
    )
    cleaned_df = deduplicate_by_text(normalize_corpus(df, label_map), dedup_key)
    if config.outlier_ranges is not None:
        cleaned_df = drop_iqr_outliers(cleaned_df, config.outlier_ranges)
    return (
        cleaned_df.filter(F.length("text") >= config.min_length)
        if config.min_length
        else cleaned_df
    )


def clean_by_zscore(df: DataFrame, max_zscore: float = 3.0) -> DataFrame:
    """Fill nulls, then drop duplicates, z-score outliers and blanks, without modifying any text."""
    deduped_df = deduplicate_by_text(
        handle_missing(normalize_labels(df), "fill"), "text"
    )
    return drop_zscore_outliers(deduped_df, max_zscore).filter(~is_blank("text"))


def _count_remaining_by_step(
    deduped_df: DataFrame, preset: CleaningPreset
) -> DataFrame:
    """Return one row counting the distinct texts left after each of the preset's three steps."""
    if preset.drop_near_copies:
        deduped_df = deduped_df.groupBy("form").agg(
            min_by("length", "row_id").alias("length")
        )

    def is_inlier(length):
        if preset.outlier_ranges is None:
            return lit(True)
        return length.between(*iqr_bounds(preset.outlier_ranges))

    return summarize_lengths(deduped_df, col("length")).select(
        col("n").alias("unique"),
        count_lengths(is_inlier).alias("typical"),
        count_lengths(lambda n: is_inlier(n) & (n >= preset.min_length)).alias(
            "kept_rows"
        ),
    )


def summarize_removals(
    df: DataFrame, presets: Mapping[str, CleaningPreset] = PRESETS
) -> DataFrame:
    """Count the rows each preset would keep and the rows each of its steps would remove.

    Texts are cleaned once for all presets, and only their digests and lengths are shuffled.
    """
    text_stats = stage(
        df.withColumn("text", clean_text(col("text")))
        .groupBy(
            digest("text").alias("exact"),
            digest(normalize_case_and_whitespace("text")).alias("form"),
            F.length("text").alias("length"),
        )
        .agg(F.min("row_id").alias("row_id"), count("*").alias("copies"))
        .drop("exact")
    )
    totals = struct(
        total("copies").alias("raw_rows"),
        total(when(isnull("length"), col("copies"))).alias("null_texts"),
        count("length").alias("distinct"),
    )
    preset_counts = union_all(
        _count_remaining_by_step(text_stats, preset).withColumn("preset", lit(name))
        for name, preset in presets.items()
    )
    counts = preset_counts.withColumn(
        "overall", text_stats.agg(totals).scalar()
    ).select("*", "overall.*")
    return counts.select(
        "preset",
        "raw_rows",
        "kept_rows",
        "null_texts",
        (col("raw_rows") - col("null_texts") - col("distinct")).alias("exact_copies"),
        (col("distinct") - col("unique")).alias("near_copies"),
        (col("unique") - col("typical")).alias("length_outliers"),
        (col("typical") - col("kept_rows")).alias("too_short"),
        safe_divide(100.0 * (col("raw_rows") - col("kept_rows")), "raw_rows").alias(
            "removed_pct"
        ),
    )
