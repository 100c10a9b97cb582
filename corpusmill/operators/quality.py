"""Data quality checks at the corpus, group and row level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from corpusmill.functions.expressions import safe_divide, total
from corpusmill.functions.labels import CANONICAL_LABELS
from corpusmill.functions.text import (
    MAX_LENGTH,
    MIN_LENGTH,
    digest,
    has_noise,
    is_blank,
    letter_count,
    normalize_case_and_whitespace,
)
from corpusmill.operators.cleaning import REQUIRED_COLUMNS
from corpusmill.operators.distributions import (
    count_lengths,
    count_outliers,
    iqr_bounds,
    summarize_lengths,
)
from corpusmill.operators.joins import join_summaries
from corpusmill.operators.relabeling import LabelMap, normalize_labels
from corpusmill.storage.workspace import stage

# Metrics included in a before-and-after comparison.
COMPARED_METRICS = (
    "total_rows",
    "duplicates",
    "near_duplicates",
    "length_outliers",
    "empty_texts",
    "encoding_issues",
    "short_texts",
    "imbalance_ratio",
)


def _profile(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Compute and stage each text's length, quality flags and hashes in a single pass."""
    return stage(
        rows.select(
            *extra_cols,
            F.length("text").alias("length"),
            is_blank("text").alias("blank"),
            has_noise("text").alias("noisy"),
            digest("text").alias("exact"),
            digest(normalize_case_and_whitespace("text")).alias("form"),
        )
    )


def compute_quality_indicators(
    rows: DataFrame,
    by: Sequence[str] = (),
    min_length: int = MIN_LENGTH,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Return quality indicators as columns, with one row per group or one for the whole corpus.

    Quartiles and duplicates are computed within each group. Null texts count only toward
    ``total_rows`` and ``missing_text``. The text column is scanned once and never shuffled.
    """
    null_checks = {f"missing_{name}": isnull(name) for name in REQUIRED_COLUMNS}
    null_flags = (check.alias(name) for name, check in null_checks.items())
    profile = _profile(rows, *dict.fromkeys([*by, "label"]), *null_flags)
    lower, upper = iqr_bounds()
    length_stats = summarize_lengths(
        profile,
        col("length"),
        by,
        empty_texts=col("blank"),
        encoding_issues=col("noisy"),
        **{name: col(name) for name in null_checks},
    ).select(
        *by,
        (col("n") + col("missing_text")).alias("total_rows"),
        *null_checks,
        "empty_texts",
        "encoding_issues",
        count_lengths(lambda length: length < min_length).alias("short_texts"),
        count_lengths(lambda length: length > max_length).alias("long_texts"),
        count_outliers().alias("length_outliers"),
        lower.alias("iqr_lower"),
        upper.alias("iqr_upper"),
        col("minimum").alias("length_min"),
        col("maximum").alias("length_max"),
        *(
            col(name).alias(f"length_{name}")
            for name in ("mean", "std", "q1", "median", "q3")
        ),
    )

    text_counts = (
        profile.filter(isnotnull("exact")).groupBy(*by, "form", "exact").count()
    )
    duplicates_by_form = text_counts.groupBy(*by, "form").agg(
        F.sum(col("count") - 1).alias("duplicates"),
        (count("*") - 1).alias("near_duplicates"),
    )
    duplicate_cols = ["duplicates", "near_duplicates"]
    duplicate_stats = duplicates_by_form.groupBy(*by).agg(
        *(total(name).alias(name) for name in duplicate_cols)
    )

    class_size = when(isnotnull("label"), col("count"))
    imbalance = coalesce(F.max(class_size) / F.min(class_size), lit(1.0))
    label_counts = profile.groupBy(*by, "label").count()
    imbalance_stats = label_counts.groupBy(*by).agg(imbalance.alias("imbalance_ratio"))
    return join_summaries([length_stats, duplicate_stats, imbalance_stats], by).fillna(
        0, duplicate_cols
    )


def class_counts(rows: DataFrame, label_map: LabelMap = CANONICAL_LABELS) -> DataFrame:
    """Return each raw label (``spelling``) with its row count ``n`` and canonical ``label``."""
    counts = rows.filter(isnotnull("label")).groupBy("label").agg(count("*").alias("n"))
    return normalize_labels(counts.withColumn("spelling", col("label")), label_map)


def unpivot_metrics(
    summary: DataFrame, metric_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Unpivot numeric columns of a one-row summary into ``metric`` and ``value_col`` columns."""
    metrics = summary.select(*(col(name).cast("double") for name in metric_cols))
    return metrics.unpivot([], None, "metric", value_col)


def compute_quality_findings(
    rows: DataFrame,
    min_length: int = MIN_LENGTH,
    max_length: int = MAX_LENGTH,
    label_map: LabelMap = CANONICAL_LABELS,
) -> DataFrame:
    """Return all findings in long format: ``metric``, ``item``, ``value`` and ``canonical``.

    ``item`` is the column name for ``missing``, or the raw label for ``class_count`` and
    ``inconsistent_label``. ``canonical`` is the normalized value of an inconsistent label.
    """
    indicators = compute_quality_indicators(rows, (), min_length, max_length)
    column_name = regexp_extract("metric", "^missing_(.+)", 1)
    indicator_findings = (
        unpivot_metrics(indicators, indicators.columns)
        .withColumn("item", column_name)
        .withColumn("metric", regexp_replace("metric", "^missing_.+", "missing"))
        .filter((col("metric") != "missing") | (col("value") > 0))
    )
    is_inconsistent = col("label") != col("spelling")
    metrics = array(lit("class_count"), when(is_inconsistent, "inconsistent_label"))
    label_findings = class_counts(rows, label_map).select(
        explode(array_compact(metrics)).alias("metric"),
        col("spelling").alias("item"),
        col("n").cast("double").alias("value"),
        when(is_inconsistent, col("label")).alias("canonical"),
    )
    return label_findings.unionByName(indicator_findings, allowMissingColumns=True)


def compare_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before and after values of ``COMPARED_METRICS`` with difference and percent change."""
    metric_dfs = [
        findings.filter(col("metric").isin(*COMPARED_METRICS)).select(
            "metric", col("value").alias(name)
        )
        for name, findings in (("value_before", before), ("value_after", after))
    ]
    difference = col("value_after") - col("value_before")
    return join_summaries(metric_dfs, ["metric"]).withColumns(
        {
            "difference": difference,
            "change_pct": safe_divide(100 * difference, "value_before"),
        }
    )


def flag_issues(
    rows: DataFrame, min_length: int = MIN_LENGTH, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return one flag per issue type for each ``row_id``; null texts set only ``is_missing``.

    The first occurrence of each exact and normalized text is found by aggregation and joined back
    on ``row_id``. That key is unique on both sides, so duplicate texts cannot skew the join.
    """
    profile = _profile(rows, "row_id")

    def find_first_occurrences(key: str) -> DataFrame:
        first_ids = profile.groupBy(key).agg(F.min("row_id").alias("row_id"))
        return first_ids.select("row_id", lit(True).alias(f"first_{key}"))

    length = col("length")
    bounds = summarize_lengths(profile, length).select(array(*iqr_bounds())).scalar()
    flags = {
        "is_blank": col("blank"),
        "is_short": length < min_length,
        "is_long": length > max_length,
        "is_outlier": ~length.between(bounds[0], bounds[1]),
        "has_noise": col("noisy"),
        "is_duplicate": isnull("first_exact"),
        "is_near_duplicate": isnotnull("first_exact") & isnull("first_form"),
    }
    joined = profile.join(find_first_occurrences("exact"), "row_id", "left").join(
        find_first_occurrences("form"), "row_id", "left"
    )
    return joined.select(
        "row_id",
        isnull(length).alias("is_missing"),
        *((isnotnull(length) & flag).alias(name) for name, flag in flags.items()),
    )


def flag_script_mix(rows: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Count Latin and Cyrillic letters and flag texts where both scripts reach ``min_share``."""
    letter_counts = rows.filter(isnotnull("text")).select(
        "row_id",
        letter_count("text", "Latin").alias("n_latin"),
        letter_count("text", "Cyrillic").alias("n_cyrillic"),
    )
    minority_share = safe_divide(
        least("n_latin", "n_cyrillic"), col("n_latin") + col("n_cyrillic")
    )
    return letter_counts.withColumns(
        {
            "minority_share": minority_share,
            "is_mixed": (minority_share > 0) & (minority_share >= min_share),
        }
    )


def estimate_quality(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate distinct exact and normalized text counts and length quartiles per group.

    Distinct counts have about 1% error. Runs in one pass and shuffles only fixed-size sketches.
    """

    def estimate_distinct(text):
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(text), 14))

    quartiles = percentile_approx(
        F.length("text").cast("long"), [0.25, 0.5, 0.75], 1000
    )
    return (
        rows.filter(isnotnull("text"))
        .groupBy(*by)
        .agg(
            count("*").alias("n_texts"),
            estimate_distinct("text").alias("distinct_texts"),
            estimate_distinct(normalize_case_and_whitespace("text")).alias(
                "distinct_forms"
            ),
            quartiles[0].alias("length_q1"),
            quartiles[1].alias("length_median"),
            quartiles[2].alias("length_q3"),
        )
    )


def mark_estimated_outliers(
    rows: DataFrame, relative_error: float = 0.0002
) -> DataFrame:
    """Add ``text_length``, approximate ``q1`` and ``q3``, and a ``keep`` flag for non-outliers."""
    length = F.length("text").cast("long")
    with_length = rows.filter(isnotnull("text")).withColumn("text_length", length)
    q1, q3 = with_length.approxQuantile(
        "text_length", [0.25, 0.75], relative_error
    ) or (None, None)
    with_quartiles = with_length.withColumns(
        {"q1": lit(q1).cast("long"), "q3": lit(q3).cast("long")}
    )
    return with_quartiles.withColumn("keep", col("text_length").between(*iqr_bounds()))
