"""Jobs that detect and report data quality issues in the raw corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, length, struct, substring, to_json

from corpusmill.functions.text import MAX_LENGTH, MIN_LENGTH
from corpusmill.operators import quality
from corpusmill.operators.cleaning import CleaningPreset, clean
from corpusmill.sources.tables import read_table
from corpusmill.storage.folders import Location
from corpusmill.storage.reports import (
    DocumentPart,
    to_comma_separated_lines,
    format_json_prefix,
    markdown_table,
    format_signed_change,
    write_document,
    write_report,
)
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder

__all__ = [
    "approx_iqr_filter",
    "approx_quality_by_source",
    "compare_quality",
    "detect_quality_issues",
    "flag_row_issues",
    "flag_script_mix",
    "quality_by_source",
]


def _build_findings_json(findings_df: DataFrame) -> list[DocumentPart]:
    """Render findings as nested JSON. Per-label entries are unbounded, so Spark serializes them."""
    metrics = {"missing": {}}
    is_per_label = col("metric").isin("class_count", "inconsistent_label")
    for row in sorted(findings_df.filter(~is_per_label).collect()):
        value = (
            int(row.value)
            if row.value is not None and row.value.is_integer()
            else row.value
        )
        if row.metric == "missing":
            metrics["missing"][row.item] = value
        else:
            metrics[row.metric] = value

    def build_json_entries(metric: str, entry: Column) -> DataFrame:
        return to_comma_separated_lines(
            findings_df.filter(col("metric") == metric), "item", entry
        )

    row_count = col("value").cast("long").alias("rows")
    class_count_json = to_json(create_map("item", row_count))
    finding_json = to_json(struct(col("item").alias("label"), "canonical", row_count))
    return [
        format_json_prefix(metrics) + '  "class_count": {\n',
        build_json_entries(
            "class_count", substring(class_count_json, 2, length(class_count_json) - 2)
        ),
        '  },\n  "inconsistent_labels": [\n',
        build_json_entries("inconsistent_label", finding_json),
        "  ]\n}\n",
    ]


def _write_findings(findings_df: DataFrame, out: Location) -> DataFrame:
    saved_df = VersionedTable(out / "findings").write(findings_df)
    write_document(out / "problems.json", _build_findings_json(saved_df))
    return saved_df.drop("canonical")


def detect_quality_issues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_length: int = MIN_LENGTH,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Measure every kind of problem in the raw texts and write them to ``problems.json``."""
    raw_df = read_table(spark, data_dir, "raw_texts")
    findings_df = quality.compute_quality_findings(raw_df, min_length, max_length)
    return _write_findings(findings_df, output_folder(spark, out_dir, "quality"))


def clean_and_compare(
    raw: DataFrame, preset: CleaningPreset | str, out: Location
) -> DataFrame:
    """Write the ``raw`` findings, ``cleaned`` table and report; return before/after metrics."""
    cleaned_df = VersionedTable(out / "cleaned").write(clean(raw, preset))
    before_df = _write_findings(quality.compute_quality_findings(raw), out)
    after_df = quality.unpivot_metrics(
        quality.compute_quality_indicators(cleaned_df), quality.COMPARED_METRICS
    )
    comparison_df = VersionedTable(out / "comparison").write(
        quality.compare_metrics(before_df, after_df)
    )

    def to_display_value(value: float) -> float | int:
        return int(value) if value.is_integer() else value

    rows = sorted(
        comparison_df.collect(),
        key=lambda row: quality.COMPARED_METRICS.index(row.metric),
    )
    formatted_rows = [
        (
            metric,
            to_display_value(old),
            to_display_value(new),
            format_signed_change(difference, percent),
        )
        for metric, old, new, difference, percent in rows
    ]
    table = markdown_table(["Metric", "Before", "After", "Change"], formatted_rows)
    sections = {"Cleaning preset": f"`{preset}`", "Before and after": table}
    write_report(out / "QUALITY_REPORT.md", "Quality report", sections)
    return comparison_df


def compare_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: CleaningPreset | str = "aggressive",
) -> DataFrame:
    """Clean the raw texts and report quality metrics before and after cleaning."""
    raw_df = read_table(spark, data_dir, "raw_texts")
    return clean_and_compare(raw_df, preset, output_folder(spark, out_dir, "quality"))


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per source to identify noisy sources."""
    return quality.compute_quality_indicators(
        read_table(spark, data_dir, "raw_texts"), ["source"]
    ).select(
        "source",
        "total_rows",
        col("missing_text").alias("missing_texts"),
        "duplicates",
        "near_duplicates",
        "length_outliers",
        "empty_texts",
        "short_texts",
        "long_texts",
        "encoding_issues",
        "length_mean",
        "length_median",
        "imbalance_ratio",
    )


def flag_row_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the quality issues in each raw row for inspection or custom filtering."""
    return quality.flag_issues(read_table(spark, data_dir, "raw_texts"))


def flag_script_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag texts that mix Latin and Cyrillic scripts."""
    return quality.flag_script_mix(read_table(spark, data_dir, "raw_texts"))


def approx_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text counts and length quartiles per source in a single low-cost pass."""
    return quality.estimate_quality(
        read_table(spark, data_dir, "raw_texts"), ["source"]
    )


def approx_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag document length outliers using approximate quartiles."""
    flagged_df = quality.mark_estimated_outliers(
        read_table(spark, data_dir, "documents")
    )
    return flagged_df.select("doc_id", "text_length", "q1", "q3", "keep")
