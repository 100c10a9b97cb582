"""Tests for text cleaning, label mappings, and the outputs of the cleaning and quality jobs."""

import json
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit

from corpusmill.functions.labels import CANONICAL_LABELS
from corpusmill.functions.text import WHITE_SPACE, clean_text, decode_entities, is_blank
from corpusmill.functions.times import utc_date
from corpusmill.operators.cleaning import drop_zscore_outliers, handle_missing
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.relabeling import (
    find_inverted_sources,
    normalize_labels,
    swap_labels,
)
from corpusmill.plans import cleaning, exploration, quality
from corpusmill.sources.tables import read_table
from tests.awkward import TABLES
from tests.support import make_df, read_output_table, write_tables

# Synthetic, intentionally malformed texts mapped to their expected cleaned values.
TEXT_CLEANING_CASES = {
    "a &amp;lt; b": "a &lt; b",
    "&lt;br&gt;x": "x",
    "it&#39;s &#8217;": "it's ’",
    "&AMP; &foo; &#x27; &#55357;": "&AMP; &foo; &#x27; &#55357;",
    "x<br />y": "x y",
    "a\x07b": "a b",
    "a\tb": "a\tb",
    "\u3000a\n\nb&nbsp;&#160;c": "a b c",
    "<" + "\U0001f642" * 60 + ">": "",
    "<" + "x" * 61 + "><>": "<" + "x" * 61 + "><>",
}

DATE_PARSING_CASES = {
    "2026-01-31T23:30:00-01:00": date(2026, 2, 1),
    "2026-02-01T00:30+0100": date(2026, 1, 31),
    "2026-02-01 23:30:00.123456789Z": date(2026, 2, 1),
    "2026-02-01T23:30": date(2026, 2, 1),
    "2026-02-01": date(2026, 2, 1),
    "2026": None,
    "2026-13-01T00:00:00+00:00": None,
    "": None,
}


def apply_column_function(spark, column_fn, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_clean_text_normalizes_malformed_text(spark):
    assert (
        apply_column_function(spark, clean_text, TEXT_CLEANING_CASES)
        == TEXT_CLEANING_CASES
    )


def test_utc_date_parses_iso_timestamps(spark):
    assert (
        apply_column_function(spark, utc_date, DATE_PARSING_CASES) == DATE_PARSING_CASES
    )


def test_is_blank_matches_whitespace_character_set(spark):
    characters_df = spark.range(sys.maxunicode + 1).select(
        decode_entities(concat(lit("&#"), "id", lit(";"))).alias("character")
    )
    blank_rows = characters_df.filter(is_blank("character")).collect()
    assert {row.character for row in blank_rows} == set(WHITE_SPACE)


def test_normalize_labels_is_consistent_across_mapping_sizes_and_types(spark):
    df = create_local_dataframe(
        spark, enumerate(["YES", "yes ", "1", None, "Other"]), "id int, label string"
    )
    small_map = CANONICAL_LABELS | {"Yes": "pos", "YES": "sure"}
    large_map = small_map | {f"code {i}": "neg" for i in range(500)}
    mapping_df = create_local_dataframe(
        spark, large_map.items(), "spelling string, canonical string"
    )
    for label_map in (small_map, large_map, mapping_df):
        labels = [
            row.label for row in sorted(normalize_labels(df, label_map).collect())
        ]
        assert labels == ["pos", "yes ", "pos", None, "Other"]
    assert normalize_labels(df, {}).collect() == df.collect()


def test_swap_labels_leaves_no_inverted_sources(spark, data):
    df = read_table(spark, data, "labeled_texts")
    assert find_inverted_sources(df).count() > 0
    assert (
        find_inverted_sources(swap_labels(df, find_inverted_sources(df))).count() == 0
    )


@pytest.mark.parametrize("texts", [["alone"], ["same", "size"]])
def test_zscore_filter_keeps_all_rows_when_stddev_is_zero_or_undefined(spark, texts):
    assert drop_zscore_outliers(
        make_df(spark, "raw_texts", enumerate(texts))
    ).count() == len(texts)


def test_unknown_preset_and_policy_are_rejected(spark, small_data):
    with pytest.raises(ValueError, match="Unknown cleaning preset"):
        cleaning.clean_corpus(spark, small_data, preset="ruthless")
    with pytest.raises(ValueError, match="Unknown policy"):
        handle_missing(read_table(spark, small_data, "raw_texts"), "guess")


def test_quality_stage_writes_findings_table_and_report(spark, tmp_path):
    comparison_df = quality.compare_quality(
        spark, write_tables(tmp_path / "in", **TABLES), tmp_path
    )
    row_count_metric = comparison_df.filter("metric = 'total_rows'").first()
    assert (
        len(read_output_table(spark, tmp_path / "cleaned"))
        == row_count_metric.value_after
    )
    findings = json.loads((tmp_path / "problems.json").read_text())
    assert (findings["total_rows"], findings["missing"]["text"]) == (
        len(TABLES["raw_texts"]),
        2,
    )
    assert {"label": "FALSE", "canonical": "neg", "rows": 3} in findings[
        "inconsistent_labels"
    ]
    change_cell = (
        f"| {row_count_metric.difference:+.0f} ({row_count_metric.change_pct:+.1f}%) |"
    )
    assert change_cell in (tmp_path / "QUALITY_REPORT.md").read_text()


def test_exploration_report_lists_classes_and_sources(spark, tmp_path):
    exploration.eda_report(spark, write_tables(tmp_path / "in", **TABLES), tmp_path)
    report = (tmp_path / "EXPLORATION_REPORT.md").read_text()
    assert "| total_rows | 30 |" in report and "| positive | 3 | 10.0% |" in report
    assert r"| RSS: https://feed.example/a\|b | 6 | 20.0% |" in report


def test_every_label_and_source_is_reported(spark, tmp_path):
    rows = [(n, f"text {n}", f'"label" {n}', f"source {n}") for n in range(1500)]
    data_dir = write_tables(tmp_path / "in", raw_texts=rows)
    quality.detect_quality_issues(spark, data_dir, tmp_path)
    findings = json.loads((tmp_path / "problems.json").read_text())
    assert findings["class_count"] == {row[2]: 1 for row in rows}
    exploration.eda_report(spark, data_dir, tmp_path)
    report = (tmp_path / "EXPLORATION_REPORT.md").read_text()
    assert all(f"| {name} | 1 |" in report for row in rows for name in row[2:])
