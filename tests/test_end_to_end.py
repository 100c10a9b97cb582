"""End-to-end pipeline tests covering row counts, outputs and resuming after a failure."""

import json
import math

import pytest

from corpusmill.learning.experiment import Experiment
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.splits import train_test_split
from corpusmill.plans import end_to_end
from corpusmill.statements import render_sql
from tests.plain_models import ExactModel, macro_f1
from tests.plain_readers import read_enabled_source_rows
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    read_output_table,
    write_tables,
)
from tests.test_collection import deduplicate_rows


def stop(*arguments):
    raise ConnectionError("stopped")


def compute_reference_f1(spark, rows, model_key):
    examples = [(row["row_id"], row["text"], row["label"]) for row in rows]
    split_df = train_test_split(
        create_local_dataframe(
            spark, examples, "text_id long, text string, auto_label string"
        )
    )
    train_data, (test_texts, test_labels) = (
        zip(
            *split_df.filter(split_df.split == split_name)
            .select("text", "auto_label")
            .collect()
        )
        for split_name in ("train", "test")
    )
    return macro_f1(
        test_labels,
        ExactModel(*train_data, balanced=model_key == "logreg_balanced").predict(
            test_texts
        ),
    )


def test_interrupted_pipeline_resumes_and_matches_reference(
    spark, data, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"

    def run_pipeline(**options):
        return end_to_end.end_to_end_run(spark, data, output_dir, **options).collect()

    # Simulate a failure in the third stage after it has written its table.
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(end_to_end, "report_annotation_quality", stop)
        run_pipeline()
    monkeypatch.setattr(end_to_end.Run, "collect", stop)
    monkeypatch.setattr(end_to_end.Run, "clean", stop)
    stages = run_pipeline()

    collected = read_enabled_source_rows(data)
    raw = [
        {"row_id": i} | row
        for i, row in enumerate(deduplicate_rows(collected), start=1)
    ]
    cleaned = run_duckdb_query(
        write_tables(tmp_path / "in", raw_texts=raw), render_sql("clean_aggressive")
    )
    annotated = [
        row for row in cleaned if row["label"] in ("pos", "neg", "neutral", "mixed")
    ]
    n_annotated = len(annotated)
    assert [stage[:3] for stage in stages] == [
        ("collect", len(collected), len(raw)),
        ("clean", len(raw), len(cleaned)),
        ("annotate", len(cleaned), n_annotated),
        ("active_learning", n_annotated, 150),
        ("train", n_annotated, n_annotated - math.ceil(n_annotated / 5)),
    ]
    assert [stage.macro_f1 is None for stage in stages] == [
        True,
        True,
        True,
        False,
        False,
    ]
    model_key = json.loads((output_dir / "train" / "model_config.json").read_text())[
        "model_key"
    ]
    assert stages[-1].macro_f1 == pytest.approx(
        compute_reference_f1(spark, annotated, model_key), abs=0.005
    )
    assert_same_rows(read_output_table(spark, output_dir / "collect" / "raw"), raw)
    assert_same_rows(
        read_output_table(spark, output_dir / "clean" / "cleaned"), cleaned
    )
    report = (output_dir / "RUN_REPORT.md").read_text()
    for filename in ("QUALITY_REPORT.md", "history_margin.json", "model_config.json"):
        assert filename in report

    monkeypatch.setattr(end_to_end.Run, "train", stop)
    assert run_pipeline() == stages
    with pytest.raises(ValueError, match="other settings"):
        run_pipeline(preset="balanced")


def test_llm_annotates_unlabeled_rows_and_selects_classifier(
    spark, small_data, tmp_path
):
    # Stub the model with synthetic responses.
    def model(prompt):
        if "JSON list" in prompt:
            return json.dumps([{"label": "neutral", "confidence": 0.8}] * 10)
        return '{"model": "nb", "seed_size": 12}'

    options = {"experiment": Experiment(["random"], iterations=1), "model": model}
    stages = end_to_end.end_to_end_run(spark, small_data, tmp_path, **options).collect()
    assert stages[2].rows_in == stages[2].rows_out
    assert stages[3].rows_out == 12 + 20
    assert {
        row["confidence"]
        for row in read_output_table(spark, tmp_path / "annotate/labeled")
    } == {0.8, 1}
    assert (
        json.loads((tmp_path / "train/model_config.json").read_text())["model_key"]
        == "nb"
    )
