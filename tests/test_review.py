"""Tests for human review task export, review import and spot checks."""

import json
from xml.etree import ElementTree

import pytest

from corpusmill.operators.agreement import compute_agreement
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.plans import labeling, review
from tests.awkward import TABLES
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_output_table,
    read_table_rows,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "in", **TABLES)


def expected_task(row):
    task = {"id": row["text_id"], "data": {"text": row["text"]}}
    if row["auto_label"] is not None:
        result = {"from_name": "label", "to_name": "text", "type": "choices"}
        result["value"] = {"choices": [row["auto_label"]]}
        prediction = {"model_version": "openrouter-api", "score": row["confidence"]}
        task["predictions"] = [prediction | {"result": [result]}]
    return task


def read_exported_tasks(spark, output_dir):
    part_files = max(output_dir.glob("review_tasks/v*")).glob("part-*.json")
    tasks = [
        task for part_file in part_files for task in json.loads(part_file.read_bytes())
    ]
    assert len(tasks) == len(read_output_table(spark, output_dir / "review_tasks"))
    return sorted(tasks, key=lambda task: task["id"])


def make_reviewed_task(task_id, text, choice):
    result = {"type": "choices", "value": {"choices": [choice] if choice else []}}
    return {
        "id": task_id,
        "data": {"text": text},
        "annotations": [{"result": [result]}],
    }


def test_exported_tasks_round_trip_and_are_replaced_on_rerun(spark, data_dir, tmp_path):
    rows = read_table_rows(data_dir, "labeled_texts")
    review.export_review_tasks(spark, data_dir, tmp_path, export_all=True)
    assert read_exported_tasks(spark, tmp_path) == list(map(expected_task, rows))

    low_confidence = [
        row for row in rows if row["confidence"] is not None and row["confidence"] < 0.7
    ]
    result = sorted(review.export_review_tasks(spark, data_dir, tmp_path).collect())
    assert read_exported_tasks(spark, tmp_path) == list(
        map(expected_task, low_confidence)
    )
    assert [json.loads(row.task_json) for row in result] == list(
        map(expected_task, low_confidence)
    )
    assert [(row.choice, row.score) for row in result] == [
        (row["auto_label"], row["auto_label"] and row["confidence"])
        for row in low_confidence
    ]
    choices = ElementTree.parse(tmp_path / "review_form.xml").iter("Choice")
    assert [choice.get("value") for choice in choices] == [
        "pos",
        "neg",
        "neutral",
        "mixed",
    ]


def test_import_reviews_is_idempotent(spark, data_dir, tmp_path):
    review.import_reviews(spark, data_dir, tmp_path)
    first_run_rows = read_output_table(spark, tmp_path / "labeled")
    review.import_reviews(spark, data_dir, tmp_path)
    assert_same_rows(read_output_table(spark, tmp_path / "labeled"), first_run_rows)
    assert {"source", "collected_at"} < set(first_run_rows[0])


def test_rerun_adds_new_rows_and_preserves_earlier_reviews(spark, tmp_path):
    rows = [(1, "old", None, None, None, "pos", 0.5), (2, "new"), (3, "also new")]
    for n_rows, review_id in ((1, 1), (3, 2)):
        exports = [
            (review_id, review_id, json.dumps(make_reviewed_task(None, None, "neg")))
        ]
        data_dir = write_tables(
            tmp_path / f"in{n_rows}",
            labeled_texts=rows[:n_rows],
            review_exports=exports,
        )
        result_df = review.import_reviews(spark, data_dir, tmp_path)
    actual = sorted(result_df.select("text_id", "auto_label", "reviewed").collect())
    assert actual == [(1, "neg", True), (2, "neg", True), (3, None, False)]


def test_export_files_are_imported_in_file_name_and_position_order(spark, tmp_path):
    rows = [(1, "a", None, None, None, "pos", 0.1), (2, "b", "pos"), (3, "b"), (4, "c")]
    data_dir = write_tables(tmp_path / "in", labeled_texts=rows)
    export_dir = tmp_path / "files"
    first_export = [
        make_reviewed_task(1, "a", "neg"),
        make_reviewed_task(1, "b", "mixed"),
        make_reviewed_task(4, "c", None),
    ]
    second_export = [
        make_reviewed_task(1, None, "neutral"),
        make_reviewed_task(4, "edited", "pos"),
        7,
    ]
    export_dir.mkdir()
    contents = {
        "1": "\ufeff" + json.dumps(first_export, indent=2),
        "2": json.dumps(second_export),
        "3": "[{",
        "4": "[]",
    }
    for name, content in contents.items():
        (export_dir / f"{name}.json").write_text(content)
    for _ in range(2):
        result_df = review.import_review_files(
            spark, data_dir, tmp_path / "out", export_path=str(export_dir)
        )
        assert sorted(result_df.collect()) == [
            ("1.json", 1, "neg", "by_id", 1, "neg", "neutral", False),
            ("1.json", 2, "mixed", "by_text", 2, "pos", "mixed", True),
            ("1.json", 3, None, "no_choice", None, None, None, False),
            ("2.json", 1, "neutral", "by_id", 1, "neg", "neutral", True),
            ("2.json", 2, "pos", "unmatched", None, None, None, False),
            ("2.json", 3, None, "no_choice", None, None, None, False),
        ]
    table = read_output_table(spark, tmp_path / "out" / "labeled")
    assert {row["text_id"]: row["confidence"] for row in table} == {
        1: 1,
        2: 1,
        3: None,
        4: None,
    }
    assert read_output_table(spark, tmp_path / "out" / "unreadable") == [
        {"file_name": "3.json"}
    ]


def test_clean_and_label_writes_output_of_every_step(spark, data_dir, tmp_path):
    rows = collect_rows(labeling.clean_and_label_corpus(spark, data_dir, tmp_path))
    disputed_ids = sorted(row["row_id"] for row in rows if row["is_disputed"])
    assert (
        disputed_ids
        == [task["id"] for task in read_exported_tasks(spark, tmp_path)]
        != []
    )
    assert len(read_output_table(spark, tmp_path / "cleaned")) == len(
        read_output_table(spark, tmp_path / "labeled")
    )
    metrics = json.loads((tmp_path / "quality_metrics.json").read_text())
    assert (metrics["total"], metrics["disputed_count"]) == (
        len(rows),
        len(disputed_ids),
    )


def test_spot_check_samples_distinct_non_null_rows(spark, data, tmp_path):
    columns = ("text_id", "text", "label", "auto_label")
    candidates = {
        tuple(row[name] for name in columns)
        for row in read_table_rows(data, "labeled_texts")
    }
    candidates = {row for row in candidates if None not in row}
    sample = sorted(review.spot_check_sample(spark, data, tmp_path).collect())
    assert [row.draw for row in sample] == list(range(1, 21))
    assert len({row[1:5] for row in sample} & candidates) == 20
    assert {row.n_candidates for row in sample} == {len(candidates)}
    assert all(row.agrees == (row.label == row.auto_label) for row in sample)
    report = json.loads((tmp_path / "spot_check.json").read_text())
    assert (
        report["agreement"] == sum(row.agrees for row in sample) / 20
        and "kappa" in report
    )
    assert sample == sorted(review.spot_check_sample(spark, data).collect())
    assert sample != sorted(review.spot_check_sample(spark, data, seed=7).collect())


def test_cohens_kappa_matches_textbook_example(spark):
    pairs = [("y", "y")] * 20 + [("y", "n")] * 5 + [("n", "y")] * 10 + [("n", "n")] * 15
    df = create_local_dataframe(
        spark, [*pairs, ("y", None)], "label string, auto_label string"
    )
    assert compute_agreement(df).first() == pytest.approx((50, 0.7, 0.4))
