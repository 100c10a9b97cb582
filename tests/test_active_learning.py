"""Test active learning strategies and experiments against plain Python reference models."""

import json
from collections import defaultdict

import numpy as np
import pytest

from corpusmill.learning.experiment import Experiment
from corpusmill.plans import active_learning, splitting
from corpusmill.statements import render_sql
from tests.awkward import TABLES
from tests.plain_models import ExactModel, macro_f1
from tests.support import (
    make_df,
    run_duckdb_query,
    read_output_table,
    read_table_rows,
    write_tables,
)


def test_experiment_matches_reference_implementation(spark, data, tmp_path):
    texts = {
        row["text_id"]: row["text"] for row in read_table_rows(data, "labeled_texts")
    }
    ids_by_split, labels = defaultdict(list), {}
    for row in sorted(splitting.seed_pool_test_split(spark, data).collect()):
        ids_by_split[row.split].append(row.text_id)
        labels[row.text_id] = row.auto_label
    y_true = [labels[i] for i in ids_by_split["test"]]
    history = sorted(
        active_learning.compare_strategies(spark, data, tmp_path).collect()
    )

    for strategy in ("entropy", "margin", "random"):
        steps = [step for step in history if step.strategy == strategy]
        assert [step.n_labeled for step in steps] == [50, 70, 90, 110, 130, 150]
        saved_history = json.loads((tmp_path / f"history_{strategy}.json").read_text())
        assert saved_history == [step.asDict() for step in steps]
        labeled_ids, pool_ids, expected_ids = (
            [],
            ids_by_split["pool"],
            ids_by_split["seed"],
        )
        for step in steps:
            if expected_ids is None:
                assert len(set(step.added_ids) & set(pool_ids)) == 20
            else:
                assert step.added_ids == expected_ids
            labeled_ids += step.added_ids
            pool_ids = [i for i in pool_ids if i not in step.added_ids]
            model = ExactModel(
                [texts[i] for i in labeled_ids],
                [labels[i] for i in labeled_ids],
                10_000,
            )
            y_pred = model.predict([texts[i] for i in ids_by_split["test"]])
            assert step.accuracy == pytest.approx(np.mean(np.array(y_true) == y_pred))
            assert step.f1 == pytest.approx(macro_f1(y_true, y_pred))

            sorted_probs = np.sort(model.probabilities([texts[i] for i in pool_ids]))
            confidence_scores = {
                "entropy": (sorted_probs * np.log(sorted_probs + 1e-10)).sum(axis=1),
                "margin": sorted_probs[:, -1] - sorted_probs[:, -2],
            }
            expected_ids = None
            if strategy in confidence_scores:
                expected_ids = sorted(
                    i
                    for _, i in sorted(
                        zip(confidence_scores[strategy].round(12), pool_ids)
                    )[:20]
                )
    assert "Best strategy" in (tmp_path / "ACTIVE_LEARNING_REPORT.md").read_text()


def test_cycle_adds_no_examples_after_pool_is_exhausted(spark, small_data, tmp_path):
    split_rows = splitting.seed_pool_test_split(spark, small_data).collect()
    available_ids = sorted(row.text_id for row in split_rows if row.split != "test")
    steps = sorted(
        active_learning.active_learning_cycle(spark, small_data, tmp_path).collect()
    )
    assert [step.n_labeled for step in steps] == [
        min(50 + 20 * i, len(available_ids)) for i in range(6)
    ]
    assert sorted(i for step in steps for i in step.added_ids) == available_ids
    assert (steps[5].added_ids, steps[5].f1) == ([], pytest.approx(steps[4].f1))
    assert (tmp_path / "history_entropy.json").exists()


@pytest.mark.parametrize(
    "options", [{"strategies": ["entropy", "luck"]}, {"model_key": "forest"}]
)
def test_rejects_unknown_strategy_or_model(options):
    with pytest.raises(ValueError, match="Unknown"):
        Experiment(**options)


def test_experiment_runs_with_naive_bayes_on_small_dataset(spark):
    rows = [
        {"text_id": i, "text": f"{word} number{i}", "auto_label": word}
        for i, word in enumerate(["good", "bad"] * 10)
    ]
    experiment = Experiment(["margin"], "nb", iterations=1, batch_size=3, seed_size=4)
    steps = sorted(experiment.run(make_df(spark, "labeled_texts", rows)).collect())
    assert [step.n_labeled for step in steps] == [4, 7] and steps[0].accuracy == 1


def test_next_batch_has_highest_entropy_under_reference_model(spark, data, tmp_path):
    labeled_rows = [
        r
        for r in read_table_rows(data, "labeled_texts")
        if None not in (r["text"], r["auto_label"])
    ]
    reference_model = ExactModel(
        [r["text"] for r in labeled_rows],
        [r["auto_label"] for r in labeled_rows],
        10_000,
    )
    cleaned_rows = run_duckdb_query(data, render_sql("clean_aggressive"))
    pool = {row["row_id"]: row["text"] for row in cleaned_rows if row["label"] is None}
    entropies = dict(zip(pool, reference_model.entropies(list(pool.values()))))

    batch = sorted(active_learning.next_batch_to_label(spark, data, tmp_path).collect())
    assert [row.rank for row in batch] == list(range(1, 21))
    assert batch == sorted(batch, key=lambda row: (-row.entropy, row.row_id))
    for row in batch:
        assert (row.text, row.pool_size) == (pool[row.row_id], len(pool))
        assert row.entropy == pytest.approx(entropies.pop(row.row_id), abs=0.02)
    assert max(entropies.values()) < batch[-1].entropy + 0.02
    tasks = [
        json.loads(line["value"])
        for line in read_output_table(spark, tmp_path / "review_tasks")
    ]
    assert {task["id"] for task in tasks if task["predictions"]} == {
        row.row_id for row in batch
    }
    assert {task["predictions"][0]["model_version"] for task in tasks} == {"logreg"}


def test_random_selection_samples_from_full_pool_per_model(spark, tmp_path):
    data_dir = write_tables(tmp_path, **TABLES)
    rows = sorted(active_learning.select_at_random(spark, data_dir).collect())
    small_pool_rows = rows[:3]
    large_pool_rows = rows[3:]
    assert {(row.example_id, row.pool_size) for row in small_pool_rows} == {
        (5, 3),
        (6, 3),
        (7, 3),
    }
    assert [(row.draw, row.pool_size) for row in large_pool_rows] == [
        (i, 30) for i in range(1, 21)
    ]
    assert len({row.example_id for row in large_pool_rows} & set(range(15, 45))) == 20
    assert rows == sorted(active_learning.select_at_random(spark, data_dir).collect())
    assert rows != sorted(
        active_learning.select_at_random(spark, data_dir, seed=1).collect()
    )


def test_report_lists_tables_in_experiment_order(spark, tmp_path):
    active_learning.active_learning_report(
        spark, write_tables(tmp_path / "in", **TABLES), tmp_path
    )
    report = "".join(
        part.read_text() for part in sorted(tmp_path.glob("report/*/part-*"))
    )
    _, first_section, second_section = report.split("## Experiment ")
    assert (
        "Best strategy: **random**" in first_section
        and "Best strategy: **entropy**" in second_section
    )
    assert first_section.rstrip().endswith(
        "| margin | 60 | -20 | -50.0000 |\n| random | 40 | 0 | 0.0000 |"
    )
    assert "| 60 | n/a | n/a | 0.6500 | 0.4750 | n/a | n/a |" in first_section
    assert len(read_output_table(spark, tmp_path / "histories")) == 8
