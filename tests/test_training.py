"""Tests for classifier convergence to the exact optimum, held-out accuracy and persistence."""

import json
from collections import Counter

import numpy as np
import pytest

from corpusmill.learning import logistic
from corpusmill.learning.classifier import MODEL_NAMES, TextClassifier
from corpusmill.learning.svm import fit_hinge
from corpusmill.learning.training import train
from corpusmill.learning.training_set import MAX_ITERATIONS, TrainingSet, has_converged
from corpusmill.operators.splits import ExampleColumns, select_examples
from corpusmill.plans import training
from corpusmill.sources.tables import read_table
from corpusmill.statements import render_sql
from corpusmill.storage.folders import Location
from tests.plain_models import ExactModel, hinge_loss_lower_bound, macro_f1
from tests.support import (
    make_df,
    run_duckdb_query,
    read_output_table,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def texts(data):
    return {
        row["text_id"]: row["text"] for row in read_table_rows(data, "labeled_texts")
    }


@pytest.fixture(scope="module")
def balanced_predictions(spark, data):
    return training.train_logreg_balanced(spark, data).collect()


def make_examples_df(spark, *pairs):
    rows = [
        {"text_id": i, "text": text, "auto_label": label}
        for i, (text, label) in enumerate(pairs)
    ]
    return make_df(spark, "labeled_texts", rows)


def side(rows, split):
    return [row for row in rows if row.split == split]


def assert_beats_majority_baseline(rows):
    test_rows = side(rows, "test")
    majority_count = max(Counter(row.auto_label for row in test_rows).values())
    assert sum(
        row.predicted_label == row.auto_label for row in test_rows
    ) >= majority_count + 0.1 * len(test_rows)


def assert_near_optimum(rows, texts, balanced):
    train_rows = side(rows, "train")
    labels = [row.auto_label for row in train_rows]
    exact_model = ExactModel(
        [texts[row.text_id] for row in train_rows], labels, balanced=balanced
    )
    actual = np.array([row.probabilities for row in rows])
    assert (
        np.abs(
            actual - exact_model.probabilities([texts[row.text_id] for row in rows])
        ).max()
        < 0.01
    )
    assert [row.predicted_label for row in rows] == [
        exact_model.classes[i] for i in actual.argmax(axis=1)
    ]


def test_logistic_regression(spark, data, texts):
    rows = training.train_logreg(spark, data).collect()
    assert_near_optimum(rows, texts, balanced=False)
    assert_beats_majority_baseline(rows)


def test_balanced_logistic_regression(balanced_predictions, texts):
    assert_near_optimum(balanced_predictions, texts, balanced=True)
    assert_beats_majority_baseline(balanced_predictions)
    class_counts = Counter(
        row.auto_label for row in side(balanced_predictions, "train")
    )
    for row in balanced_predictions:
        assert row.class_weight == class_counts.total() / (
            len(class_counts) * class_counts[row.auto_label]
        )


def test_calibrated_svm(spark, data):
    rows = training.train_calibrated_svm(spark, data).collect()
    assert_beats_majority_baseline(rows)
    assert np.allclose([sum(row.probabilities) for row in rows], 1)
    test_rows = side(rows, "test")
    accuracy = np.mean([row.predicted_label == row.auto_label for row in test_rows])
    assert np.mean([max(row.probabilities) for row in test_rows]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_svm_converges_near_optimum_before_max_iterations(spark, data):
    training_set = TrainingSet(
        select_examples(read_table(spark, data, "labeled_texts"))
    )
    train_df = training_set.vectors().selectExpr(
        "text_id", "features", "int(auto_label = 'pos') label"
    )
    svm = fit_hinge(training_set, train_df, training_set.size)
    rows = train_df.collect()
    features = np.array(
        [training_set.basis.by_term(row.features.toArray()) for row in rows]
    )
    signs = np.array([2 * row.label - 1 for row in rows])
    weights = training_set.basis.by_term(svm.coefficients.toArray())
    loss = np.maximum(0, 1 - signs * (features @ weights + svm.intercept)).sum()
    loss += weights @ weights / 2
    assert svm.summary().totalIterations < MAX_ITERATIONS
    assert 1 <= loss / hinge_loss_lower_bound(features, signs) < 1.01


def test_reports_non_convergence_at_max_iterations(
    spark, small_data, monkeypatch, caplog
):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    model = train(select_examples(read_table(spark, small_data, "labeled_texts")))
    assert model.configuration()["converged"] is False and "unconverged" in caplog.text


@pytest.mark.parametrize(
    ("losses", "converged"),
    [
        pytest.param([1.0], True, id="starts at the optimum"),
        pytest.param([1.0, 0.5, 0.49], True, id="meets the tolerance"),
        pytest.param(
            [1.0, 0.5, 0.5 - 1e-12, 0.5 - 1e-12], True, id="stalls at the optimum"
        ),
        pytest.param([1.0, 0.5, 0.5, 0.5], False, id="stalls on the way"),
        pytest.param([1.0, 1.0, 1.0], False, id="never moves"),
        pytest.param([1.0, 0.9, 0.8, 0.7, 0.6], False, id="runs out of iterations"),
    ],
)
def test_has_converged_distinguishes_convergence_from_stalling(losses, converged):
    assert has_converged(losses, tolerance=1e-7, max_iterations=4) is converged


def test_evaluates_saved_model_trained_on_source_labels(spark, data, tmp_path):
    metrics = sorted(training.evaluate_saved_model(spark, data, tmp_path).collect())
    train_rows = [
        r
        for r in read_table_rows(data, "labeled_texts")
        if None not in (r["text"], r["label"])
    ]
    test_rows = [
        r
        for r in run_duckdb_query(data, render_sql("clean_conservative"))
        if r["label"] is not None
    ]
    exact_model = ExactModel(
        [row["text"] for row in train_rows], [row["label"] for row in train_rows]
    )
    y_true = [row["label"] for row in test_rows]
    y_pred = exact_model.predict([r["text"] for r in test_rows])
    class_counts = Counter(row["label"] for row in train_rows)
    assert Counter({row.class_label: row.n_train for row in metrics}) == class_counts
    assert Counter({row.class_label: row.support for row in metrics}) == Counter(y_true)
    assert metrics[0].accuracy == pytest.approx(
        np.mean(np.array(y_true) == y_pred), abs=0.002
    )
    assert metrics[0].f1_macro == pytest.approx(macro_f1(y_true, y_pred), abs=0.002)

    documents_only_dir = write_tables(
        tmp_path / "in", documents=[tuple(row.values())[:3] for row in test_rows]
    )
    options = {
        "test_table": "documents",
        "test_columns": ExampleColumns("doc_id", "text", "lang"),
    }
    reloaded_metrics_df = training.evaluate_saved_model(
        spark, documents_only_dir, None, str(tmp_path / "model"), **options
    )
    assert [row[:5] for row in sorted(reloaded_metrics_df.collect())] == [
        row[:5] for row in metrics
    ]
    with pytest.raises(FileNotFoundError):
        training.evaluate_saved_model(
            spark, documents_only_dir, model_dir=str(tmp_path / "absent")
        )


def test_corrects_labels_before_retraining(spark, data, texts, tmp_path):
    rows = training.retrain_on_corrected_labels(spark, data, tmp_path).collect()
    swapped_labels = {
        row["text_id"]: row["label"]
        for row in run_duckdb_query(data, render_sql("swap_inverted_labels"))
    }
    labeled_rows, label_origins = read_table_rows(data, "labeled_texts"), {}
    for row in labeled_rows:
        row["label"] = swapped_labels[row["text_id"]]
        label_origins[row["text_id"]] = row["auto_label"] and "machine"
        if row["label"] in ("pos", "neg", "neutral", "mixed"):
            row["auto_label"], row["confidence"] = row["label"], 1
            label_origins[row["text_id"]] = "source"
    tables = {
        "labeled_texts": labeled_rows,
        "review_exports": read_table_rows(data, "review_exports"),
    }
    corrected_rows = run_duckdb_query(
        write_tables(tmp_path / "in", **tables), render_sql("import_reviews")
    )
    label_origins |= {
        row["text_id"]: "review" for row in corrected_rows if row["reviewed"]
    }
    assert sorted(row[:5] for row in rows) == sorted(
        (
            r["text_id"],
            r["label"],
            r["auto_label"],
            r["confidence"],
            label_origins[r["text_id"]],
        )
        for r in corrected_rows
    )
    valid_rows = [
        row for row in rows if None not in (texts[row.text_id], row.auto_label)
    ]
    assert_near_optimum(
        valid_rows, texts, balanced=rows[0].model_key == "logreg_balanced"
    )
    assert_beats_majority_baseline(valid_rows)
    assert read_output_table(spark, tmp_path / "swapped_sources")
    assert json.loads((tmp_path / "metrics.json").read_text())["converged"]


def test_final_model_is_saved_with_reports_and_reloaded_for_scoring(
    spark, data, balanced_predictions, tmp_path
):
    metrics = sorted(training.train_final_model(spark, data, tmp_path).collect())
    test_rows = side(balanced_predictions, "test")
    y_true = [row.auto_label for row in test_rows]
    y_pred = [row.predicted_label for row in test_rows]
    assert {row.model_key for row in metrics} == {"logreg_balanced"}
    assert {row.class_label: row.support for row in metrics} == Counter(y_true)
    assert sum(row.n_train for row in metrics) == len(balanced_predictions) - len(
        test_rows
    )
    assert metrics[0].accuracy == sum(row.n_correct for row in metrics) / len(test_rows)
    assert metrics[0].f1_macro == pytest.approx(np.mean([row.f1 for row in metrics]))
    assert metrics[0].f1_macro == pytest.approx(macro_f1(y_true, y_pred), abs=0.02)
    assert sum(
        cell["n"] for cell in read_output_table(spark, tmp_path / "confusion")
    ) == len(test_rows)
    assert json.loads((tmp_path / "model_config.json").read_text())[
        "classes"
    ] == sorted(set(y_true))
    assert (
        json.loads((tmp_path / "metrics.json").read_text())["accuracy"]
        == metrics[0].accuracy
    )
    assert f"{metrics[0].f1_macro:.4f}" in (tmp_path / "MODEL_REPORT.md").read_text()

    raw_only_dir = write_tables(
        tmp_path / "in", raw_texts=read_table_rows(data, "raw_texts")
    )
    scored_df = training.score_with_saved_model(
        spark, raw_only_dir, model_dir=str(tmp_path / "model")
    )
    labels = {
        row["row_id"]: row["label"]
        for row in run_duckdb_query(data, render_sql("normalize_labels"))
    }
    pairs = [(row.predicted_label, labels[row.row_id]) for row in scored_df.collect()]
    assert np.mean([a == b for a, b in pairs if {a, b} <= {"pos", "neg"}]) >= 0.65


def test_models_are_compared_on_same_split(spark, data):
    metrics_by_model = {
        row.model_key: row for row in training.compare_models(spark, data).collect()
    }
    assert set(metrics_by_model) == set(MODEL_NAMES)
    assert (
        len({(row.train_size, row.test_size) for row in metrics_by_model.values()}) == 1
    )
    best_key = max(MODEL_NAMES, key=lambda key: metrics_by_model[key].f1_macro)
    assert [key for key, row in metrics_by_model.items() if row.is_best] == [best_key]
    [profile] = run_duckdb_query(data, render_sql("choose_model_by_profile"))
    for key in ("logreg", "logreg_balanced", "svm"):
        assert (
            metrics_by_model[key].accuracy
            >= profile["max_class_size"] / profile["total"] + 0.1
        )


def test_top_features(spark, data):
    labeled_rows = read_table_rows(data, "labeled_texts")
    pos_neg_rows = [
        row
        for row in labeled_rows
        if row["text"] is not None and row["auto_label"] in ("pos", "neg")
    ]
    exact_model = ExactModel(
        [row["text"] for row in pos_neg_rows],
        [row["auto_label"] for row in pos_neg_rows],
    )
    coefficients = dict(zip(exact_model.terms, exact_model.coefficients[:, 1]))
    sorted_coefficients = sorted(coefficients.values())
    rows = training.top_features(spark, data).collect()
    assert sorted(row.rank for row in rows) == sorted([*range(1, 16)] * 2)
    for row in rows:
        assert row.coefficient == pytest.approx(coefficients[row.term], abs=0.01)
        index = -row.rank if row.side == "pos" else row.rank - 1
        assert row.coefficient == pytest.approx(sorted_coefficients[index], abs=0.01)


def test_pseudo_labels(spark, data):
    cleaned_by_id = {
        row["row_id"]: row
        for row in run_duckdb_query(data, render_sql("clean_conservative"))
    }
    pos_neg_rows = [
        row for row in cleaned_by_id.values() if row["label"] in ("pos", "neg")
    ]
    exact_model = ExactModel(
        [row["text"] for row in pos_neg_rows], [row["label"] for row in pos_neg_rows]
    )
    rows = training.pseudo_label_unlabeled(spark, data).collect()
    assert {row.row_id: row.label for row in rows} == {
        i: row["label"] for i, row in cleaned_by_id.items()
    }
    for row, p in zip(
        rows,
        exact_model.probabilities([cleaned_by_id[row.row_id]["text"] for row in rows]),
    ):
        assert (row.from_model, row.is_disputed) == (
            row.label is None,
            row.confidence < 0.7,
        )
        if row.from_model:
            assert row.confidence >= 0.5
            assert row.confidence == pytest.approx(
                p[int(row.auto_label == "pos")], abs=0.005
            )
        else:
            assert (row.auto_label, row.confidence) == (row.label, 1)


@pytest.mark.parametrize(
    ("labels", "model_key"), [("aab", "logreg"), ("aaaabc", "logreg_balanced")]
)
def test_converges_to_optimum_on_small_datasets(spark, texts, labels, model_key):
    sample = [text for text in texts.values() if text is not None][:57] + [
        "",
        "?",
        "one",
    ]
    sample_labels = [labels[i % len(labels)] for i in range(len(sample))]
    examples_df = make_examples_df(spark, *zip(sample, sample_labels))
    model = train(examples_df, model_key)
    actual = [row.probabilities for row in sorted(model.predict(examples_df).collect())]
    exact_model = ExactModel(
        sample, sample_labels, balanced=model_key == "logreg_balanced"
    )
    assert np.abs(actual - exact_model.probabilities(sample)).max() < 1e-6
    assert model.converged


@pytest.mark.parametrize(
    "rare", [[], [("odd one", "a")]], ids=["no rare terms", "rare terms"]
)
def test_only_rare_terms_add_a_second_solver_feature(spark, rare):
    pairs = [("good fun", "a"), ("bad day", "b"), ("plain news", "c")] * 100 + rare
    examples_df = make_examples_df(spark, *pairs)
    vectors = TrainingSet(examples_df).vectors().orderBy("text_id").collect()
    assert [row.features.numNonzeros() for row in vectors] == [3] * 300 + [6] * len(
        rare
    )
    sample, sample_labels = zip(*pairs)
    actual = [
        row.probabilities
        for row in sorted(train(examples_df).predict(examples_df).collect())
    ]
    assert (
        np.abs(actual - ExactModel(sample, sample_labels).probabilities(sample)).max()
        < 1e-6
    )


@pytest.mark.parametrize("model_key", MODEL_NAMES)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, model_key):
    examples_df = make_examples_df(
        spark, *[("good fun", "pos"), ("плохо и скучно", "neg")] * 3, ("", "rare")
    )
    model = train(examples_df, model_key)
    model.save(Location(spark, str(tmp_path)))
    loaded_model = TextClassifier.load(Location(spark, str(tmp_path)))
    predictions = sorted(model.predict(examples_df).collect())
    assert predictions == sorted(loaded_model.predict(examples_df).collect())
    assert [row.predicted_label for row in predictions[:2]] == ["pos", "neg"]


@pytest.mark.parametrize(
    ("pairs", "probabilities"),
    [
        ([("good", "pos"), ("fine", "pos")], [1]),
        ([("", "a"), ("?", "b"), ("x", "b")], [1 / 3, 2 / 3]),
    ],
    ids=["one class", "no terms"],
)
def test_predicts_class_priors_for_degenerate_training_data(
    spark, tmp_path, pairs, probabilities
):
    examples_df = make_examples_df(spark, *pairs)
    train(examples_df).save(Location(spark, str(tmp_path)))
    model = TextClassifier.load(Location(spark, str(tmp_path)))
    assert model.predict(examples_df).first().probabilities == pytest.approx(
        probabilities
    )


def test_train_rejects_empty_input_and_unknown_model(spark):
    with pytest.raises(ValueError, match="no examples"):
        train(make_examples_df(spark))
    with pytest.raises(ValueError, match="Unknown model"):
        train(make_examples_df(spark, ("good", "pos")), "forest")
