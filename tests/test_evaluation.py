"""Tests for classification metrics, using confusion matrices with known results."""

import pytest

from corpusmill.operators.evaluation import class_metrics, overall_metrics
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.plans.evaluation import evaluation_report
from tests.support import read_output_table


def metrics(spark, *cells):
    per_class_df = class_metrics(
        create_local_dataframe(
            spark, cells, "true_label string, predicted_label string, n long"
        )
    )
    return sorted(per_class_df.collect()), overall_metrics(per_class_df).first()


def test_metrics_for_two_balanced_classes(spark):
    cells = [
        ("neg", "neg", 399),
        ("neg", "pos", 70),
        ("pos", "neg", 59),
        ("pos", "pos", 403),
    ]
    (neg, pos), overall = metrics(spark, *cells)
    assert neg[-3:] == pytest.approx((0.8712, 0.8507, 0.8608), abs=5e-5)
    assert pos[-3:] == pytest.approx((0.8520, 0.8723, 0.8620), abs=5e-5)
    assert overall == pytest.approx(
        (931, 2, 0.8614, 0.8616, 0.8615, 0.8614, 0.8614), abs=5e-5
    )


def test_class_with_no_predictions_scores_zero(spark):
    (_, pos), overall = metrics(spark, ("neg", "neg", 469), ("pos", "neg", 462))
    assert pos[-3:] == (0, 0, 0)
    assert (overall.accuracy, overall.f1_macro) == pytest.approx(
        (0.5038, 0.3350), abs=5e-5
    )


def test_evaluation_writes_report_and_class_metrics(spark, small_data, tmp_path):
    rows = evaluation_report(spark, small_data, tmp_path).collect()
    report = (tmp_path / "EVALUATION_REPORT.md").read_text()
    assert all(f"| {row.f1_weighted:.4f} |" in report for row in rows)
    assert len(read_output_table(spark, tmp_path / "class_metrics")) == sum(
        row.n_classes for row in rows
    )
