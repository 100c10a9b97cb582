"""Jobs that evaluate previously trained models from their stored class probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from corpusmill.functions.probabilities import top_label
from corpusmill.operators.evaluation import (
    class_metrics,
    confusion_counts,
    densify_confusion_matrix,
    overall_metrics,
)
from corpusmill.sources.tables import read_table
from corpusmill.storage.reports import dataframe_to_markdown, write_report
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder

__all__ = ["confusion_matrix", "evaluation_report", "per_class_report"]

_MODEL_KEY_COLUMNS = ["model_name"]
_CLASS_METRIC_COLUMNS = [
    "model_name",
    "class_label",
    "precision",
    "recall",
    "f1",
    "support",
]


def _compute_model_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts per model over distinct scored examples that have a true label."""
    scores_df = read_table(spark, data_dir, "model_scores")
    predictions_df = scores_df.filter(
        isnotnull("true_label") & isnotnull("probs")
    ).select(
        "model_name",
        "example_id",
        "true_label",
        top_label("probs").alias("predicted_label"),
    )
    return confusion_counts(predictions_df.distinct(), _MODEL_KEY_COLUMNS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's examples by true and predicted class, including zero counts."""
    return densify_confusion_matrix(
        _compute_model_confusion_counts(spark, data_dir), _MODEL_KEY_COLUMNS
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class."""
    return class_metrics(
        _compute_model_confusion_counts(spark, data_dir), _MODEL_KEY_COLUMNS
    ).select(*_CLASS_METRIC_COLUMNS)


def evaluation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's accuracy and averaged metrics, and write them as JSON and Markdown."""
    out = output_folder(spark, out_dir, "evaluate")
    class_metrics_df = class_metrics(
        _compute_model_confusion_counts(spark, data_dir), _MODEL_KEY_COLUMNS
    )
    saved_metrics_df = VersionedTable(out / "class_metrics").write(
        class_metrics_df, "json"
    )
    overall_df = VersionedTable(out / "metrics").write(
        overall_metrics(saved_metrics_df, _MODEL_KEY_COLUMNS), "json"
    )
    sorted_metrics_df = saved_metrics_df.select(*_CLASS_METRIC_COLUMNS).orderBy(
        "model_name", "class_label"
    )
    sections = {
        "Overall metrics": dataframe_to_markdown(
            overall_df.columns, overall_df.orderBy("model_name")
        ),
        "Metrics per class": dataframe_to_markdown(
            sorted_metrics_df.columns, sorted_metrics_df
        ),
    }
    write_report(out / "EVALUATION_REPORT.md", "Evaluation report", sections)
    return overall_df
