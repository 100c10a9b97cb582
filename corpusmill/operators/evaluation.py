"""Classification metrics, derived from confusion counts so predictions are aggregated only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
)

from corpusmill.functions.expressions import safe_divide
from corpusmill.storage.workspace import stage

_LABEL_PAIR_COLUMNS = ("true_label", "predicted_label")


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count examples (``n``) per group and observed (``true_label``, ``predicted_label``) pair."""
    return predictions.groupBy(*by, *_LABEL_PAIR_COLUMNS).agg(count("*").alias("n"))


def densify_confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero count for each unobserved pair of a group's classes."""
    staged_df = stage(counts)
    cells = staged_df.groupBy(*by).agg(
        array_union(*map(collect_set, _LABEL_PAIR_COLUMNS)).alias("classes")
    )
    for label_col in _LABEL_PAIR_COLUMNS:
        cells = cells.withColumn(label_col, explode("classes"))
    zeros = cells.select(*by, *_LABEL_PAIR_COLUMNS, lit(0).alias("n"))
    return (
        zeros.unionByName(staged_df)
        .groupBy(*by, *_LABEL_PAIR_COLUMNS)
        .agg(F.sum("n").alias("n"))
    )


def class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``support``, ``n_predicted``, ``n_correct``, precision, recall and F1 per class.

    Every true or predicted label appears as a ``class_label``. Division by zero yields 0.
    """
    is_true_label = col("side") == "true_label"
    flagged_df = counts.withColumn(
        "is_correct", col("true_label") == col("predicted_label")
    )
    long_df = flagged_df.unpivot(
        [*by, "n", "is_correct"], list(_LABEL_PAIR_COLUMNS), "side", "class_label"
    )

    def count_examples(condition):
        return F.sum(when(condition, col("n")).otherwise(0))

    totals = long_df.groupBy(*by, "class_label").agg(
        count_examples(is_true_label).alias("support"),
        count_examples(~is_true_label).alias("n_predicted"),
        count_examples(is_true_label & col("is_correct")).alias("n_correct"),
    )
    return totals.withColumns(
        {
            "precision": safe_divide("n_correct", "n_predicted"),
            "recall": safe_divide("n_correct", "support"),
            "f1": safe_divide(
                2 * col("n_correct"), col("support") + col("n_predicted")
            ),
        }
    )


def overall_metrics(per_class_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, macro averages and weighted F1 per group from :func:`class_metrics`."""
    total_support = F.sum("support")
    return per_class_df.groupBy(*by).agg(
        total_support.alias("test_size"),
        count("*").cast("int").alias("n_classes"),
        safe_divide(F.sum("n_correct"), total_support).alias("accuracy"),
        avg("precision").alias("precision_macro"),
        avg("recall").alias("recall_macro"),
        avg("f1").alias("f1_macro"),
        safe_divide(F.sum(col("f1") * col("support")), total_support).alias(
            "f1_weighted"
        ),
    )
