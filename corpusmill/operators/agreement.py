"""Agreement metrics between auto labels (``auto_label``, ``confidence``) and source ``label``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    stddev_samp,
    try_divide,
)

from corpusmill.functions.expressions import safe_divide, total
from corpusmill.functions.labels import REVIEW_THRESHOLD
from corpusmill.operators.distributions import exact_median, histogram
from corpusmill.operators.evaluation import class_metrics, confusion_counts
from corpusmill.operators.joins import join_summaries


def compute_agreement(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_pairs``, ``agreement`` and Cohen's ``kappa`` per group on rows with both labels.

    Kappa is null if there are no pairs, or if both columns contain the same single class, since
    chance agreement is then 1.
    """
    pairs = rows.dropna(subset=["label", "auto_label"]).select(
        *by,
        col("label").alias("true_label"),
        col("auto_label").alias("predicted_label"),
    )
    n_pairs = total("support")
    observed = safe_divide(F.sum("n_correct"), n_pairs)
    marginal_product_sum = F.sum(col("support").cast("double") * col("n_predicted"))
    expected = try_divide(marginal_product_sum, F.pow(n_pairs, 2))
    return (
        class_metrics(confusion_counts(pairs, by), by)
        .groupBy(*by)
        .agg(
            n_pairs.alias("n_pairs"),
            observed.alias("agreement"),
            try_divide(observed - expected, 1 - expected).alias("kappa"),
        )
    )


def summarize_annotations(
    rows: DataFrame,
    by: Sequence[str] = (),
    threshold: float = REVIEW_THRESHOLD,
    **aggs: Column,
) -> DataFrame:
    """Combine :func:`compute_agreement`, confidence and dispute metrics and ``aggs`` per group."""
    disputed_count = count_if(col("confidence") < threshold)
    summary = rows.groupBy(*by).agg(
        count("*").alias("total"),
        avg("confidence").alias("confidence_mean"),
        stddev_samp("confidence").alias("confidence_std"),
        disputed_count.alias("disputed_count"),
        safe_divide(disputed_count, count("*")).alias("disputed_share"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return join_summaries([summary, compute_agreement(rows, by)], by).fillna(
        0, ["n_pairs", "agreement"]
    )


def count_by_auto_label(rows: DataFrame) -> DataFrame:
    """Count rows per non-null ``auto_label``."""
    return rows.filter(isnotnull("auto_label")).groupBy("auto_label").count()


def compute_annotation_metrics(
    rows: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return one row with the :func:`summarize_annotations` metrics and the median confidence."""
    summaries = [
        summarize_annotations(rows, (), threshold),
        exact_median(rows, "confidence"),
    ]
    return join_summaries(summaries, ()).select(
        "total",
        "n_pairs",
        "agreement",
        "kappa",
        "confidence_mean",
        col("median").alias("confidence_median"),
        "confidence_std",
        "disputed_count",
        "disputed_share",
    )


def compute_confidence_histogram(
    rows: DataFrame, bins: int = 20, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute ``n`` and ``n_disputed`` in equal-width bins over the observed confidence range."""
    values = rows.select(col("confidence").alias("value")).dropna()
    bounds = values.agg(array(F.min("value"), F.max("value"))).scalar()
    with_bounds = values.withColumns(
        {"low": bounds[0], "high": bounds[1], "bins": lit(bins)}
    )
    return histogram(
        with_bounds, [], n=count("*"), n_disputed=count_if(col("value") < threshold)
    )
