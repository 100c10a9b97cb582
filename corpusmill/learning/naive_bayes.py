"""Multinomial naive Bayes on TF-IDF weights, fitted with a single aggregation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from corpusmill.learning.training_set import Solution, TrainingSet


def fit_naive_bayes(data: TrainingSet) -> Solution:
    """Compute Laplace-smoothed log likelihoods by class and term, and unsmoothed log priors."""
    weight_sums = (
        data.rows.select(
            "label", data.vocabulary.coverage(col("tokens")).alias("found")
        )
        .select("label", inline(arrays_zip("found.term_ranks", "found.weights")))
        .groupBy("label", (col("term_ranks") - 1).alias("term"))
        .agg(F.sum("weights").alias("mass"))
        .toArrow()
    )
    smoothed_sums = np.ones((len(data.sizes), data.vocabulary.dimension))
    smoothed_sums[
        weight_sums["label"].to_numpy(), weight_sums["term"].to_numpy()
    ] += weight_sums["mass"].to_numpy()
    priors = np.array(list(data.sizes.values())) / data.size
    return Solution(
        np.log(smoothed_sums / smoothed_sums.sum(axis=1, keepdims=True)), np.log(priors)
    )
