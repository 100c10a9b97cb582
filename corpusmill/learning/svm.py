"""One-vs-rest linear support vector classifiers, calibrated on held-out folds."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate, product

import numpy as np
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from corpusmill.learning.concurrency import map_concurrently
from corpusmill.learning.training_set import (
    MAX_ITERATIONS,
    Solution,
    TrainingSet,
    has_converged,
    partition_for_concurrent_fits,
)
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.splits import make_split_assigner

FOLDS = 3

# The solver stops when recent iterations improve by less than this fraction of the initial loss.
TOLERANCE = 1e-4


def fold_sizes(class_sizes: Mapping[str, int]) -> np.ndarray:
    """Return example counts by class and fold, assigning round-robin one class at a time."""
    offsets = np.array([0, *accumulate(class_sizes.values())])
    return np.diff((offsets[:, None] + FOLDS - 1 - np.arange(FOLDS)) // FOLDS, axis=0)


def _fit_platt_scaling(
    scored: DataFrame, n_pos: int, n_neg: int
) -> tuple[float, float]:
    """Fit the slope and intercept that map a classifier's score to log odds (Platt, 1999).

    Targets are smoothed away from 0 and 1 to keep the slope finite when the scores separate the
    examples perfectly. Each example is emitted once per label, weighted by its smoothed target.
    """
    target = when(col("label") == 1, (n_pos + 1) / (n_pos + 2)).otherwise(
        1 / (n_neg + 2)
    )
    score = array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1))
    weighted = scored.select(
        score.alias("features"),
        posexplode(array(1 - target, target)).alias("label", "weight"),
    )
    model = LogisticRegression(weightCol="weight").fit(weighted)
    return model.coefficients[0], model.intercept


def fit_hinge(data: TrainingSet, df: DataFrame, n_rows: int) -> LinearSVCModel:
    """Fit a linear SVM on ``df``, minimising total hinge loss plus half the squared weight norm."""
    estimator = LinearSVC(
        regParam=1 / n_rows,
        weightCol="weight",
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return estimator.fit(data.solver_input(df))


def fit_calibrated_svm(data: TrainingSet) -> Solution:
    """Fit log-odds coefficients by fold, class and term, and intercepts by fold and class.

    Each fold's classifiers are trained on the other folds with C = 1 and calibrated on the held-out
    fold. Every fit filters the same cached input, which avoids a shuffle.
    """
    sizes = fold_sizes(data.sizes).tolist()
    quotas = create_local_dataframe(
        data.rows.sparkSession,
        [
            (name, fold_counts[:-1])
            for name, fold_counts in zip(data.sizes, sizes, strict=True)
        ],
        "auto_label string, quotas array<bigint>",
    )
    folds_df = data.shared_input().transform(
        make_split_assigner(data.rows, quotas, "calibration folds")
    )
    folds_df = partition_for_concurrent_fits(folds_df, data.size - data.size // FOLDS)
    is_example = ~col("is_ballast")

    def fit_binary_svm(task: tuple[int, int]) -> Solution:
        fold, label = task
        n_pos = sum(sizes[label])
        n_holdout_pos = sizes[label][fold]
        n_holdout = sum(fold_counts[fold] for fold_counts in sizes)
        n_train = data.size - n_holdout
        if not (n_holdout and 0 < n_pos - n_holdout_pos < n_train):
            # Fall back to the class prior if the holdout is empty or training lacks either label.
            log_odds = math.log(n_pos / (data.size - n_pos))
            return Solution(np.zeros(data.vocabulary.dimension), log_odds)
        binary_df = folds_df.withColumn(
            "label", (is_example & (col("label") == label)).cast("int")
        )
        is_holdout = is_example & (col("part") == fold)
        svm = fit_hinge(data, binary_df.filter(~is_holdout), n_train)
        holdout_scores = svm.transform(binary_df.filter(is_holdout))
        slope, offset = _fit_platt_scaling(
            holdout_scores, n_holdout_pos, n_holdout - n_holdout_pos
        )
        return Solution(
            slope * data.basis.by_term(svm.coefficients.values),
            slope * svm.intercept + offset,
            has_converged(svm.summary().objectiveHistory, TOLERANCE, MAX_ITERATIONS),
        )

    shape = (FOLDS, len(sizes))
    solutions = map_concurrently(
        folds_df.sparkSession, fit_binary_svm, product(*map(range, shape))
    )
    coefficients, intercepts, converged = map(np.array, zip(*solutions, strict=True))
    return Solution(
        coefficients.reshape(*shape, -1), intercepts.reshape(shape), all(converged)
    )
