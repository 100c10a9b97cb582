"""Logistic regression that minimizes the summed log loss plus half the squared L2 norm."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import coalesce

from corpusmill.learning.training_set import (
    MAX_ITERATIONS,
    Solution,
    TrainingSet,
    has_converged,
)

# Convergence tolerance for the gradient or the recent loss improvement. Each step improves the loss
# by about the squared gradient, which is lost in rounding error at much smaller tolerances.
TOLERANCE = 1e-7


def fit_logistic(data: TrainingSet, balanced: bool) -> Solution:
    """Fit a logistic regression, returning coefficients by class and term and intercepts by class.

    With two classes, the first class's score is fixed at 0. With more, the model is multinomial.
    """
    # Spark ML averages the loss, so the penalty is divided by the number of examples.
    estimator = LogisticRegression(
        regParam=1 / data.size,
        weightCol="weight",
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    train_df = data.shared_input()
    if balanced:
        weighted_df = train_df.withColumn("weight", coalesce("class_weight", "weight"))
        train_df = weighted_df.sortWithinPartitions("weight", "text_id")
    model = estimator.fit(train_df)
    coefficients = data.basis.by_term(model.coefficientMatrix.toArray())
    intercepts = model.interceptVector.toArray()
    if len(data.sizes) == 2:
        coefficients = np.insert(coefficients, 0, 0.0, axis=0)
        intercepts = np.insert(intercepts, 0, 0.0)
    converged = has_converged(model.summary.objectiveHistory, TOLERANCE, MAX_ITERATIONS)
    return Solution(coefficients, intercepts, converged)
