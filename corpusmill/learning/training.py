"""Training entry points for the four text classifier types."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame

from corpusmill.learning.classifier import TextClassifier, check_model_key
from corpusmill.learning.logistic import fit_logistic
from corpusmill.learning.naive_bayes import fit_naive_bayes
from corpusmill.learning.svm import fit_calibrated_svm
from corpusmill.learning.training_set import Solution, TrainingSet
from corpusmill.learning.vocabulary import VOCABULARY_SIZE


def fit(data: TrainingSet, model_key: str = "logreg") -> TextClassifier:
    """Fit the given model type. A model trained on a single class always predicts that class."""
    check_model_key(model_key)
    if len(data.sizes) == 1:
        solution = Solution(np.zeros((1, data.vocabulary.dimension)), np.zeros(1))
    elif model_key == "svm":
        solution = fit_calibrated_svm(data)
    elif model_key == "nb":
        solution = fit_naive_bayes(data)
    else:
        solution = fit_logistic(data, balanced=model_key == "logreg_balanced")
    if not solution.converged:
        logging.getLogger(__name__).warning(
            "The solver of %s stopped unconverged", model_key
        )
    return TextClassifier(
        model_key,
        tuple(data.sizes),
        tuple(data.sizes.values()),
        data.vocabulary,
        np.array(solution.coefficients, ndmin=3)[:, :, : len(data.vocabulary.terms)],
        np.array(solution.intercepts, ndmin=2),
        one_against_rest=model_key == "svm",
        converged=solution.converged,
    )


def train(
    examples: DataFrame,
    model_key: str = "logreg",
    vocabulary_size: int = VOCABULARY_SIZE,
) -> TextClassifier:
    """Fit a vocabulary and a model on all the examples."""
    check_model_key(model_key)
    with TrainingSet(examples, vocabulary_size) as data:
        return fit(data, model_key)
