"""Inference and persistence for fitted text classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, arrow_udf, col, posexplode

from corpusmill.functions.labels import REVIEW_THRESHOLD, is_disputed
from corpusmill.functions.probabilities import most_probable
from corpusmill.functions.terms import get_tokens
from corpusmill.learning.vocabulary import Vocabulary
from corpusmill.operators.evaluation import (
    class_metrics,
    confusion_counts,
    overall_metrics,
)
from corpusmill.storage.folders import Location
from corpusmill.storage.tables import VersionedTable

# Supported model types, in tie-breaking order.
MODEL_NAMES = {
    "logreg": "Logistic regression",
    "logreg_balanced": "Logistic regression with class weights",
    "svm": "Calibrated linear support vector classifier",
    "nb": "Multinomial naive Bayes",
}


def check_model_key(model_key: str) -> None:
    if model_key not in MODEL_NAMES:
        raise ValueError(
            f"Unknown model {model_key!r}; choose from {', '.join(MODEL_NAMES)}."
        )


@dataclass(frozen=True)
class TextClassifier:
    """A vocabulary and an ensemble of linear models, used to represent all four model types.

    ``coefficients`` has shape (members, classes, terms) and ``intercepts`` (members, classes).
    Each ensemble member's scores are converted to probabilities by softmax or, for one-vs-rest
    models, by per-class sigmoids normalized to sum to 1. Probabilities are averaged over members.
    """

    model_key: str
    classes: tuple[str, ...]
    class_sizes: tuple[int, ...]
    vocabulary: Vocabulary
    coefficients: np.ndarray
    intercepts: np.ndarray
    one_against_rest: bool = False
    converged: bool = True

    def _probabilities(self, token_lists: pa.ListArray) -> np.ndarray:
        tfidf = self.vocabulary.weigh(token_lists)
        scores = np.empty((tfidf.n_rows, *self.intercepts.shape))
        for member, label in np.ndindex(self.intercepts.shape):
            products = tfidf.weight * self.coefficients[member, label][tfidf.term]
            scores[:, member, label] = (
                tfidf.row_sums(products) + self.intercepts[member, label]
            )
        if self.one_against_rest:
            scores = -np.logaddexp(0, -scores)
        exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return (exp_scores / exp_scores.sum(axis=2, keepdims=True)).mean(axis=1)

    def probabilities(self, tokens: Column) -> Column:
        """Return the class probabilities for a tokenized text, in the order of ``classes``."""

        @arrow_udf("array<double>")
        def class_probabilities(token_lists: pa.Array) -> pa.Array:
            values = self._probabilities(token_lists).ravel()
            offsets = np.arange(0, values.size + 1, len(self.classes), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, values)

        return class_probabilities(tokens)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, ``predicted_label`` and ``confidence``. Supports streaming."""
        scored_df = df.withColumn("probabilities", self.probabilities(get_tokens(df)))
        return scored_df.withColumns(
            {
                "predicted_label": most_probable("probabilities", self.classes),
                "confidence": array_max("probabilities"),
            }
        )

    def annotate(self, df: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
        """Add the predictions as ``auto_label``, ``confidence`` and ``is_disputed``."""
        annotations = {
            "auto_label": col("predicted_label"),
            "is_disputed": is_disputed(col("confidence"), threshold),
        }
        return (
            self.predict(df)
            .withColumns(annotations)
            .drop("probabilities", "predicted_label")
        )

    def configuration(self) -> dict[str, Any]:
        """Return the model's metadata and parameters, excluding per-term values."""
        return {
            "model_key": self.model_key,
            "model_name": MODEL_NAMES[self.model_key],
            "classes": list(self.classes),
            "class_sizes": list(self.class_sizes),
            "n_classes": len(self.classes),
            "vectorizer": {
                "n_terms": len(self.vocabulary.terms),
                "ngram_range": [1, 2],
            },
            "intercepts": self.intercepts.tolist(),
            "one_against_rest": self.one_against_rest,
            "converged": self.converged,
        }

    def term_table(self) -> pa.Table:
        """Return each term's ``rank``, ``idf`` and ``coefficients`` (by member, then class)."""
        n_terms = len(self.vocabulary.terms)
        term_coefficients = self.coefficients.reshape(self.intercepts.size, n_terms).T
        return pa.table(
            {
                "rank": np.arange(1, n_terms + 1),
                "term": self.vocabulary.terms,
                "doc_freq": self.vocabulary.doc_freq,
                "idf": self.vocabulary.idf,
                "coefficients": pa.array(
                    list(term_coefficients), pa.list_(pa.float64())
                ),
            }
        )

    def save(self, folder: Location) -> None:
        """Save the model as a new Parquet table version, with its configuration as metadata."""
        terms_df = folder.spark.createDataFrame(self.term_table())
        VersionedTable(folder).add_version(terms_df, **self.configuration())

    @classmethod
    def load(cls, folder: Location) -> TextClassifier:
        """Load the latest model version from ``folder``."""
        table = VersionedTable(folder)
        version = table.latest()
        if version is None:
            raise FileNotFoundError(f"No saved model at {folder.path}")
        terms = table.read_versions(version).toArrow().sort_by("rank")
        intercepts = np.array(version.note["intercepts"])
        flat_coefficients = terms["coefficients"].combine_chunks().flatten().to_numpy()
        coefficients = flat_coefficients.reshape(
            terms.num_rows, *intercepts.shape
        ).transpose(1, 2, 0)
        return cls(
            version.note["model_key"],
            tuple(version.note["classes"]),
            tuple(version.note["class_sizes"]),
            Vocabulary.from_arrow(terms),
            np.ascontiguousarray(coefficients),
            intercepts,
            version.note["one_against_rest"],
            version.note["converged"],
        )


def evaluate_models(models: Sequence[TextClassifier], examples: DataFrame) -> DataFrame:
    """Compute overall metrics per ``model`` index in a single pass over the examples."""
    tokens = col("tokens")
    predicted_labels = (
        most_probable(model.probabilities(tokens), model.classes) for model in models
    )
    predictions_df = examples.select(
        "auto_label", get_tokens(examples).alias("tokens")
    ).select(
        col("auto_label").alias("true_label"),
        posexplode(array(*predicted_labels)).alias("model", "predicted_label"),
    )
    group_keys = ["model"]
    return overall_metrics(
        class_metrics(confusion_counts(predictions_df, group_keys), group_keys),
        group_keys,
    )
