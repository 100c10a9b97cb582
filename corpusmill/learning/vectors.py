"""TF-IDF features as Spark ML vectors, preconditioned for fast solver convergence."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from corpusmill.learning.vocabulary import Vocabulary, to_row_lists, to_struct_array

# Padding adds this to a feature's sum of squares: roughly the penalty-to-loss curvature ratio.
_PADDING_SQUARES = 4.0
_PADDING_WEIGHT = 1e-10

# Skip padding that would add less than this fraction of a term's sum of squared deviations.
_MIN_PADDING_RATIO = 0.25


def _squared_deviations(vocabulary: Vocabulary, n_texts: int) -> np.ndarray:
    """Estimate each term's sum of squared deviations, assuming L2-normalised vectors."""
    squares = vocabulary.doc_freq * vocabulary.idf**2
    return squares / squares.sum() * (n_texts - vocabulary.doc_freq)


class SolverBasis:
    """Duplicates each rare term's feature and adds a padding row giving the copies opposite signs.

    Spark ML scales every feature by its standard deviation while solving. A rare term has near-zero
    variance, so its penalty dominates the loss and the solver needs hundreds of extra iterations.
    Padding (``ballast``) rows have large values and near-zero weight, which gives every feature a
    reasonable variance. Examples depend only on the sum of a term's two coefficients and padding
    only on their difference, so mapping back recovers the model for the original terms.

    A term with enough variance keeps a single feature. Duplicating it would not save any iterations
    and would double its cost per iteration.
    """

    def __init__(self, vocabulary: Vocabulary, n_texts: int):
        self._vocabulary = vocabulary
        deviations = _squared_deviations(vocabulary, n_texts)
        self._widths = np.full(vocabulary.dimension, 2, np.int32)
        self._widths[
            np.flatnonzero(_MIN_PADDING_RATIO * deviations > _PADDING_SQUARES)
        ] = 1
        self._firsts = self._widths.cumsum(dtype=np.int32) - self._widths

    def _sparse(
        self,
        row: np.ndarray,
        term: np.ndarray,
        value: np.ndarray,
        duplicate_sign: int,
        n_rows: int,
    ) -> pa.StructArray:
        """Build sparse vectors from COO entries, applying the given sign to duplicate features."""
        widths = self._widths[term]
        row, columns, values = (
            array.repeat(widths) for array in (row, self._firsts[term], value)
        )
        duplicate_indices = widths.cumsum()[widths == 2] - 1
        columns[duplicate_indices] += 1
        values[duplicate_indices] *= duplicate_sign
        return to_struct_array(
            type=np.zeros(n_rows, np.int8),
            size=np.full(n_rows, self._widths.sum(), np.int32),
            indices=to_row_lists(row, n_rows, columns),
            values=to_row_lists(row, n_rows, values),
        )

    def vectors(self, tokens: Column) -> Column:
        """Convert tokens to an L2-normalised sparse feature vector."""

        @arrow_udf(VectorUDT())
        def features(token_lists: pa.Array) -> pa.Array:
            tfidf = self._vocabulary.weigh(token_lists)
            values = tfidf.weight / np.sqrt(self._widths)[tfidf.term]
            return self._sparse(tfidf.row, tfidf.term, values, 1, tfidf.n_rows)

        return features(tokens)

    def ballast(self, spark: SparkSession) -> DataFrame:
        """Build the padding rows, with ``text_id``, ``features``, ``label`` and ``weight``."""
        duplicated_terms = np.flatnonzero(self._widths == 2)

        @arrow_udf(VectorUDT())
        def features(row_ids: pa.Array) -> pa.Array:
            terms = duplicated_terms[row_ids.to_numpy()]
            values = np.full(len(terms), math.sqrt(_PADDING_SQUARES / _PADDING_WEIGHT))
            return self._sparse(np.arange(len(terms)), terms, values, -1, len(terms))

        ids_df = spark.range(len(duplicated_terms), numPartitions=1).toDF("text_id")
        return ids_df.withColumns(
            {
                "features": features("text_id"),
                "label": lit(0),
                "weight": lit(_PADDING_WEIGHT),
            }
        )

    def by_term(self, coefficients: np.ndarray) -> np.ndarray:
        """Map coefficients fitted on :meth:`vectors` back to one per term along the last axis."""
        return np.add.reduceat(coefficients, self._firsts, axis=-1) / np.sqrt(
            self._widths
        )
