"""Training data preparation for examples with ``text_id``, ``text`` and ``auto_label`` columns."""

from __future__ import annotations

import math
import threading
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from corpusmill.functions.terms import tokenize
from corpusmill.learning.concurrency import MAX_THREADS
from corpusmill.learning.vectors import SolverBasis
from corpusmill.learning.vocabulary import VOCABULARY_SIZE, Vocabulary
from corpusmill.operators.joins import join_lookup, create_local_dataframe, union_all
from corpusmill.storage.workspace import stage

# A solver that has not met its tolerance after this many iterations is reported as not converged.
MAX_ITERATIONS = 1000

# Each task returns a model-sized gradient per iteration, about the size of this many examples.
_MIN_ROWS_PER_TASK = 1000

# At this many examples per task, the overhead of the task and its gradient is negligible.
_TARGET_ROWS_PER_TASK = 200_000

# Spark ML stores a model's coefficients for all classes and terms in one JVM array.
_MAX_ARRAY_SIZE = 2**31 - 9


class Solution(NamedTuple):
    """Fitted model parameters and whether the solver converged."""

    coefficients: np.ndarray
    intercepts: np.ndarray
    converged: bool = True


def has_converged(
    losses: Sequence[float], tolerance: float, max_iterations: int
) -> bool:
    """Return whether a solver converged, given its initial and per-iteration losses.

    A solver also stops when its line search fails, which leaves the loss unchanged. That counts as
    convergence only if the last successful step's improvement was within the relative tolerance.
    """
    improvements = -np.diff(losses)
    if len(improvements) >= max_iterations:
        return False
    if len(improvements) == 0 or improvements[-1] != 0:
        return True
    nonzero_improvements = improvements[improvements != 0]
    return bool(
        len(nonzero_improvements) > 0
        and nonzero_improvements[-1] <= tolerance * losses[0]
    )


def tokenize_examples(examples: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens`` and ``n_chars`` and stage the result.

    Profiles, splits, vocabularies, vectors and tests can all reuse the result, so texts are read
    and tokenised once. Rows are rebalanced first because the staged files determine downstream
    partitioning. Input that is already tokenised is returned unchanged.
    """
    if "text" not in examples.columns:
        return examples
    derived_cols = length("text").alias("n_chars"), tokenize("text").alias("tokens")
    return stage(
        examples.hint("rebalance").select("text_id", "auto_label", *derived_cols)
    )


def balanced_weights(class_sizes: Mapping[str, int]) -> dict[str, float]:
    """Return weights that balance the classes, keeping total weight equal to the example count."""
    n_examples = sum(class_sizes.values())
    return {
        name: n_examples / (len(class_sizes) * size)
        for name, size in class_sizes.items()
    }


def _class_sizes(examples: DataFrame, n_terms: int) -> dict[str, int]:
    """Count examples per class, in code point order. Raise if the model would be too large."""
    max_classes = _MAX_ARRAY_SIZE // (n_terms + 1)
    counts = examples.groupBy("auto_label").count().take(max_classes + 1)
    if len(counts) > max_classes:
        raise ValueError(
            f"Spark ML cannot hold over {max_classes} classes of {n_terms} terms each."
        )
    return dict(sorted(counts))


class TrainingSet:
    """Examples with their vocabulary and class sizes, shared by all models fitted on them.

    ``rows`` has each example's ``tokens``, class index (``label``) and ``class_weight``.
    ``vocabulary`` is either a fitted vocabulary or the size of one to fit on the examples. Use as a
    context manager to unpersist the cached solver input on exit.
    """

    def __init__(
        self, examples: DataFrame, vocabulary: Vocabulary | int = VOCABULARY_SIZE
    ):
        examples = tokenize_examples(examples)
        n_terms = (
            vocabulary.dimension if isinstance(vocabulary, Vocabulary) else vocabulary
        )
        self.sizes = _class_sizes(examples, n_terms)
        self.size = sum(self.sizes.values())
        if not self.sizes:
            raise ValueError("There are no examples to train on.")
        if not isinstance(vocabulary, Vocabulary):
            vocabulary = Vocabulary.fit(examples, vocabulary, n_texts=self.size)
        self.vocabulary = vocabulary
        self.basis = SolverBasis(vocabulary, self.size)
        weights = balanced_weights(self.sizes)
        self.classes = create_local_dataframe(
            examples.sparkSession,
            [(name, index, weights[name]) for index, name in enumerate(self.sizes)],
            "auto_label string, label int, class_weight double",
        )
        texts = examples.select("text_id", "auto_label", "tokens")
        self.rows = join_lookup(texts, self.classes, ["auto_label"])
        self._shared: DataFrame | None = None
        self._sharing = threading.Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._shared is not None:
            self._shared.unpersist()
            self._shared = None

    def vectors(self) -> DataFrame:
        """Return the rows with ``tokens`` replaced by a ``features`` vector."""
        return self.rows.withColumn("features", self.basis.vectors(col("tokens"))).drop(
            "tokens"
        )

    def solver_input(self, vectors: DataFrame) -> DataFrame:
        """Add padding rows, ``weight`` and ``is_ballast`` to some or all of :meth:`vectors`.

        Partitions are sorted by ascending weight. Adding tiny losses to a large sum would cause
        systematic rounding errors that disrupt the solver's line search near the optimum.
        Input that is already prepared is returned unchanged.
        """
        if "is_ballast" in vectors.columns:
            return vectors
        examples = vectors.withColumns({"weight": lit(1.0), "is_ballast": lit(False)})
        padding = self.basis.ballast(vectors.sparkSession).withColumns(
            {"auto_label": lit(next(iter(self.sizes))), "is_ballast": lit(True)}
        )
        partitioned = partition_for_solver(union_all([examples, padding]), self.size)
        return partitioned.sortWithinPartitions("weight", "text_id")

    def shared_input(self) -> DataFrame:
        """Return the full :meth:`solver_input`, cached once for all models, folds and classes.

        Spark ML plans its input up to five times per fit, rerunning the upstream shuffles each
        time. Caching prevents that and, unlike a staged table, preserves the partitioning. The
        cache is disk-only to leave memory for the solvers, and lost partitions are recomputed from
        the staged tokens.
        """
        with self._sharing:
            if self._shared is None:
                self._shared = self.solver_input(self.vectors()).persist(
                    StorageLevel.DISK_ONLY
                )
                self._shared.count()
            return self._shared


def partition_for_solver(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition to one partition per cluster core, or fewer for small inputs."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(n_cores, n_rows // _MIN_ROWS_PER_TASK + 1), "text_id")


def partition_for_concurrent_fits(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce the solver input for one of several concurrent fits of ``n_rows`` rows each.

    Spark ML shuffles a full gradient per partition and iteration, and the other fits keep the
    remaining cores busy. Partitions are therefore coalesced, without a shuffle, to this fit's share
    of the cores, with a minimum of two. Large inputs keep more partitions to use idle cores.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        2, math.ceil(n_cores / MAX_THREADS), n_rows // _TARGET_ROWS_PER_TASK
    )
    return df.coalesce(n_partitions) if n_partitions < n_cores else df
