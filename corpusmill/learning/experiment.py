"""Active learning experiments that measure model quality on a small labeling budget."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, sort_array

from corpusmill.learning.classifier import (
    TextClassifier,
    check_model_key,
    evaluate_models,
)
from corpusmill.learning.concurrency import map_concurrently
from corpusmill.learning.selection import (
    BATCH_SIZE,
    RANDOM,
    STRATEGIES,
    certainty,
    check_strategies,
)
from corpusmill.learning.training import fit
from corpusmill.learning.training_set import TrainingSet, tokenize_examples
from corpusmill.operators.joins import join_lookup, create_local_dataframe, union_all
from corpusmill.operators.ranking import DEFAULT_SEED, random_key, top_rows
from corpusmill.operators.splits import SEED_SIZE, TEST_SHARE, active_learning_split
from corpusmill.storage.workspace import stage

# Models that select examples for labeling use a smaller vocabulary than the final model.
SELECTION_VOCABULARY_SIZE = 10_000


class _Step(NamedTuple):
    """One iteration of a strategy: the examples added and the resulting fitted model."""

    strategy: str
    iteration: int
    added: DataFrame
    model: TextClassifier


@dataclass(frozen=True)
class Experiment:
    """Runs active learning per strategy from a seed set, adding ``batch_size`` examples at a time.

    Each iteration fits a new vocabulary and model on the labeled set only and is evaluated on the
    same test set. Texts are tokenized once. Selection ranks only ids and scores, so the pool is
    never shuffled. All models are evaluated together in a single final pass.
    """

    strategies: Sequence[str] = STRATEGIES
    model_key: str = "logreg"
    iterations: int = 5
    batch_size: int = BATCH_SIZE
    seed_size: int = SEED_SIZE
    test_share: float = TEST_SHARE
    vocabulary_size: int = SELECTION_VOCABULARY_SIZE
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        check_strategies(self.strategies)
        check_model_key(self.model_key)

    def run(self, examples: DataFrame) -> DataFrame:
        """Run the experiment and return one row per strategy and iteration.

        Each row has ``n_labeled``, ``accuracy``, macro ``f1`` and ``added_ids``.
        """
        tokenized_df = tokenize_examples(examples)
        split_df = active_learning_split(
            tokenized_df, self.seed_size, self.test_share, self.seed
        )
        seed_df, pool_df, test_df = (
            split_df.filter(col("split") == name).select(*tokenized_df.columns)
            for name in ("seed", "pool", "test")
        )
        seed_df = stage(seed_df)
        initial_model = self._fit(seed_df)
        runs = map_concurrently(
            examples.sparkSession,
            lambda strategy: self._grow(
                _Step(strategy, 0, seed_df, initial_model), pool_df
            ),
            dict.fromkeys(self.strategies),
        )
        return _build_history([step for steps in runs for step in steps], test_df)

    def _fit(self, labeled_df: DataFrame) -> TextClassifier:
        with TrainingSet(labeled_df, self.vocabulary_size) as data:
            return fit(data, self.model_key)

    def _grow(self, initial_step: _Step, pool_df: DataFrame) -> list[_Step]:
        random_priority = random_key("batch", self.seed, "text_id")
        if initial_step.strategy == RANDOM:
            # Random selection is model-independent, so sample for all iterations in one pass.
            pool_df = _pick(pool_df, random_priority, self.iterations * self.batch_size)

        def compute_priority(model: TextClassifier) -> Column:
            if initial_step.strategy == RANDOM:
                return random_priority
            return certainty(initial_step.strategy, model.probabilities(col("tokens")))

        steps = [initial_step]
        labeled_df = initial_step.added
        for iteration in range(1, self.iterations + 1):
            remaining_df = pool_df.join(labeled_df, "text_id", "left_anti")
            batch_df = _pick(
                remaining_df, compute_priority(steps[-1].model), self.batch_size
            )
            labeled_df = labeled_df.unionByName(batch_df)
            steps.append(
                _Step(initial_step.strategy, iteration, batch_df, self._fit(labeled_df))
            )
        return steps


def _pick(pool_df: DataFrame, priority: Column, size: int) -> DataFrame:
    """Select the examples with the lowest priority values, staged so the result cannot change."""
    scores_df = pool_df.select("text_id", priority.alias("priority"))
    selected_df = stage(top_rows(scores_df, ["priority", "text_id"], size))
    return stage(
        join_lookup(pool_df, selected_df, ["text_id"], "left_semi").hint("rebalance")
    )


def _build_history(steps: Sequence[_Step], test_df: DataFrame) -> DataFrame:
    steps_df = create_local_dataframe(
        test_df.sparkSession,
        [(i, step.strategy, step.iteration) for i, step in enumerate(steps)],
        "model int, strategy string, iteration int",
    )
    metrics_df = evaluate_models([step.model for step in steps], test_df)
    added_df = (
        union_all(
            step.added.withColumn("model", lit(i)) for i, step in enumerate(steps)
        )
        .groupBy("model")
        .agg(sort_array(collect_list("text_id")).alias("added_ids"))
    )
    added_ids = coalesce("added_ids", array())
    cumulative_window = Window.partitionBy("strategy").orderBy("iteration")
    return (
        steps_df.join(metrics_df, "model", "left")
        .join(added_df, "model", "left")
        .select(
            "strategy",
            "iteration",
            F.sum(F.size(added_ids)).over(cumulative_window).alias("n_labeled"),
            "accuracy",
            col("f1_macro").alias("f1"),
            added_ids.alias("added_ids"),
        )
    )
