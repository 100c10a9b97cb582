"""Active learning strategies for selecting the next examples to label."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit, when

from corpusmill.functions.probabilities import SCORE_DECIMALS, entropy, margin
from corpusmill.operators.ranking import DEFAULT_SEED, random_key, top_rows_per_group

ENTROPY, MARGIN, RANDOM = STRATEGIES = ("entropy", "margin", "random")

BATCH_SIZE = 20

_EXAMPLE_KEY = ["model_name", "example_id"]


def check_strategies(names: Iterable[str]) -> None:
    for name in names:
        if name not in STRATEGIES:
            raise ValueError(
                f"Unknown strategy {name!r}; choose from {', '.join(STRATEGIES)}."
            )


def certainty(strategy: str, probabilities: Column | str) -> Column:
    """Return a sort key that puts the least certain rows first, by ``entropy`` or ``margin``."""
    if strategy == ENTROPY:
        return -F.round(entropy(probabilities), SCORE_DECIMALS)
    if strategy == MARGIN:
        return margin(probabilities)
    raise ValueError(
        f"{strategy!r} is no measure of uncertainty; choose {ENTROPY} or {MARGIN}."
    )


def _filter_unlabeled(scores: DataFrame) -> DataFrame:
    return scores.filter(isnull("true_label"))


def select_least_certain(
    scores: DataFrame, strategy: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Return each model's ``size`` least certain scored pool examples, with their ``rank``.

    ``scores`` must have ``model_name``, ``example_id``, ``true_label`` and ``probs``. Rows are
    deduplicated before ranking.
    """
    candidates = (
        _filter_unlabeled(scores)
        .filter(isnotnull("probs"))
        .select(
            *_EXAMPLE_KEY,
            certainty(strategy, "probs.p").alias("certainty"),
            (entropy if strategy == ENTROPY else margin)("probs.p").alias(strategy),
        )
    )
    order_by = ["certainty", "example_id"]
    ranked = top_rows_per_group(candidates.distinct(), ["model_name"], order_by, size)
    return ranked.select("model_name", "rank", "example_id", strategy)


def sample_random_batch(
    scores: DataFrame, size: int = BATCH_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``size`` pool examples per model, adding ``draw`` and ``pool_size``."""
    pool = _filter_unlabeled(scores).select(*_EXAMPLE_KEY).distinct()
    order_by = [random_key("batch", seed, *_EXAMPLE_KEY)]
    sampled = top_rows_per_group(pool, ["model_name"], order_by, size, "draw")
    pool_sizes = pool.groupBy("model_name").agg(count("*").alias("pool_size"))
    return sampled.join(pool_sizes, "model_name").select(
        "model_name", "draw", "example_id", "pool_size"
    )


def move_to_labeled(scores: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each example's ``membership`` and ``added_in`` step after labelling ``batch``."""
    steps = scores.select(*_EXAMPLE_KEY, when(isnotnull("true_label"), 0).alias("step"))
    added_in = F.min("step")
    return (
        steps.unionByName(batch.select(*_EXAMPLE_KEY, lit(1).alias("step")))
        .groupBy(*_EXAMPLE_KEY)
        .agg(
            when(isnull(added_in), "pool").otherwise("labeled").alias("membership"),
            added_in.alias("added_in"),
        )
    )
