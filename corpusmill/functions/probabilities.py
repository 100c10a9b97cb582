"""Scoring functions over a row's class probabilities, given as an array of doubles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    coalesce,
    element_at,
    get,
    lit,
    ln,
    sort_array,
    struct,
    transform,
)

# Epsilon added to each probability to avoid log(0).
_LOG_FLOOR = 1e-10

# Scores are compared at this precision so that floating-point noise does not break ties.
SCORE_DECIMALS = 12


def entropy(probabilities: Column | str) -> Column:
    """Compute Shannon entropy in nats, summing in sorted order so class order has no effect."""
    return aggregate(
        sort_array(probabilities), lit(0.0), lambda acc, p: acc - p * ln(p + _LOG_FLOOR)
    )


def margin(probabilities: Column | str) -> Column:
    """Return the difference between the two highest probabilities."""
    sorted_desc = sort_array(probabilities, asc=False)
    second_highest = coalesce(get(sorted_desc, 1), lit(0.0))
    return F.round(get(sorted_desc, 0) - second_highest, SCORE_DECIMALS)


def most_probable(probabilities: Column | str, classes: Sequence[str]) -> Column:
    """Return the class with the highest probability. Ties resolve to the first class."""
    position = array_position(probabilities, array_max(probabilities))
    return element_at(lit(list(classes)), position.cast("int"))


def top_label(label_scores: Column | str) -> Column:
    """Return the ``label`` with the highest ``p`` in a struct array; ties use code point order."""
    sort_keys = transform(
        label_scores, lambda entry: struct(-entry["p"], entry["label"].alias("label"))
    )
    return array_min(sort_keys)["label"]
