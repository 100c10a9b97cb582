"""Class label normalization and confidence checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower

from corpusmill.functions.expressions import lookup

# The default taxonomy. The first label is the fallback for texts that could not be annotated.
SENTIMENT_LABELS = ("pos", "neg", "neutral", "mixed")

# Maps lowercase label aliases to their canonical class.
CANONICAL_LABELS = {
    "positive": "pos",
    "1": "pos",
    "true": "pos",
    "negative": "neg",
    "0": "neg",
    "false": "neg",
}

# Machine labels below this confidence go to human review.
REVIEW_THRESHOLD = 0.7


def normalize_label(
    label: Column | str, aliases: Mapping[str, str] = CANONICAL_LABELS
) -> Column:
    """Map a label to its canonical class, ignoring case. Unknown labels are left unchanged."""
    return coalesce(lookup(aliases, lower(label)), label)


def is_disputed(confidence: Column, threshold: float = REVIEW_THRESHOLD) -> Column:
    """Return whether the confidence is below the threshold, or false if it is null."""
    return coalesce(confidence < threshold, lit(False))
