"""Annotation task configuration and rules for normalizing labels and confidence scores."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, lower, substring

from corpusmill.functions.expressions import lookup
from corpusmill.functions.labels import REVIEW_THRESHOLD, SENTIMENT_LABELS, is_disputed

# Used when an answer does not include a confidence.
DEFAULT_CONFIDENCE = 0.5


@dataclass(frozen=True)
class AnnotationTask:
    """Configuration for an annotation run.

    Texts are sent in batches of ``batch_size``, with up to ``max_attempts`` attempts per batch. A
    text without a valid answer gets the first label with confidence 0, which flags it for review.
    Texts are sent in full unless ``excerpt_length`` truncates them to limit request cost.
    """

    labels: tuple[str, ...] = SENTIMENT_LABELS
    description: str = "sentiment analysis"
    allow_new_labels: bool = False
    threshold: float = REVIEW_THRESHOLD
    batch_size: int = 10
    max_attempts: int = 3
    excerpt_length: int | None = None

    def __post_init__(self) -> None:
        if not self.labels:
            raise ValueError("An annotation task needs at least one label.")
        if self.batch_size < 1 or self.max_attempts < 1:
            raise ValueError(
                "The batch size and the number of attempts must be positive."
            )

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> AnnotationTask:
        """Build a task from the ``annotation`` section and ``task.type`` of parsed settings."""
        description = (settings.get("task") or {}).get("type", cls.description)
        options = {"description": description, **(settings.get("annotation") or {})}
        return cls(**options | {"labels": tuple(options.get("labels", cls.labels))})

    @property
    def fallback_label(self) -> str:
        return self.labels[0]

    def excerpt(self, text: Column) -> Column:
        """Return the text shown to an annotator, truncated to ``excerpt_length`` if set."""
        return (
            text
            if self.excerpt_length is None
            else substring(text, 1, self.excerpt_length)
        )

    def known_label(self, raw_label: Column) -> Column:
        """Return the configured label that matches ``raw_label`` case-insensitively, or null."""
        return lookup({label.lower(): label for label in self.labels}, lower(raw_label))

    def accepted_label(self, raw_label: Column) -> Column:
        """Resolve ``raw_label`` to a known label, a new label if allowed, or the fallback label."""
        new_label = raw_label if self.allow_new_labels else lit(None)
        return coalesce(
            self.known_label(raw_label), new_label, lit(self.fallback_label)
        )

    def flag_disputed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "is_disputed", is_disputed(col("confidence"), self.threshold)
        )


SENTIMENT = AnnotationTask()
SENTIMENT_FROM_EXCERPTS = AnnotationTask(excerpt_length=500)


def normalize_confidence(raw_confidence: Column) -> Column:
    """Clamp a confidence to [0, 1], replacing null with ``DEFAULT_CONFIDENCE``."""
    confidence = coalesce(raw_confidence, lit(DEFAULT_CONFIDENCE))
    return greatest(lit(0.0), least(lit(1.0), confidence))
