"""Label a corpus with a user-supplied batch classifier."""

from __future__ import annotations

import logging
import math
import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull
from pyspark.sql.pandas.types import from_arrow_type

from corpusmill.annotation.task import (
    SENTIMENT,
    DEFAULT_CONFIDENCE,
    AnnotationTask,
    normalize_confidence,
)

# Takes a list of texts and returns one mapping with "label" and "confidence" per text, in order.
BatchClassifier = Callable[[list[str]], Iterable[Mapping[str, Any]]]

# Sentiment lexicon for the built-in keyword classifier.
POSITIVE_WORDS = frozenset({"good", "great", "lovely"})
NEGATIVE_WORDS = frozenset({"bad", "awful", "dull"})

_PREDICTION_TYPE = pa.struct({"label": pa.string(), "confidence": pa.float64()})
_NULL_PREDICTION = (None, 0.0)


def keyword_classifier(texts: list[str]) -> Iterator[dict[str, Any]]:
    """Classify sentiment by counting positive and negative keywords, as a rule-based baseline.

    Confidence is the majority class's fraction of the keyword matches.
    """
    for text in texts:
        words = re.findall("[a-z]+", text.lower())
        n_pos = sum(map(words.count, POSITIVE_WORDS))
        n_neg = sum(map(words.count, NEGATIVE_WORDS))
        if n_pos == n_neg:
            yield {"label": "mixed" if n_pos else "neutral", "confidence": 0.5}
        else:
            confidence = max(n_pos, n_neg) / (n_pos + n_neg)
            yield {"label": "pos" if n_pos > n_neg else "neg", "confidence": confidence}


def _validate_prediction(pred: Mapping[str, Any]) -> tuple[str | None, float]:
    label = pred.get("label")
    confidence = float(pred.get("confidence", DEFAULT_CONFIDENCE))
    if math.isnan(confidence):
        raise ValueError("The confidence is not a number.")
    return (label if isinstance(label, str) else None), confidence


def _classify(
    classifier: BatchClassifier,
    texts: list[str],
    max_attempts: int,
    retry_seconds: float,
) -> list[tuple[str | None, float]]:
    """Return exactly one prediction per text, retrying errors and padding with null predictions."""
    preds = []
    for attempt in range(max_attempts):
        if attempt:
            time.sleep(retry_seconds * 2 ** (attempt - 1))
        try:
            preds = [
                _validate_prediction(pred)
                for pred in islice(classifier(list(texts)), len(texts))
            ]
            break
        except Exception as error:
            logging.getLogger(__name__).warning(
                "Try %d of a batch failed: %r", attempt + 1, error
            )
    return preds + [_NULL_PREDICTION] * (len(texts) - len(preds))


def annotate(
    df: DataFrame,
    classifier: BatchClassifier,
    task: AnnotationTask = SENTIMENT,
    retry_seconds: float = 1.0,
) -> DataFrame:
    """Return rows with non-null text, adding ``auto_label``, ``confidence`` and ``is_disputed``.

    Batches are built within each partition to avoid a shuffle. A batch that raises or returns
    invalid predictions is retried with exponential backoff starting at ``retry_seconds``.
    """
    size = task.batch_size
    max_attempts = task.max_attempts

    def classify_texts(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, size).to_pylist() for start in range(0, len(texts), size)
        )
        preds = (
            _classify(classifier, batch, max_attempts, retry_seconds)
            for batch in batches
        )
        return pa.array([pred for batch in preds for pred in batch], _PREDICTION_TYPE)

    # Marked non-deterministic so that Spark never calls the classifier twice for one row.
    classify_udf = arrow_udf(
        classify_texts, from_arrow_type(_PREDICTION_TYPE)
    ).asNondeterministic()
    texts = df.where(isnotnull("text"))
    classified = texts.withColumn("_answer", classify_udf(task.excerpt(col("text"))))
    label_columns = {
        "auto_label": task.accepted_label(col("_answer.label")),
        "confidence": normalize_confidence(col("_answer.confidence")),
    }
    return task.flag_disputed(classified.withColumns(label_columns).drop("_answer"))
