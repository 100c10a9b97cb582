"""Parse an annotator's free-form batch replies into one label and confidence per text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    try_add,
    try_variant_get,
    when,
)

from corpusmill.annotation.task import SENTIMENT, AnnotationTask, normalize_confidence
from corpusmill.functions.expressions import bind
from corpusmill.functions.json_values import as_string, extract_bracketed, with_json
from corpusmill.functions.text import strip
from corpusmill.operators.dedup import deduplicate_by_key

_CODE_FENCE = r"^```[a-z]*|```\z"
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _parse_answer(element: Column) -> Column:
    """Parse an array element into a (label, confidence) struct, or null if it is malformed."""
    raw_confidence = element["confidence"].cast("string")
    answer = struct(
        as_string(element["label"]).alias("label"),
        raw_confidence.try_cast("double").alias("confidence"),
    )
    is_valid = isnull(element["confidence"]) | raw_confidence.rlike(_NUMBER)
    return when(isnotnull(element) & is_valid, answer)


def with_answers(replies: DataFrame) -> DataFrame:
    """Parse each ``reply`` into ``answers`` aligned with its ``row_ids``, or null if invalid.

    The reply may be wrapped in a code fence or in prose. One malformed answer invalidates the
    whole reply, since the remaining answers may be misaligned.
    """
    unfenced = regexp_replace(strip("reply"), _CODE_FENCE, "")
    parsed = with_json(
        replies, "answers", unfenced, extract_bracketed("reply", "[", "]")
    )
    # Elements that are not JSON objects are cast to null.
    elements = try_variant_get(
        "answers", "$", "array<struct<label variant, confidence variant>>"
    )
    answers = transform(F.slice(elements, 1, size("row_ids")), _parse_answer)
    valid_answers = bind(answers, lambda arr: when(forall(arr, isnotnull), arr))
    return parsed.withColumn("answers", valid_answers)


def explode_answers(replies: DataFrame, task: AnnotationTask = SENTIMENT) -> DataFrame:
    """Explode ``row_ids`` and ``answers`` into one row per reply and requested text.

    Adds ``position``, ``row_id``, ``usable``, ``auto_label``, ``confidence`` and ``is_new``.
    Texts with no answer in the reply get the fallback label with confidence 0.
    """
    passthrough = [
        name for name in replies.columns if name not in ("reply", "row_ids", "answers")
    ]
    answer = get("answers", "pos")
    raw_label = answer["label"]
    confidence = when(isnull(answer), 0.0).otherwise(
        normalize_confidence(answer["confidence"])
    )
    exploded = replies.select(
        *passthrough, "answers", posexplode("row_ids").alias("pos", "row_id")
    )
    return exploded.select(
        *passthrough,
        (col("pos") + 1).alias("position"),
        "row_id",
        isnotnull("answers").alias("usable"),
        task.accepted_label(raw_label).alias("auto_label"),
        confidence.alias("confidence"),
        (isnotnull(raw_label) & isnull(task.known_label(raw_label))).alias("is_new"),
    )


def parse_reply_log(log: DataFrame) -> DataFrame:
    """Add ``row_ids`` (``n_texts`` consecutive ids from ``first_row_id``) and parse ``answers``."""
    offsets = sequence(lit(0), col("n_texts") - 1)
    row_ids = transform(offsets, lambda offset: try_add("first_row_id", offset))
    return with_answers(log.withColumn("row_ids", row_ids))


def filter_allowed_attempts(
    log: DataFrame, task: AnnotationTask = SENTIMENT
) -> DataFrame:
    """Keep replies whose attempt number is at most ``task.max_attempts``."""
    return log.filter(col("attempt") <= task.max_attempts)


def select_best_answers(answers: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id``, keeping the usable answer from the earliest attempt.

    Ties are broken by the smallest ``reply_id``. A text with only unusable replies keeps one of
    them. Duplicate rows and input order do not affect the result.
    """
    projected = answers.select(
        "row_id", "usable", "attempt", "reply_id", "auto_label", "confidence"
    )
    return deduplicate_by_key(
        projected, ["row_id"], [~col("usable"), "attempt", "reply_id"]
    )


def apply_answers(
    df: DataFrame, answers: DataFrame, task: AnnotationTask = SENTIMENT
) -> DataFrame:
    """Add ``auto_label``, ``confidence`` and ``is_disputed`` to every row, answered or not."""
    best = select_best_answers(answers).select("row_id", "auto_label", "confidence")
    fallback = {"auto_label": task.fallback_label, "confidence": 0.0}
    return task.flag_disputed(
        df.drop(*fallback).join(best, "row_id", "left").fillna(fallback)
    )


def prefer_existing_labels(
    annotated: DataFrame, task: AnnotationTask = SENTIMENT
) -> DataFrame:
    """Where ``label`` is not null, copy it to ``auto_label`` and set the confidence to 1."""
    overrides = {
        "auto_label": coalesce("label", "auto_label"),
        "confidence": when(isnotnull("label"), 1.0).otherwise(col("confidence")),
    }
    return task.flag_disputed(annotated.withColumns(overrides))


def failed_batches(replies: DataFrame, task: AnnotationTask = SENTIMENT) -> DataFrame:
    """Return batches with no valid reply in a parsed log, flagging those that exhausted retries."""
    n_attempts = size(collect_set("attempt"))
    return (
        filter_allowed_attempts(replies, task)
        .groupBy("first_row_id", "n_texts")
        .agg(
            bool_or(isnotnull("answers")).alias("answered"),
            n_attempts.alias("n_tries"),
            (n_attempts == task.max_attempts).alias("failed_all_tries"),
        )
        .filter(~col("answered"))
        .drop("answered")
    )
