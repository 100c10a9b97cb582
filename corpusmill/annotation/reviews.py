"""Export low-confidence rows to a human review tool and merge the results back."""

from __future__ import annotations

from collections.abc import Sequence
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)

from corpusmill.functions.expressions import bind, total
from corpusmill.functions.json_values import (
    as_integer,
    as_list,
    as_string,
    at,
    is_object,
    with_json,
)
from corpusmill.functions.labels import REVIEW_THRESHOLD, is_disputed
from corpusmill.functions.text import digest
from corpusmill.operators.dedup import deduplicate_by_id
from corpusmill.operators.joins import join_lookup, union_all
from corpusmill.storage.json_arrays import read_json_arrays
from corpusmill.storage.workspace import stage

# Names used in the review tool for the text field, the label control and the prediction source.
TEXT_FIELD = "text"
LABEL_FIELD = "label"
MODEL_VERSION = "openrouter-api"

# Per-row review statistics; see review_stats_aggregates.
REVIEW_STATS_COLUMNS = ("n_reviews", "first_review", "last_review")


def build_review_form(labels: Sequence[str]) -> str:
    """Build the review tool's XML config: a text field and a single-choice label selector."""
    view = ElementTree.Element("View")
    ElementTree.SubElement(view, "Text", name=TEXT_FIELD, value="$text")
    choices = ElementTree.SubElement(
        view,
        "Choices",
        name=LABEL_FIELD,
        toName=TEXT_FIELD,
        choice="single",
        showInLine="true",
    )
    choices.extend(ElementTree.Element("Choice", value=label) for label in labels)
    ElementTree.indent(view)
    return ElementTree.tostring(view, encoding="unicode") + "\n"


def task_json(id_col: str, model_version: str = MODEL_VERSION) -> Column:
    """Serialize a row as a JSON review task, pre-annotated with its ``auto_label`` if not null."""
    choice = struct(
        lit(LABEL_FIELD).alias("from_name"),
        lit(TEXT_FIELD).alias("to_name"),
        lit("choices").alias("type"),
        struct(array("auto_label").alias("choices")).alias("value"),
    )
    prediction = struct(
        lit(model_version).alias("model_version"),
        col("confidence").alias("score"),
        array(choice).alias("result"),
    )

    def serialize_task(*extra_fields: Column) -> Column:
        payload = struct(
            col(id_col).alias("id"), struct("text").alias("data"), *extra_fields
        )
        return to_json(payload, {"ignoreNullFields": "false"})

    annotated = serialize_task(array(prediction).alias("predictions"))
    return when(isnull("auto_label"), serialize_task()).otherwise(annotated)


def _final_choice(task: Column) -> Column:
    """Extract the first choice from a task's last annotation, which supersedes earlier ones."""
    annotations = as_list(
        coalesce(at(task, "$.annotations"), at(task, "$.completions"))
    )
    results = as_list(try_element_at(annotations, lit(-1)), "$.result")

    def is_choice(result: Column) -> Column:
        is_choices_type = as_string(at(result, "$.type")) == "choices"
        return is_choices_type & isnotnull(at(result, "$.value.choices[0]"))

    return bind(
        at(get(F.filter(results, is_choice), 0), "$.value.choices[0]"), as_string
    )


def _extract_review_fields(task: Column) -> list[Column]:
    return [
        is_object(task).alias("readable"),
        as_string(at(task, "$.data.text")).alias("review_text"),
        _final_choice(task).alias("choice"),
    ]


def read_reviews(exports: DataFrame) -> DataFrame:
    """Deduplicate and parse exported reviews.

    Returns one row per ``review_id`` with ``task_id``, ``readable``, ``review_text`` and
    ``choice``. ``exports`` may be a streaming DataFrame.
    """
    tasks = with_json(deduplicate_by_id(exports, "review_id"), "task", col("task_json"))
    return tasks.select("review_id", "task_id", *_extract_review_fields(col("task")))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an export file or a directory of them into the same columns as :func:`read_reviews`.

    ``review_id`` is a struct of ``file_name`` and ``position``. A file that is not a JSON array
    yields one row with a null position.
    """
    tasks = with_json(read_json_arrays(spark, [path]), "task", col("value"))
    return tasks.select(
        struct("file_name", "position").alias("review_id"),
        as_integer(at(col("task"), "$.id")).alias("task_id"),
        *_extract_review_fields(col("task")),
    )


def build_text_index(labeled: DataFrame) -> DataFrame:
    """Select the join keys for matching reviews: ``text_id`` and the ``digest`` of the text."""
    return labeled.select("text_id", digest("text").alias("digest"))


def review_stats_aggregates() -> list[Column]:
    """Return aggregates that merge partial review stats: count, first review and last review."""
    return [
        total("n_reviews").alias("n_reviews"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
    ]


def with_empty_review_stats(df: DataFrame) -> DataFrame:
    """Add the review stats columns with the defaults for an unreviewed row."""
    null_review = lit(None).cast("struct<review_id: bigint, choice: string>")
    zero = lit(0).cast("long")
    return df.withColumns(
        {"n_reviews": zero, "first_review": null_review, "last_review": null_review}
    )


def _match_by_id(review_keys: DataFrame, index: DataFrame) -> DataFrame:
    """Look up ``text_id`` by ``task_id``; the ``claimed`` digest must also match unless null."""
    accepted_digest = explode(array_distinct(array("digest", lit(None)))).alias(
        "accepted"
    )
    join_condition = [
        col("task_id") == col("text_id"),
        equal_null("claimed", "accepted"),
    ]
    return stage(
        review_keys.join(
            index.select("text_id", accepted_digest), join_condition, "left"
        )
    )


def _first_id_per_digest(index: DataFrame) -> DataFrame:
    return index.groupBy(col("digest").alias("claimed")).agg(
        F.min("text_id").alias("text_id")
    )


def resolve_review_matches(reviews: DataFrame, index: DataFrame) -> DataFrame:
    """Return each review's ``choice`` and its ``text_id``, matched as in :func:`match_reviews`.

    The ``outcome`` column is ``by_id``, ``by_text``, ``unmatched`` or ``no_choice``.
    """
    key_struct = struct("task_id", digest("review_text").alias("claimed"))
    join_key = when(isnotnull("choice"), key_struct).alias("claim")
    keyed_reviews = reviews.select("review_id", "choice", join_key)
    review_keys = keyed_reviews.select("claim").dropna().distinct()
    resolved = _match_by_id(review_keys.select("claim", "claim.*"), index)
    unresolved = resolved.filter(isnull("text_id")).drop("text_id")
    matches = {
        "by_id": resolved.filter(isnotnull("text_id")),
        "by_text": join_lookup(unresolved, _first_id_per_digest(index), ["claimed"]),
    }
    match_lookup = union_all(
        df.select("claim", lit(rule).alias("outcome"), "text_id")
        for rule, df in matches.items()
    )
    failure_reason = when(isnull("choice"), "no_choice").otherwise("unmatched")
    joined = join_lookup(keyed_reviews, stage(match_lookup), ["claim"], "left")
    return joined.withColumn("outcome", coalesce("outcome", failure_reason)).drop(
        "claim"
    )


def match_reviews(reviews: DataFrame, index: DataFrame) -> DataFrame:
    """Match reviews with a non-null choice to rows and aggregate their stats by ``text_id``.

    The tool may drop or replace ids, so an id match is accepted only if the review's text is null
    or equals that row's text. Otherwise the review is matched to the first row with the same text,
    or dropped if there is none. Reviews are pre-aggregated by id and text so that heavily reviewed
    rows do not skew the joins.
    """
    review = when(isnotnull("choice"), struct("review_id", "choice"))
    partial_stats = (
        reviews.groupBy("task_id", digest("review_text").alias("claimed"))
        .agg(
            count("choice").alias("n_reviews"),
            F.min(review).alias("first_review"),
            F.max(review).alias("last_review"),
        )
        .filter(col("n_reviews") > 0)
    )
    resolved = _match_by_id(partial_stats, index)
    by_text = (
        resolved.filter(isnull("text_id"))
        .groupBy("claimed")
        .agg(*review_stats_aggregates())
        .join(_first_id_per_digest(index), "claimed")
    )
    by_id = resolved.filter(isnotnull("text_id"))
    return (
        union_all([by_id, by_text]).groupBy("text_id").agg(*review_stats_aggregates())
    )


def apply_review_stats(
    df: DataFrame, source_label: str = "label", threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Update labels from the review stats columns in ``df``.

    The last review sets ``auto_label`` with confidence 1. The first review fills ``label`` where
    the source label is null.
    """
    confidence = when(isnotnull("last_review"), 1.0).otherwise(col("confidence"))
    return df.withColumns(
        {
            "label": coalesce(source_label, "first_review.choice"),
            "auto_label": coalesce("last_review.choice", "auto_label"),
            "confidence": confidence,
            "is_disputed": is_disputed(confidence, threshold),
        }
    )


def merge_reviews(
    labeled: DataFrame, reviews: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Apply reviews and set ``is_disputed`` and ``reviewed``, preserving all rows and columns."""
    review_stats = match_reviews(reviews, build_text_index(labeled))
    was_reviewed = col("reviewed") if "reviewed" in labeled.columns else lit(False)
    merged = apply_review_stats(
        labeled.join(review_stats, "text_id", "left"), threshold=threshold
    )
    return merged.withColumn("reviewed", was_reviewed | isnotnull("last_review")).drop(
        *REVIEW_STATS_COLUMNS
    )
