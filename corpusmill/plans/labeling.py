"""Jobs that automatically label the raw texts."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from corpusmill.annotation.chat import LanguageModel
from corpusmill.annotation.classifiers import (
    BatchClassifier,
    annotate,
    keyword_classifier,
)
from corpusmill.annotation.guidance import (
    select_confident_examples,
    draft_guide,
    propose_classes,
)
from corpusmill.annotation.live import LiveAnnotator
from corpusmill.annotation.prompts import batch_prompts
from corpusmill.annotation.replies import (
    explode_answers,
    apply_answers,
    failed_batches,
    prefer_existing_labels,
    parse_reply_log,
    filter_allowed_attempts,
)
from corpusmill.annotation.task import (
    SENTIMENT,
    SENTIMENT_FROM_EXCERPTS,
    AnnotationTask,
)
from corpusmill.operators.cleaning import CleaningPreset, clean
from corpusmill.operators.dedup import deduplicate_by_id
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.ranking import DEFAULT_SEED
from corpusmill.operators.relabeling import normalize_labels
from corpusmill.plans.review import report_annotation_quality, write_review_tasks
from corpusmill.sources.tables import read_table
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder, stage

__all__ = [
    "annotate_with_live_model",
    "annotate_with_supplied_classifier",
    "auto_label_texts",
    "build_batch_prompts",
    "clean_and_label_corpus",
    "examples_per_label",
    "failed_annotation_batches",
    "label_unlabeled_only",
    "parse_annotator_replies",
    "propose_taxonomy",
    "write_annotation_guide",
]


def _read_annotator_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotator_replies")


def _with_logged_labels(
    rows: DataFrame, data_dir: str, task: AnnotationTask
) -> DataFrame:
    replies_df = filter_allowed_attempts(
        _read_annotator_replies(rows.sparkSession, data_dir), task
    )
    return apply_answers(rows, explode_answers(parse_reply_log(replies_df), task), task)


def build_batch_prompts(
    spark: SparkSession, data_dir: str, task: AnnotationTask = SENTIMENT_FROM_EXCERPTS
) -> DataFrame:
    """Split the raw texts into consecutive batches and build one annotation prompt per batch."""
    return batch_prompts(read_table(spark, data_dir, "raw_texts"), task)


def parse_annotator_replies(
    spark: SparkSession, data_dir: str, task: AnnotationTask = SENTIMENT
) -> DataFrame:
    """Parse each logged reply into one row per text in its batch, allowing new labels."""
    replies_df = deduplicate_by_id(_read_annotator_replies(spark, data_dir), "reply_id")
    answers_df = explode_answers(
        parse_reply_log(replies_df), replace(task, allow_new_labels=True)
    )
    label = col("auto_label").alias("label")
    return answers_df.select(
        "reply_id", "position", "row_id", "usable", label, "confidence", "is_new"
    )


def failed_annotation_batches(
    spark: SparkSession, data_dir: str, task: AnnotationTask = SENTIMENT
) -> DataFrame:
    """Return the batches with no usable reply so that they can be retried."""
    return failed_batches(
        parse_reply_log(_read_annotator_replies(spark, data_dir)), task
    )


def auto_label_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    task: AnnotationTask = SENTIMENT,
) -> DataFrame:
    """Label all raw texts from the logged replies; write the labeled table and failed batches."""
    out = output_folder(spark, out_dir, "auto-label")
    replies_df = stage(
        parse_reply_log(
            filter_allowed_attempts(_read_annotator_replies(spark, data_dir), task)
        ).drop("reply")
    )
    VersionedTable(out / "failed_batches").add_version(
        failed_batches(replies_df, task), "json"
    )
    raw_df = read_table(spark, data_dir, "raw_texts")
    labeled_df = apply_answers(raw_df, explode_answers(replies_df, task), task)
    return VersionedTable(out / "labeled").write(labeled_df)


def label_unlabeled_only(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    task: AnnotationTask = SENTIMENT,
) -> DataFrame:
    """Keep existing source labels and fill missing ones from the logged replies."""
    raw_df = normalize_labels(read_table(spark, data_dir, "raw_texts"))
    labeled_df = prefer_existing_labels(
        _with_logged_labels(raw_df, data_dir, task), task
    ).select(
        "row_id",
        "text",
        isnotnull("label").alias("was_labeled"),
        "auto_label",
        "confidence",
        "is_disputed",
    )
    return VersionedTable(
        output_folder(spark, out_dir, "label-rest") / "labeled"
    ).write(labeled_df)


def clean_and_label_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: CleaningPreset | str = "aggressive",
    task: AnnotationTask = SENTIMENT,
) -> DataFrame:
    """Build a training table: clean, fill missing labels and queue disputed rows for review."""
    out = output_folder(spark, out_dir, "clean-and-label")
    raw_df = read_table(spark, data_dir, "raw_texts")
    cleaned_df = VersionedTable(out / "cleaned").write(clean(raw_df, preset))
    annotated_df = _with_logged_labels(cleaned_df, data_dir, task)
    labeled_df = VersionedTable(out / "labeled").write(
        prefer_existing_labels(annotated_df, task)
    )
    report_annotation_quality(labeled_df, out, task.threshold)
    write_review_tasks(labeled_df.filter("is_disputed"), "row_id", out, task.labels)
    return labeled_df.drop("collected_at")


def annotate_with_supplied_classifier(
    spark: SparkSession,
    data_dir: str,
    classifier: BatchClassifier = keyword_classifier,
    task: AnnotationTask = SENTIMENT_FROM_EXCERPTS,
) -> DataFrame:
    """Label the raw texts with the given batch classifier (keyword-based by default)."""
    annotated_df = annotate(read_table(spark, data_dir, "raw_texts"), classifier, task)
    return annotated_df.select("row_id", "auto_label", "confidence", "is_disputed")


def annotate_with_live_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: LanguageModel,
    task: AnnotationTask = SENTIMENT,
    only_unlabeled: bool = False,
    retry_seconds: float = 1.0,
) -> DataFrame:
    """Label the raw texts by calling an LLM. Reruns reuse the stored replies.

    With ``only_unlabeled``, labeled rows keep their label and are not sent to the model.
    """
    out = output_folder(spark, out_dir, "live-annotation")
    annotator = LiveAnnotator(model, task, retry_seconds=retry_seconds)
    texts_df = read_table(spark, data_dir, "raw_texts").filter(isnotnull("text"))
    if only_unlabeled:
        llm_labeled_df = annotator.annotate(
            texts_df.filter(isnull("label")), out / "replies"
        )
        prelabeled_df = normalize_labels(texts_df.filter(isnotnull("label")))
        labeled_df = prefer_existing_labels(
            llm_labeled_df.unionByName(prelabeled_df, allowMissingColumns=True), task
        )
    else:
        labeled_df = annotator.annotate(texts_df, out / "replies")
    return VersionedTable(out / "labeled").write(labeled_df)


def propose_taxonomy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: LanguageModel,
    task: AnnotationTask = SENTIMENT,
    sample_size: int = 100,
    seed: int = DEFAULT_SEED,
    named_labels: int = 50,
) -> DataFrame:
    """Use an LLM to assess existing labels from a sample of raw texts and propose a taxonomy."""
    raw_df = normalize_labels(read_table(spark, data_dir, "raw_texts"))
    taxonomy_df = propose_classes(raw_df, model, task, sample_size, seed, named_labels)
    out = output_folder(spark, out_dir, "taxonomy")
    return VersionedTable(out / "taxonomy").write(taxonomy_df, "json")


def examples_per_label(
    spark: SparkSession, data_dir: str, per_label: int = 5
) -> DataFrame:
    """Select high-confidence examples of each class for the annotation guide."""
    return select_confident_examples(
        read_table(spark, data_dir, "labeled_texts"), per_label=per_label
    )


def write_annotation_guide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: LanguageModel,
    task: AnnotationTask = SENTIMENT,
) -> DataFrame:
    """Have a language model write ``ANNOTATION_GUIDE.md``, and return the guide's sections."""
    guide = draft_guide(read_table(spark, data_dir, "labeled_texts"), model, task)
    (output_folder(spark, out_dir, "guide") / "ANNOTATION_GUIDE.md").write_text(guide)
    preamble, *parts = re.split(r"(?m)^#{1,2} +(.*)$", guide)
    sections = [("", preamble)] if preamble.strip() else []
    sections += zip(parts[::2], parts[1::2], strict=True)
    rows = [
        (i, heading.strip(), body.strip())
        for i, (heading, body) in enumerate(sections, 1)
    ]
    return create_local_dataframe(
        spark, rows, "position int, heading string, body string"
    )
