"""Streaming jobs that label texts from annotator replies, human reviews and a saved model.

Each call processes the files that have arrived since the last call with the same ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, when

from corpusmill.annotation import reviews
from corpusmill.annotation.replies import (
    explode_answers,
    select_best_answers,
    parse_reply_log,
    filter_allowed_attempts,
)
from corpusmill.annotation.task import SENTIMENT, AnnotationTask
from corpusmill.learning.classifier import TextClassifier
from corpusmill.operators.cleaning import normalize_corpus
from corpusmill.plans.training import fit_naive_bayes
from corpusmill.sources.tables import read_table, stream_table
from corpusmill.storage.tables import UpsertTable, VersionedTable
from corpusmill.storage.workspace import output_folder
from corpusmill.streaming.runner import UpsertSink, append_json_arrays, append_stream

__all__ = ["stream_auto_label", "stream_review_upsert", "stream_score_texts"]


def stream_auto_label(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
    task: AnnotationTask = SENTIMENT,
) -> DataFrame:
    """Apply annotator replies as they arrive, keeping the best answer so far for each text."""
    replies = stream_table(spark, data_dir, "annotator_replies", files_per_batch)
    row_ids = read_table(spark, data_dir, "raw_texts").select("row_id")
    out = output_folder(spark, out_dir, "label-stream")
    table = UpsertTable(out / "labels", ["row_id"], select_best_answers)
    labels = UpsertSink(table, out / "progress", compact).take_in(
        explode_answers(parse_reply_log(filter_allowed_attempts(replies, task)), task),
        prepare=lambda answers: select_best_answers(answers).join(row_ids, "row_id"),
    )
    answered = col("usable").alias("answered")
    return task.flag_disputed(
        labels.select("row_id", answered, "auto_label", "confidence")
    )


def _merge_review_counts(rows: DataFrame) -> DataFrame:
    """Aggregate review stats per ``text_id`` and update the labels from them."""
    columns = [
        name
        for name in rows.columns
        if name not in ("text_id", *reviews.REVIEW_STATS_COLUMNS)
    ]
    first_values = (first(name, ignorenulls=True).alias(name) for name in columns)
    merged = rows.groupBy("text_id").agg(
        *first_values, *reviews.review_stats_aggregates()
    )
    return reviews.apply_review_stats(merged, source_label="source_label")


def stream_review_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert new reviews into a stored copy of the labelled texts and return the reviewed rows.

    Reviews are matched against a stored index of text digests, and each micro-batch writes only
    the review stats of the affected rows, so no batch reads or writes the texts themselves.
    """
    out = output_folder(spark, out_dir, "review-stream")
    labeled = read_table(spark, data_dir, "labeled_texts")
    unreviewed = reviews.with_empty_review_stats(
        labeled.withColumn("source_label", col("label"))
    )
    initial_df = reviews.apply_review_stats(unreviewed)
    table = UpsertTable(out / "labeled", ["text_id"], _merge_review_counts)
    table.start_from(initial_df)
    index = VersionedTable(out / "text_index")
    if index.latest() is None:
        index.add_version(reviews.build_text_index(table.read()))

    def compute_review_stats(batch_df: DataFrame) -> DataFrame:
        return reviews.match_reviews(batch_df, index.read()).to(
            initial_df.schema.toNullable()
        )

    new_reviews = reviews.read_reviews(
        stream_table(spark, data_dir, "review_exports", files_per_batch)
    )
    merged = UpsertSink(table, out / "progress", compact).take_in(
        new_reviews, compute_review_stats
    )
    last_review_id = col("last_review.review_id").alias("last_review_id")
    return merged.filter(col("n_reviews") > 0).select(
        "text_id", "label", "auto_label", "confidence", "n_reviews", last_review_id
    )


def stream_score_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Classify new texts with a saved model and write disputed predictions as review tasks.

    The first call fits naive Bayes on the labelled texts and saves it; later calls reuse it.
    """
    out = output_folder(spark, out_dir, "score-stream")
    if VersionedTable(out / "model").latest() is None:
        fit_naive_bayes(read_table(spark, data_dir, "labeled_texts")).save(
            out / "model"
        )
    model = TextClassifier.load(out / "model")

    texts = normalize_corpus(
        stream_table(spark, data_dir, "raw_texts", files_per_batch)
    )
    task = when(col("is_disputed"), reviews.task_json("row_id", model.model_key)).alias(
        "task"
    )
    scored = model.annotate(texts).select(
        "row_id", "auto_label", "confidence", "is_disputed", task
    )
    predictions_dir = out / "predictions"
    append_stream(scored, predictions_dir, "parquet", out / "progress" / "predictions")

    # Derive review tasks from the stored predictions to avoid scoring each text twice.
    predictions = spark.readStream.schema(scored.schema).parquet(predictions_dir.path)
    tasks = predictions.filter("is_disputed").select("task")
    append_json_arrays(tasks, out / "review_tasks", out / "progress" / "review_tasks")
    return spark.read.schema(scored.schema).parquet(predictions_dir.path).drop("task")
