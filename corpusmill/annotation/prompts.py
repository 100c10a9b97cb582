"""Split a corpus into consecutive batches and build a prompt for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from corpusmill.annotation.task import SENTIMENT, AnnotationTask
from corpusmill.operators.joins import join_lookup
from corpusmill.operators.ranking import with_row_numbers, with_range_buckets
from corpusmill.storage.workspace import stage

_ANSWER_FORMAT = (
    "\n\nReply with only a JSON list and nothing else: one element per text, in the same order, "
    'each of the form {"label": "...", "confidence": 0.9}. The confidence runs from 0 for a '
    "guess to 1 for certainty."
)


def _build_instructions(task: AnnotationTask) -> str:
    if task.allow_new_labels:
        rule = "If none of them fits a text, name a new label in capital letters."
    else:
        rule = "Use only these labels; no other label is allowed."
    return (
        f"Task: {task.description}. Give each numbered text below one of these labels: "
        f"{', '.join(task.labels)}.\n{rule}\n\n"
    )


def _with_batch_ranges(texts: DataFrame, batch_size: int) -> DataFrame:
    """Add the partition key ``stretch``: the first batch number in the row's batch-aligned range.

    Row numbers are computed on the ids only, and used to shift each bucket boundary forward to
    the start of a batch.
    """
    bucketed = with_range_buckets(texts, "row_id")
    ids = bucketed.select("row_id", "bucket", col("bucket").alias("own_bucket"))
    batch_starts = with_row_numbers(ids, [], ["row_id"]).filter(
        (col("number") - 1) % batch_size == 0
    )
    first_batches = batch_starts.groupBy(col("own_bucket").alias("bucket")).agg(
        F.min("row_id").alias("edge"),
        ceil(F.min("number") / batch_size).alias("first_batch"),
    )
    preceding_window = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = ids.select("bucket").distinct().join(first_batches, "bucket", "left")
    bounds = stage(
        bounds.withColumn("batch_before", F.max("first_batch").over(preceding_window))
    )
    range_start = when(col("row_id") >= col("edge"), col("first_batch"))
    return join_lookup(bucketed, bounds, ["bucket"]).select(
        *texts.columns, coalesce(range_start, "batch_before").alias("stretch")
    )


def batch_prompts(df: DataFrame, task: AnnotationTask = SENTIMENT) -> DataFrame:
    """Return one row per batch with ``batch_no``, ``row_ids``, ``numbered_texts`` and ``prompt``.

    Batches are filled in ``row_id`` order regardless of gaps in the ids, so only the last batch
    can be partial. The texts are shuffled once.
    """
    excerpt = task.excerpt(col("text")).alias("text")
    texts = df.filter(isnotnull("text")).select("row_id", excerpt)
    offset = row_number().over(Window.partitionBy("stretch").orderBy("row_id")) - 1
    batch_no = col("stretch") + floor(offset / task.batch_size)
    batched = _with_batch_ranges(texts, task.batch_size).withColumn(
        "batch_no", batch_no
    )
    members = sort_array(collect_list(struct("row_id", "text"))).alias("members")
    lines = transform("members.text", lambda text, i: concat_ws(". ", i + 1, text))
    prompt = concat(
        lit(_build_instructions(task)), "numbered_texts", lit(_ANSWER_FORMAT)
    )
    return (
        batched.groupBy("stretch", "batch_no")
        .agg(members)
        .select(
            "batch_no",
            col("members.row_id").alias("row_ids"),
            array_join(lines, "\n").alias("numbered_texts"),
        )
        .withColumn("prompt", prompt)
    )
