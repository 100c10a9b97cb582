"""Row deduplication by ID, key or text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from corpusmill.functions.text import digest


def deduplicate_by_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ID in a batch or streaming DataFrame.

    Streaming queries keep seen IDs in state. Spark would shuffle every duplicate of an ID to the
    same task, so each Arrow batch is deduplicated first, like partial aggregation in batch mode.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    if rows.isStreaming:
        rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    return rows.dropDuplicates([id_col])


def deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order: Sequence[Column | str],
    **aggs: Column,
) -> DataFrame:
    """Keep the first row per key according to ``order``.

    Uses an aggregation rather than a window: each task emits one row per key, so even a hot key
    with billions of rows adds almost no shuffle cost. ``aggs`` are additional per-key aggregates
    that add or replace columns.
    """
    passthrough_cols = [name for name in rows.columns if name not in aggs]
    first_row = min_by(struct(*passthrough_cols), struct(*order)).alias("first")
    agg_exprs = (agg.alias(name) for name, agg in aggs.items())
    return rows.groupBy(*key).agg(first_row, *agg_exprs).select("first.*", *aggs)


def deduplicate_by_text(
    rows: DataFrame,
    text_col: Column | str,
    order: Sequence[Column | str] = ("row_id",),
    **aggs: Column,
) -> DataFrame:
    """Keep the first row for each distinct ``text_col`` value, comparing texts by digest."""
    return deduplicate_by_key(rows, [digest(text_col)], order, **aggs)


def deduplicate_with_counts(
    rows: DataFrame, text_col: Column | str, variant: Column, variant_count_col: str
) -> DataFrame:
    """Keep the lowest-``row_id`` row per text, adding ``n_copies`` and a distinct variant count.

    The counts use only digests and IDs. Full texts are shuffled once, on the unique ``row_id``.
    """
    variant_counts = rows.groupBy(
        digest(text_col).alias("same"), variant.alias("variant")
    ).agg(F.min("row_id").alias("row_id"), count("*").alias("n_copies"))
    text_counts = variant_counts.groupBy("same").agg(
        F.min("row_id").alias("row_id"),
        F.sum("n_copies").alias("n_copies"),
        count("variant").alias(variant_count_col),
    )
    return rows.join(text_counts.drop("same"), "row_id")
