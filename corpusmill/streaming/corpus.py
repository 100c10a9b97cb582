"""Streaming jobs for text ingestion, cleaning and quality monitoring.

Each call processes the files that have arrived since the last call with the same ``out_dir``.
No watermarks are set, so late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit

from corpusmill.functions.text import (
    MAX_LENGTH,
    MIN_LENGTH,
    digest,
    has_noise,
    is_blank,
    normalize_case_and_whitespace,
)
from corpusmill.functions.times import utc_date
from corpusmill.operators.cleaning import normalize_corpus
from corpusmill.operators.dedup import deduplicate_by_key
from corpusmill.sources.entries import select_text_rows
from corpusmill.sources.specs import DEFAULT_SETTINGS, FEED
from corpusmill.sources.tables import read_table, stream_table
from corpusmill.sources.web import read_responses
from corpusmill.storage.tables import UpsertTable
from corpusmill.storage.workspace import output_folder
from corpusmill.streaming.runner import UpsertSink

__all__ = ["stream_clean_texts", "stream_daily_source_quality", "stream_feed_ingest"]


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Incrementally ingest feed polls, deduplicating entries by text across overlapping polls.

    The streaming state holds only the ids of the responses already seen.
    """
    specs = read_table(spark, data_dir, "source_specs").filter(
        DEFAULT_SETTINGS.is_enabled()
    )
    responses = stream_table(spark, data_dir, "http_responses", files_per_batch)
    feed_entries = select_text_rows(read_responses(specs, responses, [FEED])).select(
        digest("text").alias("text_digest"),
        "position",
        "text",
        "label",
        "source",
        col("item_id").alias("response_id"),
        lit(1).alias("times_listed"),
        col("fetched_at").alias("last_seen"),
    )

    def deduplicate_entries(df: DataFrame) -> DataFrame:
        aggregates = {
            "times_listed": F.sum("times_listed"),
            "last_seen": F.max("last_seen"),
        }
        return deduplicate_by_key(
            df, ["text_digest"], ["response_id", "position"], **aggregates
        )

    out = output_folder(spark, out_dir, "feed-stream")
    table = UpsertTable(out / "entries", ["text_digest"], deduplicate_entries)
    merged_entries = UpsertSink(table, out / "progress", compact).take_in(feed_entries)
    return merged_entries.drop("text_digest", "position")


def stream_clean_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Normalize new texts and upsert them into a corpus, dropping short texts and near-duplicates.

    The query is stateless. Deduplication runs against the stored table, so duplicates are found
    however far apart they arrive, and the smallest ``row_id`` is kept even if it arrives last.
    """

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        """Drop short texts and add the dedup key, per batch to avoid normalizing texts twice."""
        valid_df = batch_df.filter(F.length("text") >= MIN_LENGTH)
        return valid_df.withColumn(
            "form", digest(normalize_case_and_whitespace("text"))
        )

    def deduplicate_texts(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, ["form"], ["row_id"])

    texts = normalize_corpus(
        stream_table(spark, data_dir, "raw_texts", files_per_batch)
    )
    out = output_folder(spark, out_dir, "clean-stream")
    table = UpsertTable(out / "cleaned", ["form"], deduplicate_texts)
    return (
        UpsertSink(table, out / "progress", compact)
        .take_in(texts, prepare_batch)
        .drop("form")
    )


def stream_daily_source_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain quality metrics per source and UTC day, to detect sources that become noisy."""
    group_keys = ["source", "collected_on"]
    length = F.length("text")
    daily_metrics = (
        stream_table(spark, data_dir, "raw_texts", files_per_batch)
        .withColumn("collected_on", utc_date(col("collected_at")))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_rows"),
            count("label").alias("n_labeled"),
            count_if(isnull("text")).alias("n_missing"),
            count_if(is_blank("text")).alias("n_blank"),
            count_if(length < MIN_LENGTH).alias("n_short"),
            count_if(length > MAX_LENGTH).alias("n_long"),
            count_if(has_noise("text")).alias("n_noisy"),
            avg(length).alias("avg_chars"),
        )
    )

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        """Return the latest running totals per source and day: the row with the most ``n_rows``."""
        return deduplicate_by_key(df, group_keys, [-col("n_rows")])

    out = output_folder(spark, out_dir, "quality-stream")
    table = UpsertTable(out / "daily_quality", group_keys, get_latest_metrics)
    return UpsertSink(table, out / "progress", compact).take_in(daily_metrics)
