"""Jobs that read sources and build the raw corpus."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from corpusmill.operators.dedup import deduplicate_by_text
from corpusmill.operators.deliveries import IncrementalCorpus, split_by_month
from corpusmill.operators.joins import join_lookup, union_all
from corpusmill.operators.ranking import DEFAULT_SEED
from corpusmill.operators.sampling import cap_by_class, sample_per_group
from corpusmill.sources.archives import read_archives
from corpusmill.sources.collector import (
    Collector,
    check_sources,
    deduplicate_collected_texts,
)
from corpusmill.sources.entries import select_error_rows, select_text_rows
from corpusmill.sources.files import Dataset, FileCollector
from corpusmill.sources.hub import column_coverage, read_hub
from corpusmill.sources.specs import (
    API,
    DEFAULT_SETTINGS,
    FEED,
    PAGE,
    CollectionSettings,
)
from corpusmill.sources.tables import read_table
from corpusmill.sources.unified import CORPUS_COLUMNS, to_corpus
from corpusmill.sources.web import read_responses
from corpusmill.storage.folders import Location
from corpusmill.storage.reports import dataframe_to_markdown, write_report
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder, stage

__all__ = [
    "collect_capped_sample",
    "collect_corpus",
    "collect_dataset_files",
    "collection_report",
    "detect_source_columns",
    "load_hub_datasets",
    "load_largest_csv",
    "merge_monthly_collections",
    "parse_feed_entries",
    "scrape_elements",
    "shuffled_source_sample",
    "stratified_source_cap",
    "unify_and_merge_tables",
    "unwrap_api_responses",
    "validate_sources",
]


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_specs")


def _read_hub_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    hub_df = read_hub(_specs(spark, data_dir), read_table(spark, data_dir, "hub_rows"))
    return select_text_rows(hub_df).withColumnRenamed("item_id", "hub_row_id")


def _extract_texts_and_log_errors(
    rows: DataFrame, item: str, out: Location
) -> DataFrame:
    """Parse once, write the error rows as JSON and return the text rows."""
    parsed_df = stage(rows.withColumnRenamed("item_id", item))
    VersionedTable(out / "unreadable").add_version(select_error_rows(parsed_df), "json")
    return select_text_rows(parsed_df).select(
        item, "position", "text", "label", "source"
    )


def _read_web_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: str
) -> DataFrame:
    responses_df = read_table(spark, data_dir, "http_responses")
    parsed_df = read_responses(_specs(spark, data_dir), responses_df, [kind])
    return _extract_texts_and_log_errors(
        parsed_df, "response_id", output_folder(spark, out_dir, kind)
    )


def validate_sources(
    spark: SparkSession, data_dir: str, settings: CollectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether each configured source is usable before collection starts."""
    files_df = read_table(spark, data_dir, "archive_files")
    responses_df = read_table(spark, data_dir, "http_responses")
    return check_sources(_specs(spark, data_dir), files_df, responses_df, settings)


def detect_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the text and label columns of each hub dataset and report their coverage."""
    return column_coverage(
        _specs(spark, data_dir), read_table(spark, data_dir, "hub_rows")
    )


def load_hub_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hub records, mapping dataset-specific columns to ``text`` and ``label``."""
    return _read_hub_texts(spark, data_dir).select(
        "hub_row_id", "text", "label", "source"
    )


def load_largest_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the largest CSV file in each archive and log archives with no readable CSV."""
    parsed_df = read_archives(
        _specs(spark, data_dir), read_table(spark, data_dir, "archive_files")
    )
    return _extract_texts_and_log_errors(
        parsed_df, "file_id", output_folder(spark, out_dir, "archives")
    )


def scrape_elements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract text from the page elements that match each source's CSS selector."""
    return _read_web_texts(spark, data_dir, out_dir, PAGE)


def unwrap_api_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Turn the entries of JSON API responses into text rows; unreadable responses are reported."""
    return _read_web_texts(spark, data_dir, out_dir, API)


def parse_feed_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse RSS and Atom entries into rows labeled by category and log unreadable feeds."""
    return _read_web_texts(spark, data_dir, out_dir, FEED)


def stratified_source_cap(
    spark: SparkSession, data_dir: str, settings: CollectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cap each hub dataset with an equal quota per class so that no class dominates."""
    caps_df = _specs(spark, data_dir).select(
        "source_id", settings.row_cap().alias("cap")
    )
    columns = ["hub_row_id", "source_id", "text", "label"]
    staged_df = stage(
        join_lookup(
            _read_hub_texts(spark, data_dir).select(*columns), caps_df, ["source_id"]
        )
    )
    return cap_by_class(staged_df, "source_id", "label", ["hub_row_id"], "cap").select(
        *columns
    )


def shuffled_source_sample(
    spark: SparkSession,
    data_dir: str,
    settings: CollectionSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample twice the row cap from each hub dataset to allow for class balancing."""
    limits_df = _specs(spark, data_dir).select(
        "source_id", (2 * settings.row_cap()).alias("limit")
    )
    candidates_df = _read_hub_texts(spark, data_dir).select("source_id", "hub_row_id")
    staged_df = stage(join_lookup(candidates_df, limits_df, ["source_id"]))
    sampled_df = sample_per_group(staged_df, ["source_id"], "hub_row_id", "limit", seed)
    return sampled_df.select(
        "source_id", col("draw").cast("int"), "hub_row_id", "n_candidates"
    )


def collection_report(
    spark: SparkSession, data_dir: str, settings: CollectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the row count and any failure reason for each configured source."""
    collector = Collector.open(spark, data_dir, settings=settings)
    return collector.report(collector.read())


def collect_texts(collector: Collector | FileCollector, out: Location) -> DataFrame:
    """Read all enabled sources and write a report. Raise only if no source yields any rows."""
    staged_df = stage(collector.read())
    report_df = (
        VersionedTable(out / "sources")
        .write(collector.report(staged_df))
        .orderBy("source_id")
    )
    collected_df = report_df.filter(col("status") == "collected")
    failed_df = report_df.filter(col("status") == "failed")
    sections = {
        "Collected sources": dataframe_to_markdown(
            ["Source", "Rows", "Unreadable items"],
            collected_df.select("source", "n_rows", "n_unreadable"),
        ),
        "Failed sources": dataframe_to_markdown(
            ["Source", "Reason"], failed_df.select("source", "reason")
        ),
    }
    write_report(out / "COLLECTION_REPORT.md", "Collection report", sections)
    if collected_df.isEmpty():
        raise RuntimeError(f"No source yielded a row; the reasons are in {out.path}.")
    return select_text_rows(staged_df)


def collect_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CollectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest all enabled sources in full, deduplicate by text and write the ``raw`` table."""
    out = output_folder(spark, out_dir, "collect")
    texts_df = collect_texts(Collector.open(spark, data_dir, settings=settings), out)
    return VersionedTable(out / "raw").write(
        deduplicate_collected_texts(texts_df).select(*CORPUS_COLUMNS)
    )


def collect_dataset_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    datasets: Sequence[Mapping[str, Any]],
) -> DataFrame:
    """Ingest dataset files and extracted archives, deduplicate by text and write ``raw``.

    Each entry holds the fields of a :class:`Dataset`. Relative paths resolve against ``data_dir``.
    """

    def resolve_path(path: str) -> str:
        return path if ":/" in path else posixpath.join(data_dir, path)

    resolved_datasets = [
        Dataset(**{**entry, "path": resolve_path(entry["path"])}) for entry in datasets
    ]
    out = output_folder(spark, out_dir, "collect-files")
    texts_df = collect_texts(FileCollector(spark, resolved_datasets), out)
    return VersionedTable(out / "raw").write(
        deduplicate_collected_texts(texts_df).select(*CORPUS_COLUMNS)
    )


def collect_capped_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CollectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest a class-balanced sample of each enabled source so that none dominates ``raw``."""
    out = output_folder(spark, out_dir, "collect-sample")
    collector = Collector.open(spark, data_dir, settings=settings)
    sampled_df = collector.sample(collect_texts(collector, out))
    return VersionedTable(out / "raw").write(
        deduplicate_collected_texts(sampled_df).select(*CORPUS_COLUMNS)
    )


def unify_and_merge_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union documents, conversations and benchmark; deduplicate by text in that priority order."""
    documents_df, labels_df, conversations_df, benchmark_df = (
        read_table(spark, data_dir, name)
        for name in ("documents", "labels", "conversations", "benchmark")
    )
    null_turn = lit(None).cast("long").alias("turn")
    inputs = [
        (
            "documents",
            documents_df.join(labels_df, "doc_id", "left"),
            "quality",
            "doc_id",
            null_turn,
        ),
        ("conversations", conversations_df, "role", "conv_id", "turn"),
        ("benchmark", benchmark_df, None, "item_id", null_turn),
    ]
    unified_df = union_all(
        to_corpus(
            df, name, "text", label_col, keep=[col(id_col).alias("origin_id"), turn_col]
        ).withColumn("place", lit(priority))
        for priority, (name, df, label_col, id_col, turn_col) in enumerate(inputs)
    )
    order_by = ["place", "origin_id", isnull("turn"), "turn", isnull("label"), "label"]
    merged_df = deduplicate_by_text(unified_df, "text", order_by)
    table = VersionedTable(output_folder(spark, out_dir, "unify") / "merged")
    return table.write(
        merged_df.select("text", "label", "source", "origin_id", "collected_at")
    )


def merge_monthly_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge monthly batches of raw texts into a corpus deduplicated by text."""
    corpus = IncrementalCorpus(
        output_folder(spark, out_dir, "monthly-merge") / "corpus", bulk=True
    )
    for batch_name, batch_df in split_by_month(
        read_table(spark, data_dir, "raw_texts")
    ).items():
        corpus.merge(batch_name, batch_df)
    corpus.compact()
    return corpus.read()
