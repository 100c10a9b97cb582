"""Ingest all configured sources into a single corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from corpusmill.functions.expressions import total
from corpusmill.functions.times import iso_utc
from corpusmill.operators.dedup import deduplicate_by_text
from corpusmill.operators.joins import join_lookup, union_all
from corpusmill.operators.ranking import with_row_numbers, with_range_buckets
from corpusmill.operators.sampling import cap_by_class, limit_per_group
from corpusmill.sources.archives import read_archives
from corpusmill.sources.entries import COLLECTION_ORDER, select_text_rows
from corpusmill.sources.hub import resolve_hub_layouts, read_hub
from corpusmill.sources.specs import (
    ARCHIVE,
    DEFAULT_SETTINGS,
    HUB,
    CollectionSettings,
    source_name,
    source_type,
)
from corpusmill.sources.tables import read_table
from corpusmill.sources.web import latest_responses, read_responses
from corpusmill.storage.workspace import stage


@dataclass(frozen=True)
class Collector:
    """Reads, samples and reports on the staged data for a set of source specs."""

    specs: DataFrame
    hub_rows: DataFrame
    archive_files: DataFrame
    responses: DataFrame
    settings: CollectionSettings = DEFAULT_SETTINGS

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        specs_df: DataFrame | None = None,
        settings: CollectionSettings = DEFAULT_SETTINGS,
    ) -> Collector:
        """Load the staged tables in ``data_dir``; ``specs_df`` overrides its source specs."""
        return cls(
            (
                read_table(spark, data_dir, "source_specs")
                if specs_df is None
                else specs_df
            ),
            read_table(spark, data_dir, "hub_rows"),
            read_table(spark, data_dir, "archive_files"),
            read_table(spark, data_dir, "http_responses"),
            settings,
        )

    def read(self) -> DataFrame:
        """Return the entry rows from all enabled sources."""
        enabled_specs_df = self.specs.filter(self.settings.is_enabled())
        entry_dfs = [
            read_hub(enabled_specs_df, self.hub_rows),
            read_archives(enabled_specs_df, self.archive_files),
            read_responses(enabled_specs_df, self.responses),
        ]
        return union_all(entry_dfs)

    def report(self, entries_df: DataFrame) -> DataFrame:
        return report_sources(self.specs, entries_df, self.settings)

    def sample(self, texts_df: DataFrame) -> DataFrame:
        """Limit each source to its row cap, balancing classes for hub and archive sources.

        Candidates are the first ``2 * cap`` rows of a hub dataset and the first ``cap`` rows of
        any other source.
        """
        caps_df = self.specs.select(
            "source_id",
            self.settings.row_cap().alias("cap"),
            (
                self.settings.row_cap() * when(source_type() == HUB, 2).otherwise(1)
            ).alias("offer"),
            source_type().isin(HUB, ARCHIVE).alias("is_balanced"),
        )
        source_key, *order_columns = COLLECTION_ORDER
        candidates_df = limit_per_group(
            join_lookup(texts_df, caps_df, [source_key]),
            [source_key],
            order_columns,
            "offer",
        )
        with_class_df = stage(
            candidates_df.withColumn("class", when(col("is_balanced"), col("label")))
        )
        return cap_by_class(
            with_class_df, source_key, "class", order_columns, "cap"
        ).select(*texts_df.columns)


def report_sources(
    specs_df: DataFrame,
    entries_df: DataFrame,
    settings: CollectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``n_rows``, ``n_unreadable``, ``status`` and ``reason`` for each configured source.

    The status is ``collected``, ``disabled`` or ``failed``. A failed source produced no rows; if
    its items were unreadable, the reason is their most frequent error.
    """
    error_count = when(isnotnull("problem"), col("count"))
    error_sort_key = when(isnotnull("problem"), struct(-col("count"), "problem"))
    counts_df = (
        entries_df.groupBy("source_id", "problem")
        .count()
        .groupBy("source_id")
        .agg(
            (F.sum("count") - total(error_count)).alias("n_rows"),
            total(error_count).alias("n_unreadable"),
            min_by("problem", error_sort_key).alias("problem"),
        )
    )
    status = (
        when(~settings.is_enabled(), "disabled")
        .when(col("n_rows") > 0, "collected")
        .otherwise("failed")
    )
    reason = (
        when(isnull(source_name()), "unknown source type")
        .when(isnotnull("problem"), col("problem"))
        .when((source_type() == HUB) & isnull("features"), "dataset not found")
        .when(~col("loadable"), "text or label column not found")
        .otherwise("no text")
    )
    return (
        specs_df.join(counts_df, "source_id", "left")
        .join(
            resolve_hub_layouts(specs_df).select("source_id", "loadable"),
            "source_id",
            "left",
        )
        .fillna(0, ["n_rows", "n_unreadable"])
        .select(
            "source_id",
            coalesce(source_name(), "locator").alias("source"),
            "n_rows",
            "n_unreadable",
            status.alias("status"),
            when(status == "failed", reason).alias("reason"),
        )
    )


def deduplicate_collected_texts(texts_df: DataFrame) -> DataFrame:
    """Keep the first collected row per distinct text and add ``collected_at`` as an ISO string."""
    deduplicated_df = deduplicate_by_text(texts_df, "text", COLLECTION_ORDER)
    collected_at = iso_utc("fetched_at").alias("collected_at")
    return deduplicated_df.select(
        *COLLECTION_ORDER, "text", "label", "source", collected_at
    )


def with_row_ids(corpus_df: DataFrame) -> DataFrame:
    """Replace the ``COLLECTION_ORDER`` columns with a sequential ``row_id`` in that order."""
    item_buckets_df = with_range_buckets(stage(corpus_df), "item_id")
    bucketed_df = item_buckets_df.withColumn("bucket", struct("source_id", "bucket"))
    numbered_df = with_row_numbers(bucketed_df, [], COLLECTION_ORDER)
    data_columns = [name for name in corpus_df.columns if name not in COLLECTION_ORDER]
    return numbered_df.select(col("number").alias("row_id"), *data_columns)


def check_sources(
    specs_df: DataFrame,
    archive_files_df: DataFrame,
    responses_df: DataFrame,
    settings: CollectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check whether each configured source is ``usable`` without reading it in full.

    A dataset only has to exist. A web source's latest response must contain text within its
    first ``settings.validation_entries`` entries.
    """
    in_validation_range = col("position") <= settings.validation_entries
    response_texts_df = select_text_rows(
        read_responses(specs_df, latest_responses(responses_df))
    ).filter(in_validation_range)

    def flag_sources(df: DataFrame, flag_column: str) -> DataFrame:
        return df.select("source_id").distinct().withColumn(flag_column, lit(True))

    is_usable = (
        when(source_type() == HUB, isnotnull("features"))
        .when(
            source_type() == ARCHIVE,
            col("locator").contains("/") & isnotnull("downloaded"),
        )
        .otherwise(isnotnull("answering"))
    )
    return (
        specs_df.join(flag_sources(archive_files_df, "downloaded"), "source_id", "left")
        .join(flag_sources(response_texts_df, "answering"), "source_id", "left")
        .select(
            "source_id", source_type().alias("source_type"), is_usable.alias("usable")
        )
    )
