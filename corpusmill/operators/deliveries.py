"""Incremental batch ingestion into a stored corpus, deduplicated by text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring

from corpusmill.functions.text import digest, strip
from corpusmill.functions.times import utc_date
from corpusmill.operators.dedup import deduplicate_by_text
from corpusmill.storage.folders import Location
from corpusmill.storage.tables import UpsertTable
from corpusmill.storage.workspace import stage

# Batch ID for rows with a missing or unparseable timestamp. It sorts after all months.
UNKNOWN_MONTH = "unknown"


def split_by_month(rows: DataFrame) -> dict[str, DataFrame]:
    """Partition rows by UTC month of ``collected_at`` in a single pass, oldest month first."""
    month = substring(utc_date(col("collected_at")).cast("string"), 1, 7)
    staged_df = stage(
        rows.withColumn("month", coalesce(month, lit(UNKNOWN_MONTH))), ["month"]
    )
    months = sorted(row.month for row in staged_df.select("month").distinct().collect())
    return {
        name: staged_df.filter(col("month") == name).drop("month")
        for name in months or [UNKNOWN_MONTH]
    }


def _deduplicate_by_arrival(rows: DataFrame) -> DataFrame:
    return deduplicate_by_text(
        rows, "text", ["arrival", "row_id"], times_seen=F.sum("times_seen")
    )


class IncrementalCorpus:
    """A corpus that keeps the first ingested row per text; duplicates increment ``times_seen``.

    With ``bulk``, the corpus is rewritten only by :meth:`compact`, not between batches.
    """

    def __init__(self, folder: Location, bulk: bool = False):
        self._table = UpsertTable(
            folder, ["text_digest"], _deduplicate_by_arrival, bulk
        )

    def merge(self, batch_id: str, rows: DataFrame) -> None:
        """Upsert a batch's trimmed, non-empty texts. Replaying a ``batch_id`` is a no-op."""
        non_empty_df = rows.withColumn("text", strip("text")).filter(col("text") != "")
        updates_df = non_empty_df.select(
            digest("text").alias("text_digest"),
            lit(len(self._table.batches)).alias("arrival"),
            "row_id",
            "text",
            "label",
            "source",
            lit(batch_id).alias("delivery"),
            lit(1).alias("times_seen"),
        )
        self._table.upsert(updates_df, batch_id)

    def compact(self) -> None:
        """Compact all ingested batches into one version that any Parquet reader can use."""
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read().drop("text_digest", "arrival")
