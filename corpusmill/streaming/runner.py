"""Streaming sinks that process all available input files and then stop."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from corpusmill.session import temporary_settings
from corpusmill.storage.folders import Location
from corpusmill.storage.tables import JSON_ARRAYS, UpsertTable, VersionedTable

# Late rows are always accepted, so state is never evicted. RocksDB keeps it on disk, off the heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class UpsertSink:
    """Streaming sink that upserts into ``table``, with ``progress`` as its checkpoint location.

    Each run writes only its new rows. With ``compact``, the run ends by rewriting the table as a
    full snapshot that any tool can read.
    """

    table: UpsertTable
    progress: Location
    compact: bool = False

    def take_in(
        self,
        df: DataFrame,
        prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> DataFrame:
        """Apply ``prepare`` to each new micro-batch, upsert the result and return the table.

        Spark replays a batch if the query stops between writing and checkpointing it. The table
        tracks the ids of the batches it has stored, so replays are idempotent.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if str(batch_id) in self.table.batches:
                # Streaming state is rebuilt only if the replayed batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.table.upsert(prepare(batch_df), str(batch_id))

        writer = df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        _run_until_caught_up(writer, self.progress)
        if not self.table.batches:
            self.table.upsert(
                prepare(df.sparkSession.createDataFrame([], df.schema)), "start"
            )
        if self.compact:
            self.table.compact()
        return self.table.read()


def _run_until_caught_up(writer: DataStreamWriter, checkpoint: Location) -> None:
    provider = (
        checkpoint.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
    )
    with temporary_settings(checkpoint.spark, {_STATE_STORE_PROVIDER_KEY: provider}):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint.path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame, folder: Location, file_format: str, checkpoint: Location
) -> None:
    """Append the stream's new rows to a folder. Spark's file sink writes each exactly once."""
    _run_until_caught_up(
        df.writeStream.format(file_format).option("path", folder.path), checkpoint
    )


def append_json_arrays(
    documents: DataFrame, folder: Location, checkpoint: Location
) -> None:
    """Write each micro-batch of JSON documents exactly once, as a table of JSON array files."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(folder / f"batch-{batch_id:06d}")
        if table.latest() is None:
            table.add_version(batch_df, JSON_ARRAYS)

    _run_until_caught_up(documents.writeStream.foreachBatch(write_batch), checkpoint)
