"""Read input tables stored in a data directory as ``<name>.parquet`` (a file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.storage.folders import Location

# Parquet's default row group size. A row group is always read by a single task.
_ROW_GROUP_BYTES = 128 * 2**20

# Tables that support streaming reads, which require an explicit schema.
STREAM_SCHEMAS = {
    "raw_texts": "row_id bigint, text string, label string, source string, collected_at string",
    "http_responses": (
        "response_id bigint, source_id bigint, status_code int, body string, fetched_at timestamp"
    ),
    "annotator_replies": (
        "reply_id bigint, first_row_id bigint, n_texts int, attempt int, reply string, "
        "replied_at timestamp"
    ),
    "review_exports": "review_id bigint, task_id bigint, task_json string, exported_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. Micro-batches default to a few tasks per core."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch is None:
        batch_bytes = 4 * spark.sparkContext.defaultParallelism * _ROW_GROUP_BYTES
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if location.is_file():
        # The file stream source requires a directory, not a single file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(str(data_dir))
    return reader.parquet(location.path)
