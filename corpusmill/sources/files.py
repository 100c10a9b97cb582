"""Load file-based datasets into the staging table schemas and parse them with the same readers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    split,
    struct,
    to_json,
    trim,
)

from corpusmill.operators.joins import create_local_dataframe, union_all
from corpusmill.sources.archives import read_archives
from corpusmill.sources.collector import report_sources
from corpusmill.sources.columns import LABEL_COLUMN_CANDIDATES, TEXT_COLUMN_CANDIDATES
from corpusmill.sources.hub import DEFAULT_SPLIT, read_hub
from corpusmill.sources.specs import ARCHIVE, HUB
from corpusmill.storage.folders import Location

FORMATS = ("parquet", "json", "csv", "archive", "archives")

# RFC 4180: header row, quotes escaped by doubling, and line breaks allowed in quoted fields.
_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}

_SPECS_SCHEMA = (
    "source_id bigint, source_type string, locator string, enabled boolean, split_name string, "
    "text_field string, label_field string, "
    "features array<struct<name string, dtype string, class_names array<string>>>"
)
_ERRORS_SCHEMA = "source_id bigint, problem string"


@dataclass(frozen=True)
class Dataset:
    """A file or directory to ingest as the source ``name``.

    ``format`` is ``parquet``, ``json`` (JSON Lines), ``csv``, ``archive`` (an extracted archive,
    of which only the largest CSV file is used) or ``archives`` (one archive per subdirectory).
    Text and label columns are auto-detected unless specified. ``features`` optionally lists each
    column's ``name``, ``dtype`` and ``class_names``; by default it is inferred from the files.
    """

    name: str
    path: str
    format: str = "parquet"
    text_field: str | None = None
    label_field: str | None = None
    features: Sequence[Mapping[str, Any]] | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"Unknown format {self.format!r}; choose from {', '.join(FORMATS)}."
            )

    @property
    def source_type(self) -> str:
        return ARCHIVE if self.format.startswith("archive") else HUB


class FileCollector:
    """Collects datasets in the given order, with records ordered by file and position."""

    def __init__(self, spark: SparkSession, datasets: Sequence[Dataset]):
        self._items = {HUB: [], ARCHIVE: []}
        specs, errors = [], []
        for source_id, dataset in enumerate(datasets, start=1):
            features = None
            try:
                if dataset.source_type == HUB:
                    items, features = _read_records(spark, dataset), _features(
                        spark, dataset
                    )
                else:
                    items = _read_archive_files(spark, dataset)
                metadata = {
                    "source_id": lit(source_id),
                    "fetched_at": lit(datetime.now(UTC)),
                }
                self._items[dataset.source_type].append(items.withColumns(metadata))
            except (PySparkException, Py4JJavaError):
                file_names = Location(spark, dataset.path).names()
                reason = (
                    f"not readable as {dataset.format}"
                    if file_names
                    else "dataset not found"
                )
                errors.append((source_id, reason))
            layout = DEFAULT_SPLIT, dataset.text_field, dataset.label_field, features
            specs.append((source_id, dataset.source_type, dataset.name, True, *layout))
        self._specs = create_local_dataframe(spark, specs, _SPECS_SCHEMA)
        self._problems = create_local_dataframe(spark, errors, _ERRORS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the entry rows of all datasets, plus an error row per unreadable dataset."""
        readers = {HUB: read_hub, ARCHIVE: read_archives}
        items_by_type = {
            kind: union_all(dfs) for kind, dfs in self._items.items() if dfs
        }
        entry_dfs = (
            readers[kind](self._specs, items) for kind, items in items_by_type.items()
        )
        return union_all([*entry_dfs, self._problems])

    def report(self, entries: DataFrame) -> DataFrame:
        return report_sources(self._specs, entries)


def _table(spark: SparkSession, dataset: Dataset, **options: Any) -> DataFrame:
    options |= _CSV_OPTIONS if dataset.format == "csv" else {}
    return spark.read.load(dataset.path, dataset.format, **options)


def _read_records(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Read records as JSON strings, with IDs that sort by file, input split and row position."""
    if dataset.format == "json":
        df = spark.read.text(dataset.path).filter(trim("value") != "")
        record = col("value")
    else:
        df = _table(spark, dataset)
        record = to_json(struct("*"))
    id_parts = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.select(
        format_string("%s %016x %016x", *id_parts).alias("hub_row_id"),
        lit(DEFAULT_SPLIT).alias("split_name"),
        record.alias("record_json"),
    )


def _features(spark: SparkSession, dataset: Dataset) -> Sequence[Mapping[str, Any]]:
    """Return column metadata. CSV types are inferred only if text or label has no name match."""
    if dataset.features is not None:
        return dataset.features
    df = _table(spark, dataset).drop("_corrupt_record")
    fields = (dataset.text_field, TEXT_COLUMN_CANDIDATES), (
        dataset.label_field,
        LABEL_COLUMN_CANDIDATES,
    )
    resolved_by_name = all(
        name or set(candidates) & set(df.columns) for name, candidates in fields
    )
    if dataset.format == "csv" and not resolved_by_name:
        df = _table(spark, dataset, inferSchema=True)
    return [{"name": name, "dtype": dtype} for name, dtype in df.dtypes]


def _read_archive_files(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Read CSV files recursively, tagging each with its archive and an ID sortable by file name."""
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    files = spark.read.load(dataset.path, "binaryFile", **options)
    depth = len(
        [
            segment
            for segment in Location(spark, dataset.path).uri().split("/")
            if segment
        ]
    )
    subfolder = (
        get(split("path", "/+"), depth) if dataset.format == "archives" else lit("")
    )
    return files.select(
        concat_ws(" ", "_metadata.file_name", "path").alias("file_id"),
        subfolder.alias("download_id"),
        col("path").alias("file_path"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )
