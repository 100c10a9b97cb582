"""Versioned output tables that stay readable during overwrites and upserts.

A table is a directory of numbered versions (``v000001``, ``v000002``, ...), each a regular Spark
output. A version is committed by writing its ``_version.json`` marker last, so a job that fails
mid-write leaves the previous version current. This module never deletes superseded versions.
``superseded()`` lists them, and they can be expired whenever no job is reading them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from corpusmill.session import temporary_settings
from corpusmill.storage.folders import Location
from corpusmill.storage.json_arrays import read_json_arrays, write_json_arrays

# Custom format alongside Spark's built-ins: a column of JSON documents, one array per file.
JSON_ARRAYS = "json_arrays"

_COMMIT_MARKER = "_version.json"
_VERSION_PATTERN = re.compile(r"v(\d+)")
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class TableVersion:
    """A committed table version and the metadata recorded by its writer."""

    number: int
    path: str
    file_format: str
    schema: StructType
    size: int
    note: dict[str, Any]


class VersionedTable:
    """A table that reads from its latest committed version."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _numbers(self) -> list[int]:
        matches = map(_VERSION_PATTERN.fullmatch, self.folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def _version_folder(self, number: int) -> Location:
        return self.folder / f"v{number:06d}"

    def _version(self, number: int) -> TableVersion | None:
        version_dir = self._version_folder(number)
        marker = (version_dir / _COMMIT_MARKER).read_json()
        if marker is None:
            return None
        schema = StructType.fromJson(marker["schema"])
        return TableVersion(
            number,
            version_dir.path,
            marker["format"],
            schema,
            marker["size"],
            marker["note"],
        )

    def versions(self, after: int = 0) -> list[TableVersion]:
        """Return the committed versions numbered higher than ``after``, oldest first."""
        return list(
            filter(None, (self._version(n) for n in self._numbers() if n > after))
        )

    def superseded(self, before: int | None = None) -> list[str]:
        """Return the paths of versions older than ``before`` (default: the latest version)."""
        if before is None:
            before = latest.number if (latest := self.latest()) else 0
        return [self._version_folder(n).path for n in self._numbers() if n < before]

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, if any."""
        return next(filter(None, map(self._version, reversed(self._numbers()))), None)

    def add_version(
        self, rows: DataFrame, file_format: str = "parquet", **note: Any
    ) -> TableVersion:
        """Commit ``rows`` as the next version, storing ``note`` as JSON metadata."""
        number = max(self._numbers(), default=0) + 1
        version_dir = self._version_folder(number)
        if file_format == JSON_ARRAYS:
            write_json_arrays(rows, version_dir)
        else:
            rows.write.format(file_format).save(version_dir.path)
        size = version_dir.size()
        (version_dir / _COMMIT_MARKER).write_json(
            {
                "format": file_format,
                "size": size,
                "note": note,
                "schema": rows.schema.jsonValue(),
            }
        )
        return TableVersion(
            number, version_dir.path, file_format, rows.schema, size, note
        )

    def read_versions(self, *versions: TableVersion) -> DataFrame:
        """Read the given versions, which must share a format and schema."""
        spark = self.folder.spark
        paths = [version.path for version in versions]
        if versions[0].file_format == JSON_ARRAYS:
            return read_json_arrays(spark, paths).select("value")
        return spark.read.load(paths, versions[0].file_format, versions[0].schema)

    def write(
        self, rows: DataFrame, file_format: str = "parquet", **note: Any
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read back the new version."""
        return self.read_versions(self.add_version(rows, file_format, **note))

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No complete table at {self.folder.path}")
        return self.read_versions(version)


class UpsertTable:
    """A keyed merge-on-read table that applies each named batch exactly once.

    ``merge`` reduces rows to one per key and must give the same result on raw and partially merged
    input. An upsert therefore only processes its own batch: it is appended to the change log in
    the ``changes`` subdirectory, and :meth:`read` merges the affected keys. Base table versions
    are always full snapshots. A new one is written on :meth:`compact` or when pending changes
    reach the size of the last snapshot, which keeps total rewrite cost linear in the ingested
    data. Opening the table reads only the commit markers of the last snapshot and later changes.

    Use ``bulk`` to ingest a series of batches and compact once at the end. Each batch is stored
    and readable as usual, but automatic compaction is skipped to avoid intermediate snapshots, and
    changes at least as large as the snapshot are merged with it in a single pass.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        bulk: bool = False,
    ):
        self._table = VersionedTable(folder)
        self._change_log = VersionedTable(folder / "changes")
        self._key = list(key)
        self._merge = merge
        self._bulk = bulk
        self._whole = self._table.latest()
        self._pending = (
            self._change_log.versions(after=self._last_folded) if self._whole else []
        )

    @property
    def _last_folded(self) -> int:
        """The version number of the last change compacted into the snapshot."""
        return self._whole.note["last_change"] if self._whole else 0

    @property
    def _outgrown(self) -> bool:
        """Whether the pending changes have reached the size of the snapshot."""
        return sum(change.size for change in self._pending) >= self._whole.size

    @property
    def batches(self) -> set[str]:
        """The names of all batches applied so far."""
        compacted_batches = self._whole.note["batches"] if self._whole else []
        return {*compacted_batches, *(change.note["batch"] for change in self._pending)}

    def _add_whole(self, rows: DataFrame, *new_batches: str) -> None:
        last_change = self._pending[-1].number if self._pending else self._last_folded
        batches = sorted({*self.batches, *new_batches})
        self._whole = self._table.add_version(
            rows, last_change=last_change, batches=batches
        )
        self._pending = []

    def _one_pass_settings(self) -> dict[str, str]:
        """Size tasks at half an input split, since sort and shuffle may buffer the rows twice."""
        spark = self._table.folder.spark
        task_bytes = math.ceil(spark._jconf.filesMaxPartitionBytes() / 2)
        total_bytes = sum(version.size for version in (self._whole, *self._pending))
        num_partitions = max(
            math.ceil(total_bytes / task_bytes),
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        )
        return {
            _MAX_PARTITION_BYTES_KEY: str(task_bytes),
            _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        }

    def start_from(self, rows: DataFrame) -> None:
        """Write ``rows``, which must be unique by key, as the initial snapshot if none exists."""
        if not self._whole:
            self._add_whole(rows)

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Merge ``rows`` into the table, unless a batch with this name was already applied."""
        if not self._whole:
            self._add_whole(self._merge(rows), batch)
        elif batch not in self.batches:
            self._pending.append(
                self._change_log.add_version(self._merge(rows), batch=batch)
            )
            if self._outgrown and not self._bulk:
                self.compact()

    def compact(self) -> None:
        """Compact pending changes into a new snapshot so plain Parquet readers can see them."""
        if self._pending:
            settings = (
                self._one_pass_settings() if self._bulk and self._outgrown else {}
            )
            with temporary_settings(self._table.folder.spark, settings):
                self._add_whole(self.read())

    def superseded(self) -> list[str]:
        """Return paths that can be expired. The last compacted change is retained for numbering."""
        return self._table.superseded() + self._change_log.superseded(self._last_folded)

    def read(self) -> DataFrame:
        """Return the snapshot merged with pending changes, one row per key."""
        snapshot_df = self._table.read()
        if not self._pending:
            return snapshot_df
        changes_df = self._change_log.read_versions(*self._pending)
        if self._bulk and self._outgrown:
            # With this many keys, the joins would shuffle unchanged rows just to separate them out.
            return self._merge(snapshot_df.unionByName(changes_df))
        join_condition = [
            snapshot_df[name].eqNullSafe(changes_df[name]) for name in self._key
        ]
        unchanged_df = snapshot_df.join(changes_df, join_condition, "left_anti")
        matched_df = snapshot_df.join(changes_df, join_condition, "left_semi")
        return unchanged_df.unionByName(self._merge(matched_df.unionByName(changes_df)))
