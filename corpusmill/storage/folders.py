"""Small-file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        """Return the Hadoop file system and path of this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that treat scheme-less paths as local."""
        fs, path = self._open()
        return fs.makeQualified(path).toUri().toString()

    def is_file(self) -> bool:
        fs, path = self._open()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def make_temporary(self) -> Location:
        """Create this directory, which must not exist, and delete it on application exit."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return self

    @contextmanager
    def made_for_block(self) -> Iterator[Location]:
        """Create this directory, which must not exist, and delete it after the ``with`` block."""
        self.make_temporary()
        try:
            yield self
        finally:
            fs, path = self._open()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def write_parts(self, parts: Iterable[bytes | Location]) -> None:
        """Concatenate bytes and files into this file, streaming the files to limit memory use."""
        fs, path = self._open()
        with closing(fs.create(path, True)) as target:
            for part in parts:
                if isinstance(part, bytes):
                    target.write(part)
                else:
                    source_fs, source_path = part._open()
                    with closing(source_fs.open(source_path)) as source:
                        source.transferTo(target)

    def write_bytes(self, content: bytes) -> None:
        self.write_parts([content])

    def rename(self, target: Location) -> None:
        fs, path = self._open()
        if not fs.rename(path, target._open()[1]):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        self.write_text(json.dumps(document, ensure_ascii=False, indent=2) + "\n")

    def read_json(self) -> Any:
        """Parse the file as JSON. Return None if it is missing or invalid (e.g. truncated)."""
        if not self.is_file():
            return None
        try:
            return json.loads(self.read_text())
        except ValueError:
            return None
