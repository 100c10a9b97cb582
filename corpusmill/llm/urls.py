"""URL allow/block rules, looked up in memory-mapped arrays of sorted digests.

Tasks hash and sort the rules into index files, which each executor downloads once and its workers
memory-map. Each URL yields a few candidate rule strings that are looked up by binary search on
their digests. Matches are verified against the stored rule string to guard against hash collisions.
"""

from __future__ import annotations

import string
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from corpusmill.llm.arrays import from_lists, run_start_mask
from corpusmill.llm.batches import with_computed_columns
from corpusmill.storage.folders import Location
from corpusmill.storage.workspace import scratch_space, shared_folder

URL_ACTIONS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Per-rule storage overhead in an index file, excluding the rule string.
_ENTRY_BYTES = 13


@dataclass(frozen=True)
class RuleIndex:
    """A sharded index of URL rules, valid only in the session that built it.

    ``files`` maps each non-empty shard to its file. Rules are sharded by digest mod ``n_shards``.
    ``shapes`` holds the rules' distinct (host label count, path length) pairs, most labels first.
    """

    files: dict[int, str]
    n_shards: int
    shapes: tuple[tuple[int, int], ...]
    digest_bits: int


def _lowercase_ascii(host: Column | str) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _hash_rule(rule: Column, bits: int) -> Column:
    return shiftright(xxhash64(rule), 64 - bits)


def build_index(
    rules: DataFrame, file_bytes: int = 32 * 2**20, digest_bits: int = 64
) -> RuleIndex:
    """Index (``host``, ``path``, ``verdict``) rules into files of about ``file_bytes`` each.

    A null path matches every path; other paths get a leading slash if they lack one. Rules with no
    host or an unknown verdict are skipped. If a rule has both verdicts, block takes precedence.
    """
    spark = rules.sparkSession
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(*URL_ACTIONS))
    entries = valid_rules.groupBy(
        concat(_lowercase_ascii("host"), path).alias("rule"),
        size(split("host", r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    ).agg(bool_or(col("verdict") == "block").alias("blocks"))

    folder = (shared_folder(spark) / f"url-rules-{uuid.uuid4().hex}").make_temporary()
    with scratch_space(spark) as scratch:
        entries = scratch.stage(
            entries.withColumn("digest", _hash_rule(col("rule"), digest_bits))
        )
        size_bytes = F.sum(octet_length("rule") + _ENTRY_BYTES)
        shapes = entries.groupBy("n_labels", "path_length").agg(size_bytes).collect()
        n_shards = sum(shape[2] for shape in shapes) // file_bytes + 1
        _write_shards(entries, n_shards, folder / "shards")
    sorted_shapes = sorted((shape[:2] for shape in shapes), reverse=True)
    return RuleIndex(
        _distribute_shards(folder / "shards"),
        n_shards,
        tuple(sorted_shapes),
        digest_bits,
    )


def _write_shards(entries: DataFrame, n_shards: int, folder: Location) -> None:
    """Write each shard as one sorted, uncompressed Arrow batch, which can be searched in place.

    Spark's text writer writes raw bytes unchanged to any file system. The newline it appends comes
    after the end of the Arrow stream and is never read.
    """

    def serialize_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = (
            shard.select(["digest", "rule", "blocks"])
            .sort_by("digest")
            .combine_chunks()
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, sorted_shard.schema) as writer:
            writer.write_table(sorted_shard)
        return pa.table(
            {"shard": shard["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
        )

    sharded = entries.select(
        "digest", "rule", "blocks", pmod("digest", n_shards).alias("shard")
    )
    shards = sharded.repartition(n_shards, "shard").groupBy("shard")
    serialized_df = shards.applyInArrow(serialize_shard, "shard long, content binary")
    text_df = serialized_df.withColumn("content", col("content").cast("string"))
    text_df.write.partitionBy("shard").text(folder.path, compression="none")


def _distribute_shards(folder: Location) -> dict[int, str]:
    """Distribute the shard files to all executors under names unique within the application."""
    files = {}
    for partition in folder.names():
        if partition.startswith("shard="):
            [part_file] = (folder / partition).names()
            name = f"url-rules-{uuid.uuid4().hex}.arrows"
            (folder / partition / part_file).rename(folder / name)
            folder.spark.sparkContext.addFile((folder / name).uri())
            files[int(partition.removeprefix("shard="))] = name
    return files


def apply_url_rules(
    df: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Assign each ``url`` the verdict of its longest matching rule, or ``default`` if none matches.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties go
    to the rule with the longer host. The host runs from the first ``://`` to the next ``/``, ``?``
    or ``#`` and is lowercased (ASCII only); the path runs from there to the next ``?`` or ``#``.

    Returns all rows, including duplicates, with ``host``, ``path``, ``rule`` (null if unmatched)
    and ``verdict`` added or replaced. A null URL, or one without ``://``, has an empty host and
    path and matches no rule. There is no shuffle, so host skew does not affect performance.
    """
    if default not in URL_ACTIONS:
        raise ValueError(f"The default verdict must be one of {URL_ACTIONS}")
    url = coalesce(col("url"), lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parsed_df = df.withColumns({"host": _lowercase_ascii(host), "path": path})

    def build_candidate_rule(shape: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(domain, left(col("path"), shape[1]))

    def build_probe(rule: Column) -> Column:
        return struct(
            rule.alias("rule"), _hash_rule(rule, index.digest_bits).alias("digest")
        )

    shapes = from_json(lit(str(list(map(list, index.shapes)))), "array<array<int>>")
    probes = transform(
        array_distinct(transform(shapes, build_candidate_rule)), build_probe
    )
    return with_computed_columns(
        parsed_df,
        [url.alias("text"), probes.alias("probes")],
        lambda: _MemoryMappedIndex(index, default).judge,
        "rule string, verdict string",
    )


class _MemoryMappedIndex:
    """Task-side reader for the memory-mapped index files."""

    def __init__(self, index: RuleIndex, default: str):
        self._files = {
            shard: pa.ipc.open_stream(
                pa.memory_map(SparkFiles.get(name))
            ).read_next_batch()
            for shard, name in index.files.items()
        }
        self._n_shards = index.n_shards
        self._default = default

    def _look_up(self, rules: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return each rule's verdict as an index into :data:`URL_ACTIONS`, or -1 if not found."""
        verdicts = np.full(len(rules), -1)
        shards = digests % self._n_shards
        for shard, entries in self._files.items():
            keys = entries["digest"].to_numpy()
            probe_idx = np.flatnonzero(shards == shard)
            pos, end = (
                keys.searchsorted(digests[probe_idx], side)
                for side in ("left", "right")
            )
            while (pending := pos < end).any():
                probe_idx, pos, end = probe_idx[pending], pos[pending], end[pending]
                is_match = np.asarray(
                    pc.equal(entries["rule"].take(pos), rules.take(probe_idx))
                )
                verdicts[probe_idx[is_match]] = np.asarray(
                    entries["blocks"].take(pos[is_match])
                )
                pos = pos + 1
        return verdicts

    def judge(self, batch: pa.RecordBatch) -> dict:
        row_idx, probes = from_lists(batch["probes"])
        rules, digests = probes.flatten()
        verdicts = self._look_up(rules, digests.to_numpy())
        matches = np.flatnonzero(verdicts >= 0)
        matches = matches[
            np.lexsort((-pc.utf8_length(rules).to_numpy()[matches], row_idx[matches]))
        ]
        longest_matches = matches[run_start_mask(row_idx[matches])]
        best_match = np.full(len(batch), -1)
        best_match[row_idx[longest_matches]] = longest_matches
        best_match = pa.array(best_match, mask=best_match < 0)
        verdict = pa.array(URL_ACTIONS).take(pa.array(verdicts).take(best_match))
        return {
            "rule": rules.take(best_match),
            "verdict": verdict.fill_null(self._default),
        }
