"""Build document shingle sets and order shingles globally by ascending document frequency.

Shingles are shuffled as packed blocks of 64-bit fingerprints; texts are never shuffled. A shingle
in two or more documents gets a *rank*: a unique ID with its log-scaled document frequency in the
high bits. Other shingles cannot appear in any intersection, so they are not ranked.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline

from corpusmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    run_start_mask,
    to_lists,
)
from corpusmill.llm.batches import map_texts, with_computed_columns
from corpusmill.llm.words import WindowHasher, TokenizedTexts, mix64
from corpusmill.storage.workspace import ScratchSpace

# Target number of shingle occurrences for a task to count at a time.
_SHINGLES_PER_BUCKET = 2**20

# Minimum per-batch document frequency for a hot-key candidate. The most frequent are broadcast.
_HOT_BATCH_THRESHOLD = 4
_MAX_HOT_SHINGLES = 2**18

_NUMBER_BITS = 53
_STEPS_PER_DOUBLING = 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with row offsets."""
    words = TokenizedTexts(texts, lower=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = WindowHasher(words).at(starts, np.repeat(widths, counts)).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = np.flatnonzero(
        run_start_mask(shingles, offsets_to_row_indices(offsets))
    )
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def estimate_doc_frequencies(ranks: np.ndarray) -> np.ndarray:
    """Decode the approximate document frequency from each shingle rank."""
    return np.exp2((ranks >> _NUMBER_BITS) / _STEPS_PER_DOUBLING)


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with the ``size`` and 128-bit ``set_id`` of its shingle set.

    The first row of each batch also lists the batch's hot-key candidates in ``frequent``.
    """
    schema = "size long, set_id binary, frequent array<struct<shingle:long,count:long>>"
    return with_computed_columns(
        texts, ["text"], lambda: partial(_describe_batch, width), schema
    ).drop("text")


def _describe_batch(width: int, batch: pa.RecordBatch) -> dict:
    shingles, offsets = shingle_sets(batch["text"], width)
    unique_shingles, counts = np.unique(shingles, return_counts=True)
    is_frequent = counts >= _HOT_BATCH_THRESHOLD
    frequent = pa.StructArray.from_arrays(
        [unique_shingles[is_frequent], counts[is_frequent]], ["shingle", "count"]
    )
    return {
        "size": np.diff(offsets),
        "set_id": [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ],
        "frequent": to_lists(
            np.append(0, np.full(len(batch), len(frequent))), frequent
        ),
    }


def bucket_count(set_stats: DataFrame) -> int:
    """Choose a bucket count so each bucket fits in task memory and shuffle partitions stay busy."""
    total_shingles = set_stats.agg(F.sum("size")).first()[0] or 0
    n_partitions = int(set_stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * n_partitions, -(-total_shingles // _SHINGLES_PER_BUCKET))


def assign_buckets(nodes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(nodes.view(np.uint64)) % n_buckets).view(np.int64)


def pack(buckets: np.ndarray, **columns: np.ndarray) -> dict:
    """Serialize each column's 64-bit values to bytes, producing one row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    byte_offsets = pa.py_buffer((8 * offsets).astype(np.int32))
    return {"bucket": pa.array(buckets[order[offsets[:-1]]], pa.int32())} | {
        name: pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, byte_offsets, pa.py_buffer(values[order])],
        )
        for name, values in columns.items()
    }


def unpack(blocks: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(blocks[column].to_pylist()), np.int64)


def rank_shared_shingles(
    texts: DataFrame,
    set_stats: DataFrame,
    width: int,
    n_buckets: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Rank all shared shingles and return packed (``nodes``, ``ranks``) blocks, bucketed by node.

    Shingles are partitioned by fingerprint for counting. To avoid skew, hot shingles are instead
    partitioned by document and ranked by their count in the batches where they were frequent.
    Approximate counts are safe because the join is exact under any global ordering.
    """
    hot_shingles = (
        set_stats.select(inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    hot_counts_bc = texts.sparkSession.sparkContext.broadcast(
        pd.Series(hot_shingles["count"].to_numpy(), hot_shingles["shingle"].to_numpy())
    )

    def partition_shingles(batch: pa.RecordBatch) -> dict:
        batch = batch.take(np.unique(batch["node"].to_numpy(), return_index=True)[1])
        shingles, offsets = shingle_sets(batch["text"], width)
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        buckets = shingles % n_buckets
        is_hot = hot_counts_bc.value.index.get_indexer(shingles) >= 0
        buckets[is_hot] = assign_buckets(nodes[is_hot], n_buckets)
        return pack(buckets, nodes=nodes, shingles=shingles)

    def rank_bucket(blocks: pa.Table) -> pa.Table:
        codes, unique_shingles = pd.factorize(unpack(blocks, "shingles"))
        counts = np.bincount(codes)
        hot_indices = hot_counts_bc.value.index.get_indexer(unique_shingles)
        is_hot = hot_indices >= 0
        counts[is_hot] = hot_counts_bc.value.to_numpy()[hot_indices[is_hot]]
        shingle_ids = (
            len(hot_counts_bc.value)
            + np.cumsum(counts > 1) * n_buckets
            + blocks["bucket"][0].as_py()
        )
        log_freqs = np.rint(_STEPS_PER_DOUBLING * np.log2(counts)).astype(np.int64)
        ranks = log_freqs << _NUMBER_BITS | np.where(is_hot, hot_indices, shingle_ids)
        is_shared = counts[codes] > 1
        nodes = unpack(blocks, "nodes")[is_shared]
        return pa.table(
            pack(
                assign_buckets(nodes, n_buckets),
                nodes=nodes,
                ranks=ranks[codes[is_shared]],
            )
        )

    bucketed = map_texts(
        texts, partition_shingles, "bucket int, nodes binary, shingles binary"
    )
    ranked = bucketed.groupBy("bucket").applyInArrow(
        rank_bucket, "bucket int, nodes binary, ranks binary"
    )
    # Shingle IDs depend on row arrival order, so materialize them before a retry can change them.
    return scratch.stage(ranked)
