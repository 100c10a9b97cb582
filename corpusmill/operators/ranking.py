"""Top-k selection and row numbering that never sort a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from corpusmill.operators.joins import join_null_safe
from corpusmill.storage.workspace import stage

DEFAULT_SEED = 42

# Maximum quantiles to estimate. Further bucket bounds are interpolated to keep the sketch small.
_SKETCHED_QUANTILES = 2048

_MERGED_BY_ONE_TASK = 5_000_000

# Tests whether the inclusive range [first, last] contains a row number to keep.
RankRangePredicate = Callable[[Column, Column], Column]


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_scan_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to scan the source files of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    file_relations = [leaf for leaf in sources if leaf.nodeName() == "LogicalRelation"]
    total_bytes = sum(leaf.stats().sizeInBytes() for leaf in file_relations)
    return total_bytes // rows.sparkSession._jconf.filesMaxPartitionBytes()


def top_rows(
    rows: DataFrame, order: Sequence[Column | str], k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows by ascending ``order``, with a leading 1-based rank column.

    Negate a numeric column to rank in descending order. Each task keeps its local top ``k`` and a
    single task merges them. An intermediate merge is added if there are too many for one task.
    """
    num_partitions = max(_get_shuffle_partitions(rows), _estimate_scan_tasks(rows))
    if num_partitions * k > _MERGED_BY_ONE_TASK:
        # The lower 33 bits of this ID are the row's index within its partition.
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        sorted_df = rows.sortWithinPartitions(*order).withColumn("_place", row_index)
        rows = sorted_df.filter(col("_place") < k).drop("_place")
        rows = rows.repartition(math.isqrt(num_partitions), *order)
    entry = struct(struct(*order).alias("order"), struct(*rows.columns).alias("row"))
    top_k = (
        rows.orderBy(*order).limit(k).agg(sort_array(collect_list(entry)).alias("best"))
    )
    return top_k.select(posexplode("best")).select(
        (col("pos") + 1).alias(rank), "col.row.*"
    )


def top_rows_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank column.

    For small ``k``, Spark's window group limit keeps only ``k`` rows per group in each task before
    the shuffle. For larger ``k``, groups are salted and each salt bucket is limited first.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    salt = pmod(xxhash64(*rows.columns), lit(estimate_bucket_count(rows)))
    partition_specs = [by] if k <= threshold else [[*by, salt], by]
    for partition_cols in partition_specs:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        rows = rows.withColumn(rank, row_number).filter(col(rank) <= k)
    return rows


def random_key(purpose: str, seed: int, *id_cols: Column | str) -> Column:
    """Return a deterministic pseudorandom 64-bit sort key from a seeded hash of ``id_cols``.

    Keys for different ``purpose`` values are independent. A single integer ID produces no
    collisions, because the hash is a permutation of the 64-bit values.
    """
    return xxhash64(lit(f"{purpose}:{seed}"), *id_cols)


def estimate_bucket_count(rows: DataFrame) -> int:
    """Return a bucket count that keeps each bucket much smaller than a shuffle partition."""
    return max(64, 4 * _get_shuffle_partitions(rows))


def with_key_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Add an evenly distributed ``bucket`` that increases with a :func:`random_key` column."""
    return rows.withColumn(
        "bucket", shiftright(key, 64 - estimate_bucket_count(rows).bit_length())
    )


def with_range_buckets(rows: DataFrame, column: str) -> DataFrame:
    """Add ``bucket`` by binning a numeric column into ascending ranges of similar row counts.

    The bounds are estimated once and then fixed, so retried tasks see the same buckets.
    """
    num_buckets = estimate_bucket_count(rows)
    probs = np.linspace(0, 1, min(num_buckets, _SKETCHED_QUANTILES))
    quantiles = rows.approxQuantile(column, probs.tolist(), 0.25 / len(probs)) or probs
    bounds = np.unique(np.interp(np.linspace(0, 1, num_buckets), probs, quantiles))
    splits = [-math.inf, *bounds.tolist(), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="bucket").transform(
        rows
    )


def with_row_numbers(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    wanted: RankRangePredicate | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add each row's exact 1-based ``number`` within its group, and the ``group_size``.

    ``rows`` needs a ``bucket`` column that is non-decreasing in ``order``. Only bucket sizes are
    accumulated per group; rows are sorted within their bucket and offset by the total size of the
    preceding buckets, so a large group is spread over many tasks. (Without ``by``, Spark warns of
    an unpartitioned window. That window holds only one row per bucket.)

    ``wanted`` filters by row number and may reference the ``by`` columns and ``group_size``.
    Buckets with no matching row number are pruned before any row is sorted. With ``weight``, each
    row represents that many identical rows and gets the last row number in its range.
    """
    row_weight = col(weight) if weight else lit(1)
    group_window = Window.partitionBy(*by)
    bucket_offsets = (
        rows.groupBy(*by, "bucket")
        .agg(F.sum(row_weight).alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("bucket")) - col("_size"),
        )
        .withColumn("group_size", F.sum("_size").over(group_window))
    )
    if wanted:
        bucket_offsets = bucket_offsets.filter(
            wanted(col("_before") + 1, col("_before") + col("_size"))
        )

    cumulative_window = (
        Window.partitionBy(*by, "bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = (
        join_null_safe(rows, stage(bucket_offsets.drop("_size")), [*by, "bucket"])
        .withColumn(
            "number", col("_before") + F.sum(row_weight).over(cumulative_window)
        )
        .drop("bucket", "_before")
    )
    if wanted:
        numbered = numbered.filter(
            wanted(col("number") - row_weight + 1, col("number"))
        )
    return numbered
