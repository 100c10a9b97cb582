"""Helpers for joining large tables to lookup tables and aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    equal_null,
    explode,
    first,
    lit,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpusmill.storage.workspace import stage

# Maximum stored size, in bytes, of a lookup table to broadcast.
_BROADCAST_BYTES = 16 * 2**20

# Treat the top N keys as hot keys. Any other key accounts for less than 1/N of the rows.
_FREQUENT_KEYS = 10_000

_STREAM_SALT_BUCKETS = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with at most one row per key.

    The lookup table is broadcast if Spark's size estimate is small enough. Otherwise, only its
    hot-key entries are broadcast, and rows with other keys use a shuffle join. ``how`` must be
    ``inner``, ``left`` or ``left_semi``.
    """
    keys = list(keys)
    if (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _BROADCAST_BYTES
    ):
        return rows.join(broadcast(lookup_df), keys, how)
    if rows.isStreaming:
        # Hot keys cannot be identified in advance for a stream, so salt all keys.
        salted = rows.withColumn(
            "_salt", pmod(F.hash(*rows.columns), lit(_STREAM_SALT_BUCKETS))
        )
        replicated = lookup_df.withColumn(
            "_salt", explode(lit(list(range(_STREAM_SALT_BUCKETS))))
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
    key_counts = rows.groupBy(*keys).count().orderBy(desc("count"), *keys)
    hot_keys = broadcast(stage(key_counts.limit(_FREQUENT_KEYS).select(*keys)))
    hot_df, cold_df = (
        join_null_safe(rows, hot_keys, keys, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    hot_lookup = broadcast(lookup_df.join(hot_keys, keys, "left_semi"))
    return hot_df.join(hot_lookup, keys, how).unionByName(
        cold_df.join(lookup_df, keys, how)
    )


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that a downstream join can use Spark's skew join optimization.

    Spark splits skewed partitions only if it shuffles both sides for the join. Grouping by a
    struct of the keys prevents it from reusing the aggregate's output partitioning.
    """
    summary = rows.groupBy(struct(*keys).alias("_keys")).agg(*agg_exprs)
    return summary.select("_keys.*", *summary.columns[1:])


def join_summaries(summaries: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge summaries with at most one row per group; ``by`` may be empty or have null values."""
    unioned = union_all(summaries)
    metric_cols = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *(first(name, True).alias(name) for name in metric_cols)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and needs no Spark job to read."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
