"""Capped and random sampling. Limits are read from columns, so they can vary by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    isnull,
    least,
    try_divide,
    when,
)

from corpusmill.functions.expressions import total
from corpusmill.operators.joins import join_lookup
from corpusmill.operators.ranking import (
    DEFAULT_SEED,
    with_row_numbers,
    random_key,
    top_rows,
    with_key_buckets,
    with_range_buckets,
)
from corpusmill.storage.workspace import stage


def _limit_bucketed_rows(
    bucketed: DataFrame, by: Sequence[str], order: Sequence[str], limit_col: str
) -> DataFrame:
    return with_row_numbers(
        bucketed,
        [*by, limit_col],
        order,
        wanted=lambda first, _: first <= col(limit_col),
    )


def limit_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], limit_col: str
) -> DataFrame:
    """Keep each group's first ``limit_col`` rows. ``order`` must start with a numeric column."""
    return _limit_bucketed_rows(
        with_range_buckets(rows, order[0]), by, order, limit_col
    ).select(*rows.columns)


def cap_by_class(
    rows: DataFrame, group_col: str, label_col: str, order: Sequence[str], cap_col: str
) -> DataFrame:
    """Keep at most ``cap_col`` rows per group, with an equal quota for each class in the group.

    Each class contributes its first rows by ``order``. Unused quota goes to the first unlabelled
    rows, never to another class.
    """
    class_sizes = rows.groupBy(group_col, cap_col, label_col).count()
    class_quota = floor(try_divide(F.max(cap_col), count(label_col))).alias(
        "_per_class"
    )
    used_quota = when(isnotnull(label_col), least("count", "_per_class"))
    group_quotas = stage(
        join_lookup(
            class_sizes,
            stage(class_sizes.groupBy(group_col).agg(class_quota)),
            [group_col],
        )
        .groupBy(group_col, "_per_class")
        .agg((F.max(cap_col) - total(used_quota)).alias("_left_over"))
    )
    quota = when(isnull(label_col), col("_left_over")).otherwise(col("_per_class"))
    eligible = (
        join_lookup(rows, group_quotas, [group_col])
        .withColumn("_quota", quota)
        .filter("_quota > 0")
    )
    return limit_per_group(eligible, [group_col, label_col], order, "_quota").select(
        *rows.columns
    )


def sample_per_group(
    rows: DataFrame,
    by: Sequence[str],
    id_col: str,
    limit_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``limit_col`` rows per group without replacement; add ``draw`` and ``n_candidates``."""
    keyed = rows.withColumn("_key", random_key("group draw", seed, id_col))
    sampled = _limit_bucketed_rows(
        with_key_buckets(keyed, "_key"), by, ["_key"], limit_col
    ).drop("_key")
    return sampled.withColumnsRenamed({"number": "draw", "group_size": "n_candidates"})


def draw(
    rows: DataFrame, id_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a seeded sample of ``size`` rows without replacement, numbered in ``draw``."""
    return top_rows(rows, [random_key("draw", seed, id_col)], size, "draw")
