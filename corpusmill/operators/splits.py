"""Random splits of examples (``text_id``, ``text``, ``auto_label``) without shuffling the text."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    exists,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from corpusmill.operators.joins import join_lookup
from corpusmill.operators.ranking import (
    DEFAULT_SEED,
    estimate_bucket_count,
    with_row_numbers,
    random_key,
    with_key_buckets,
)
from corpusmill.storage.workspace import stage

TEST_SHARE = 0.2
SEED_SIZE = 50


@dataclass(frozen=True)
class ExampleColumns:
    """Column names for a table's unique integer ID, text and target label."""

    id: str = "text_id"
    text: str = "text"
    label: str = "auto_label"


AUTO_LABEL_COLUMNS = ExampleColumns()


def select_examples(
    rows: DataFrame, columns: ExampleColumns = AUTO_LABEL_COLUMNS
) -> DataFrame:
    """Select ``text_id``, ``text`` and ``auto_label``, dropping rows with a null text or label."""
    return rows.select(
        col(columns.id).alias("text_id"),
        col(columns.text).alias("text"),
        col(columns.label).cast("string").alias("auto_label"),
    ).filter(isnotnull("text") & isnotnull("auto_label"))


def allocate_quotas(
    total_quota: int,
    classes: DataFrame,
    class_size: Column,
    total_size: int,
    quota_col: str,
) -> DataFrame:
    """Allocate ``total_quota`` in proportion to ``class_size``, as column ``quota_col``.

    Class sizes must sum to ``total_size``. Uses the largest remainder method, breaking ties by
    ``auto_label``.
    """
    total_size = max(total_size, 1)
    numerator = class_size.cast("decimal(18)") * lit(total_quota).cast("decimal(18)")
    shortfall = total_size - (numerator % total_size).cast("long")
    base_quotas = classes.withColumns(
        {
            quota_col: call_function("div", numerator, lit(total_size)),
            "shortfall": shortfall,
            "bucket": floor(shortfall / total_size * estimate_bucket_count(classes)),
        }
    )
    unallocated = total_quota - base_quotas.agg(F.sum(quota_col)).scalar()
    quota = col(quota_col) + (col("number") <= unallocated).cast("long")
    ranked = with_row_numbers(base_quotas, [], ["shortfall", "auto_label"])
    return ranked.select(*classes.columns, quota.alias(quota_col))


def make_split_assigner(
    labeled_ids: DataFrame, quotas: DataFrame, purpose: str, seed: int = DEFAULT_SEED
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that assigns ``quotas[i]`` random examples per class to ``part`` ``i``.

    ``quotas`` holds one array per ``auto_label``, which is also added to the output. A class's
    remaining examples form one final split. Each example has a random key. Only the boundary key
    of each split is looked up, so examples can be assigned by comparison without being shuffled.
    """
    key = random_key(purpose, seed, "text_id")

    def compute_running_total(_: Column, split_index: Column) -> Column:
        prefix = F.slice("quotas", 1, split_index + 1)
        return aggregate(prefix, lit(0).cast("long"), lambda acc, quota: acc + quota)

    split_ends = stage(
        quotas.withColumn("ends", transform("quotas", compute_running_total))
    )
    keyed = join_lookup(
        labeled_ids.select("auto_label", key.alias("key")), split_ends, ["auto_label"]
    )
    boundary_rows = with_row_numbers(
        with_key_buckets(keyed, "key"),
        by=["auto_label", "ends"],
        order=["key"],
        wanted=lambda first, last: exists("ends", lambda end: end.between(first, last)),
    )
    key_by_rank = map_from_entries(collect_list(struct("number", "key"))).alias(
        "key_at"
    )
    last_keys = transform("ends", lambda end: try_element_at("key_at", end)).alias(
        "last_keys"
    )
    ends_with_keys = split_ends.join(
        boundary_rows.groupBy("auto_label").agg(key_by_rank), "auto_label", "left"
    )
    bounds = stage(ends_with_keys.select("auto_label", "quotas", last_keys))

    def assign_splits(examples: DataFrame) -> DataFrame:
        # Leading empty splits have a null boundary key.
        preceding_bounds = F.filter(
            "last_keys", lambda bound: isnull(bound) | (key > bound)
        )
        joined = join_lookup(examples, bounds, ["auto_label"])
        return joined.select(
            *examples.columns, "quotas", F.size(preceding_bounds).alias("part")
        )

    return assign_splits


def _split(
    examples: DataFrame,
    test_share: float,
    default_split: str,
    seed: int,
    extra_splits: dict[str, int],
) -> DataFrame:
    """Sample the test split, then ``extra_splits``; add ``class_<split>_size`` and ``split``."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie from 0 to 1, not at {test_share}.")
    labeled_ids = stage(examples.select("text_id", "auto_label"))
    total_remaining = labeled_ids.count()
    split_sizes = {
        "test": math.ceil(total_remaining * Fraction(str(test_share))),
        **extra_splits,
    }
    classes = labeled_ids.groupBy("auto_label").count()
    class_remaining = col("count")
    for split, size in split_sizes.items():
        size = min(size, total_remaining)
        classes = allocate_quotas(
            size, stage(classes), class_remaining, total_remaining, split
        )
        class_remaining = class_remaining - col(split)
        total_remaining = total_remaining - size
    quotas = classes.select("auto_label", array(*split_sizes).alias("quotas"))
    return examples.transform(
        make_split_assigner(labeled_ids, quotas, "split", seed)
    ).select(
        *examples.columns,
        *(
            get("quotas", i).alias(f"class_{split}_size")
            for i, split in enumerate(split_sizes)
        ),
        get(lit([*split_sizes, default_split]), "part").alias("split"),
    )


def train_test_split(
    examples: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign examples to stratified ``train`` and ``test`` splits with exact per-class quotas."""
    return _split(examples, test_share, "train", seed, {})


def active_learning_split(
    examples: DataFrame,
    seed_size: int = SEED_SIZE,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign examples to ``test``, ``seed`` and ``pool`` splits, stratified by class.

    The test split matches the one from :func:`train_test_split`.
    """
    return _split(examples, test_share, "pool", seed, {"seed": seed_size})


def stable_split(
    examples: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ``train`` or ``test`` by ID hash, so assignments stay stable as the data changes."""
    normalized_hash = random_key("stable split", seed, "text_id") / 2.0**64 + 0.5
    return examples.withColumn(
        "split", when(normalized_hash < test_share, "test").otherwise("train")
    )
