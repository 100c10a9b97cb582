"""Jobs that split the labeled texts for training and testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.operators.ranking import DEFAULT_SEED
from corpusmill.operators.splits import (
    SEED_SIZE,
    TEST_SHARE,
    active_learning_split,
    select_examples,
    stable_split,
    train_test_split,
)
from corpusmill.sources.tables import read_table

__all__ = ["seed_pool_test_split", "stable_fraction_split", "stratified_split"]


def _read_example_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_examples(read_table(spark, data_dir, "labeled_texts")).select(
        "text_id", "auto_label"
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the examples into train and test sets, preserving exact class proportions."""
    return train_test_split(_read_example_ids(spark, data_dir), test_share, seed)


def seed_pool_test_split(
    spark: SparkSession,
    data_dir: str,
    seed_size: int = SEED_SIZE,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the examples into seed, pool and test sets for active learning."""
    return active_learning_split(
        _read_example_ids(spark, data_dir), seed_size, test_share, seed
    )


def stable_fraction_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the examples in a single pass, keeping assignments stable as the table grows."""
    return stable_split(_read_example_ids(spark, data_dir), test_share, seed)
