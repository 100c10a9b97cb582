"""Tests for staging tables in multi-step jobs."""

import pytest
from pyspark.sql.functions import col

from corpusmill.storage.workspace import shared_folder, stage_steps


def test_retains_only_latest_staging_table(spark):
    staging_dir = shared_folder(spark)
    table_counts = []
    initial_names = set(staging_dir.names())

    def double_ids(df):
        new_names = set(staging_dir.names()) - initial_names
        table_counts.append(sum((staging_dir / name).size() > 0 for name in new_names))
        return df.withColumn("id", 2 * col("id"))

    result_df = stage_steps(spark.range(3), [double_ids] * 4)
    assert sorted(row.id for row in result_df.collect()) == [0, 16, 32]
    assert table_counts == [0, 1, 1, 1]
    assert len(set(staging_dir.names()) - initial_names) == 1


def test_cleans_up_staging_tables_on_step_failure(spark):
    def failing_step(df):
        raise RuntimeError("broken step")

    initial_names = shared_folder(spark).names()
    with pytest.raises(RuntimeError, match="broken step"):
        stage_steps(spark.range(3), [lambda df: df, failing_step])
    assert shared_folder(spark).names() == initial_names


def test_returns_input_unchanged_without_steps(spark):
    df = spark.range(3)
    assert stage_steps(df, []) is df
