"""Tests for row numbering, top-k selection and quantiles against sort-based Python references."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, desc, lit

from corpusmill.operators import ranking
from corpusmill.operators.distributions import exact_median
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.ranking import (
    with_row_numbers,
    top_rows_per_group,
    with_range_buckets,
)
from corpusmill.operators.sampling import sample_per_group

# Sparse, clustered and extreme IDs, including some that collide at double precision.
IDS = [-(2**63), *range(-50, 300), *random.Random(1).sample(range(10**3, 10**15), 2500)]
IDS += range(2**63 - 40, 2**63)
ROWS = [
    (["hot", "hot", None, f"rare {i % 11}"][i % 4], value)
    for i, value in enumerate(IDS)
]


def expected_row_numbers():
    groups = {}
    for group, value in sorted(ROWS, key=lambda row: row[1]):
        groups.setdefault(group, []).append(value)
    return {
        value: (i, len(values))
        for values in groups.values()
        for i, value in enumerate(values, start=1)
    }


@pytest.fixture(scope="module")
def rows(spark):
    return create_local_dataframe(spark, ROWS, "kind string, value bigint").repartition(
        5
    )


def test_row_numbers_are_exact_within_each_group(rows):
    numbered_rows = with_row_numbers(
        with_range_buckets(rows, "value"), ["kind"], ["value"]
    ).collect()
    assert {
        row.value: (row.number, row.group_size) for row in numbered_rows
    } == expected_row_numbers()


def test_range_buckets_split_skewed_group(rows):
    bucket_sizes_df = with_range_buckets(rows, "value").groupBy("bucket").count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < len(ROWS) / 20


@pytest.mark.parametrize(
    "merged_by_one_task", [10**6, 10], ids=["one level", "two levels"]
)
def test_top_rows(rows, monkeypatch, merged_by_one_task):
    monkeypatch.setattr(ranking, "_MERGED_BY_ONE_TASK", merged_by_one_task)
    top_k = sorted(ranking.top_rows(rows, [bitwise_not("value")], 70).collect())
    largest_ids = sorted(IDS, reverse=True)[:70]
    assert [(row.rank, row.value) for row in top_k] == list(
        enumerate(largest_ids, start=1)
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_rows_per_group(rows, k):
    top_k = top_rows_per_group(rows, ["kind"], ["value"], k).collect()
    expected = {
        value: rank for value, (rank, _) in expected_row_numbers().items() if rank <= k
    }
    assert {row.value: row.rank for row in top_k} == expected


@pytest.mark.parametrize(
    "values",
    [
        [0.5],
        [0.1, 0.4],
        [0.9] * 50 + [0.1] * 50,
        [1.0] * 70 + [i / 997 for i in range(151)],
    ],
    ids=["one", "two", "two heavy values", "many values"],
)
def test_exact_median(spark, values):
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], "value double"
    )
    assert exact_median(df, "value").first().median == statistics.median(values)


def test_sample_per_group_is_uniform_and_independent_of_input_order(spark):
    df = spark.range(4000).select(
        "id", lit("one").alias("kind"), lit(600).alias("limit")
    )

    def collect_sample(candidates_df):
        sample_df = sample_per_group(candidates_df, ["kind"], "id", "limit")
        return sorted(sample_df.select("draw", "id").collect())

    baseline = collect_sample(df)
    assert baseline == collect_sample(df.orderBy(desc("id")).repartition(3))
    assert 0.42 < statistics.mean(row.id < 2000 for row in baseline) < 0.58
