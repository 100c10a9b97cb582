"""Tests for train/test and seed/pool/test splits."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from corpusmill.learning.svm import fold_sizes
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.splits import (
    active_learning_split,
    allocate_quotas,
    select_examples,
    stable_split,
    train_test_split,
)
from corpusmill.plans import splitting
from corpusmill.sources.tables import read_table
from tests.support import make_df, read_table_rows


def make_examples_df(spark, **class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    rows = [
        {"text_id": i, "text": "t", "auto_label": label}
        for i, label in enumerate(labels)
    ]
    return make_df(spark, "labeled_texts", rows)


def allocate_by_largest_remainder(n_samples, sizes):
    shares = {
        label: divmod(n_samples * size, sum(sizes.values()))
        for label, size in sizes.items()
    }
    n_unallocated = n_samples - sum(quota for quota, _ in shares.values())
    rounded_up = sorted(shares, key=lambda label: (-shares[label][1], label))[
        :n_unallocated
    ]
    return {
        label: quota + (label in rounded_up) for label, (quota, _) in shares.items()
    }


def count_labels_in_split(rows, split):
    return Counter(row.auto_label for row in rows if row.split == split)


@pytest.mark.parametrize(
    ("places", "sizes", "quotas"),
    [
        (931, {"neg": 2346, "pos": 2308}, {"neg": 469, "pos": 462}),
        (1, {"b": 1, "Z": 1, "a": 1}, {"b": 0, "Z": 1, "a": 0}),
        (
            2 * 10**11 + 1,
            {"a": 5 * 10**11, "b": 5 * 10**11 + 1},
            {"a": 10**11, "b": 10**11 + 1},
        ),
        (0, {"a": 0}, {"a": 0}),
    ],
)
def test_allocate_quotas_uses_largest_remainder(spark, places, sizes, quotas):
    classes_df = create_local_dataframe(
        spark, sizes.items(), "auto_label string, size bigint"
    )
    quotas_df = allocate_quotas(
        places, classes_df, col("size"), sum(sizes.values()), "quota"
    )
    assert dict(quotas_df.drop("size").collect()) == quotas


def test_split_handles_high_cardinality_labels(spark):
    df = spark.range(120_000).selectExpr(
        "id text_id", "format_string('%06d', id) auto_label"
    )
    stats_df = (
        train_test_split(df).filter("split = 'test'").agg(count("*"), F.max("text_id"))
    )
    assert stats_df.first() == (24_000, 23_999)


def test_folds_preserve_class_proportions():
    assert fold_sizes({"a": 7, "b": 1, "c": 4}).tolist() == [
        [3, 2, 2],
        [0, 1, 0],
        [1, 1, 2],
    ]


def test_splits_meet_quotas_and_share_test_set(spark, data):
    labeled_rows = read_table_rows(data, "labeled_texts")
    class_sizes = Counter(
        row["auto_label"] for row in labeled_rows if row["text"] is not None
    )
    del class_sizes[None]
    two_way_rows = splitting.stratified_split(spark, data).collect()
    three_way_rows = splitting.seed_pool_test_split(spark, data).collect()
    assert len(two_way_rows) == len(three_way_rows) == class_sizes.total()

    test_quotas = allocate_by_largest_remainder(
        math.ceil(class_sizes.total() / 5), class_sizes
    )
    seed_quotas = allocate_by_largest_remainder(50, class_sizes - Counter(test_quotas))
    assert (
        count_labels_in_split(two_way_rows, "test")
        == test_quotas
        == {row.auto_label: row.class_test_size for row in two_way_rows}
    )
    assert count_labels_in_split(three_way_rows, "seed") == seed_quotas
    assert {
        row.auto_label: row.class_seed_size for row in three_way_rows
    } == seed_quotas

    test_ids = {row.text_id for row in two_way_rows if row.split == "test"}
    assert test_ids == {row.text_id for row in three_way_rows if row.split == "test"}
    median_id = statistics.median(row.text_id for row in two_way_rows)
    assert 0.4 < statistics.mean(text_id < median_id for text_id in test_ids) < 0.6

    repartitioned_df = select_examples(
        read_table(spark, data, "labeled_texts")
    ).repartition(5, "text")
    repartitioned_test_rows = (
        train_test_split(repartitioned_df).filter("split = 'test'").collect()
    )
    assert {row.text_id for row in repartitioned_test_rows} == test_ids


def test_rare_classes_may_be_absent_from_some_splits(spark):
    rows = active_learning_split(
        make_examples_df(spark, a=1, b=13, c=1), seed_size=11
    ).collect()
    assert count_labels_in_split(rows, "test") == {"b": 3}
    assert count_labels_in_split(rows, "seed") == {"a": 1, "b": 9, "c": 1}
    assert count_labels_in_split(rows, "pool") == {"b": 1}


def test_empty_input_returns_no_rows(spark):
    assert active_learning_split(make_examples_df(spark)).count() == 0


def test_stable_split_preserves_assignments_when_table_grows(spark, data):
    rows = splitting.stable_fraction_split(spark, data).collect()
    for label, size in Counter(row.auto_label for row in rows).items():
        assert (
            abs(count_labels_in_split(rows, "test")[label] - size / 5)
            <= 2 * math.sqrt(size) + 1
        )
    subset_df = select_examples(read_table(spark, data, "labeled_texts")).filter(
        length("text") < 150
    )
    assert set(
        stable_split(subset_df).select("text_id", "auto_label", "split").collect()
    ) < set(rows)
