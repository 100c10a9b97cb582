"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from corpusmill.learning.vocabulary import estimate_frequent_terms
from corpusmill.plans import features, quality
from corpusmill.sources.tables import read_table
from tests.plain_models import extract_terms
from tests.support import read_table_rows


def assert_is_quantile(estimate, lengths, p, relative_error):
    assert estimate in lengths
    assert sum(length < estimate for length in lengths) <= (p + relative_error) * len(
        lengths
    )
    assert sum(length <= estimate for length in lengths) >= (p - relative_error) * len(
        lengths
    )


def assert_frequent_terms(result_df, data_dir, vocab_size, relative_error):
    exact_counts = Counter(
        term
        for row in read_table_rows(data_dir, "raw_texts")
        for term in extract_terms(row["text"] or "")
    )
    tolerance = math.ceil(relative_error * exact_counts.total())
    rows = sorted(result_df.collect())
    assert [row.rank for row in rows] == list(range(1, vocab_size + 1))
    assert rows == sorted(rows, key=lambda row: (-row.n_estimate, row.term))
    selected_counts = {row.term: exact_counts.pop(row.term) for row in rows}
    assert all(
        0 <= selected_counts[row.term] - row.n_estimate <= tolerance for row in rows
    )
    assert max(exact_counts.values()) <= min(selected_counts.values()) + tolerance


def test_approx_quality_by_source_is_within_error_bounds(spark, data):
    texts_by_source = defaultdict(list)
    for row in read_table_rows(data, "raw_texts"):
        if row["text"] is not None:
            texts_by_source[row["source"]].append(row["text"])
    rows = quality.approx_quality_by_source(spark, data).collect()
    assert {row.source: row.n_texts for row in rows} == {
        source: len(texts) for source, texts in texts_by_source.items()
    }
    for row in rows:
        texts = texts_by_source[row.source]
        normalized = {" ".join(text.lower().split()) for text in texts}
        for estimate, exact in (
            (row.distinct_texts, set(texts)),
            (row.distinct_forms, normalized),
        ):
            assert abs(estimate - len(exact)) <= max(2, 0.05 * len(exact))
        for estimate, p in zip(row[-3:], (0.25, 0.5, 0.75)):
            assert_is_quantile(estimate, list(map(len, texts)), p, 0.01)


def test_approx_iqr_filter_flags_outliers(spark, data):
    lengths = {
        row["doc_id"]: len(row["text"]) for row in read_table_rows(data, "documents")
    }
    rows = quality.approx_iqr_filter(spark, data).collect()
    assert {row.doc_id: row.text_length for row in rows} == lengths
    [(q1, q3)] = {(row.q1, row.q3) for row in rows}
    assert_is_quantile(q1, lengths.values(), 0.25, 0.001)
    assert_is_quantile(q3, lengths.values(), 0.75, 0.001)
    iqr_margin = 1.5 * (q3 - q1)
    assert all(
        row.keep == (q1 - iqr_margin <= row.text_length <= q3 + iqr_margin)
        for row in rows
    )


def test_approx_vocabulary_is_within_error_bounds(spark, data):
    assert_frequent_terms(features.approx_vocabulary(spark, data), data, 10_000, 1e-6)


def test_pruning_rare_terms_stays_within_error_bounds(spark, data):
    df = read_table(spark, data, "raw_texts").repartition(7)
    assert_frequent_terms(
        estimate_frequent_terms(df, 900, 5e-4, chunk=1), data, 900, 5e-4
    )
