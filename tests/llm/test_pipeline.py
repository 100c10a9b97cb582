import hashlib

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)
from tests.support import write_tables

ITEM = generate_text(100, 20)
PASSAGE = generate_text(101, 60)


@pytest.fixture
def benchmark_dir(tmp_path):
    return write_tables(tmp_path, benchmark=[(1, ITEM)])


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    expected_texts = {
        1: generate_text(1, 200),
        5: f"{PASSAGE}\n{generate_text(5, 100)}",
        6: generate_text(6, 100),
        9: generate_text(9, 70),
    }
    rows = [
        (0, " ".join([generate_text(9, 55)] * 3)),
        (1, expected_texts[1]),
        (1, expected_texts[1]),
        (2, expected_texts[1]),
        (3, replace_random_words(expected_texts[1], 1, 4)),
        (4, "too short"),
        (5, expected_texts[5]),
        (6, f"{expected_texts[6]}\n{PASSAGE}"),
        (7, PASSAGE),
        (8, f"{generate_text(8, 100)} {ITEM.upper()}"),
        (9, expected_texts[9]),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, ITEM)])
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    expected_digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert (
        sorted((row.doc_id, row.decoded_sha256) for row in encoded_rows)
        == expected_digests
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded_rows)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[:-1])
def test_each_stage_preserves_edge_case_rows_and_conflicting_columns(
    spark, benchmark_dir, name, apply
):
    rows = [
        (1, generate_text(1, 60), "en", "site"),
        (None, generate_text(2, 60)),
        (3, None),
        (4, ""),
    ]
    conflicting_columns = (
        "rest",
        "n_words",
        "n_removed",
        "contaminated",
        "kept",
        "component_id",
        "a.b",
    )
    docs_df = make_documents_df(spark, rows).withColumns(
        {column: lit("mine") for column in conflicting_columns}
    )
    result_df = apply(spark, docs_df, benchmark_dir)
    expected_df = docs_df.filter("text != ''") if name == "quality_rules" else docs_df
    assert result_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        expected_df.collect()
    )


def test_empty_input_returns_no_rows(spark, benchmark_dir):
    assert corpus_pipeline.run(spark, benchmark_dir).collect() == []
