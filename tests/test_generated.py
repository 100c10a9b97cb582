"""Fuzz tests using text and JSON randomly generated from synthetic edge-case fragments."""

import json
import random

import pytest
from pyspark.sql.functions import col, isnotnull

from corpusmill.functions.json_values import as_text, with_json
from corpusmill.jobs import JOBS
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.statements import render_sql
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, write_tables

TEXT_FRAGMENTS = [
    *"&#;<>\\$_.,!«»+ \t\n\r\x00\x0b\x1c\x7f\x85\xa0\u2003\u200b\u2028\u0301\ufeff²Ⅷ映🙂",
    *"amp lt nbsp 38 60 62 160 0 &amp; &lt; &gt; &#60; &#32; &#9; <b> ab AB Éß жЁ".split(),
    "x" * 59,
]
JSON_FRAGMENTS = [
    *"[]{},:\" \n'x\\-",
    *'0 1 01 1.0 1.50 100.0 1e2 -7 true null NaN "a" "\\u0416" {"k": [1] /**/'.split(),
]


def generate_random_strings(fragments, count, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "clean_text_noise",
        "dedup_near_punctuation",
        "describe_lengths",
        "flag_row_issues",
        "flag_script_mix",
        "term_counts",
        "tfidf_for_new_texts",
    ],
)
def test_text_jobs_match_reference_sql(spark, tmp_path, name):
    rows = list(enumerate(generate_random_strings(TEXT_FRAGMENTS, 5000, 14)))
    data_dir = write_tables(
        tmp_path, raw_texts=rows, documents=rows, labeled_texts=rows
    )
    assert_same_rows(
        collect_rows(JOBS[name](spark, data_dir)),
        run_duckdb_query(data_dir, render_sql(name)),
    )


def test_strict_json_parsing_matches_python(spark):
    texts_df = create_local_dataframe(
        spark,
        [(text,) for text in set(generate_random_strings(JSON_FRAGMENTS, 20_000, 5))],
        "t string",
    )
    value_col = col("value")
    parsed_df = with_json(texts_df, "value", col("t"))
    for text, is_valid, actual in parsed_df.select(
        "t", isnotnull(value_col), as_text(value_col)
    ).collect():
        try:
            expected = json.loads(text, parse_constant=int)
        except ValueError:
            assert not is_valid, text
            continue
        assert is_valid, text
        if expected is None or isinstance(expected, str):
            assert actual == expected
        elif isinstance(expected, int | float) and abs(expected) < 1e6:
            assert actual == json.dumps(expected), text
