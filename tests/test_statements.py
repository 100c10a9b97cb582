"""Tests that every job with an SQL statement matches that statement's result in DuckDB."""

import pytest

from corpusmill.jobs import JOBS
from corpusmill.statements import render_sql, find_sql_files
from tests.awkward import TABLES
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, write_tables

JOBS_WITH_SQL = [name for name in JOBS if name in find_sql_files()]

# Summary jobs with a well-defined result (possibly no rows) on empty input.
SUMMARY_JOBS = [
    "annotation_quality_report",
    "choose_model_by_profile",
    "confidence_histogram",
    "describe_lengths",
    "detect_quality_issues",
    "eda_report",
    "length_histograms",
    "merge_monthly_collections",
    "preset_removal_summary",
    "tfidf_for_new_texts",
]


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **TABLES)


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_rows(
        collect_rows(JOBS[name](spark, data_dir)),
        run_duckdb_query(data_dir, render_sql(name)),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, data, name):
    assert_job_matches_sql(spark, name, data)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, awkward_data, name):
    assert_job_matches_sql(spark, name, awkward_data)


@pytest.mark.parametrize("name", SUMMARY_JOBS)
def test_job_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_job_matches_sql(spark, name, write_tables(tmp_path))
