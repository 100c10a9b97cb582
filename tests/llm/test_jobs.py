"""Test job results on sample data against SQL or Python references, and check query plans."""

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import col

from corpusmill.llm import jobs
from corpusmill.llm.quality import measure_documents
from corpusmill.sources.tables import read_table
from corpusmill.statements import render_sql
from tests.llm.corpus import brute_force_benchmark_hits
from tests.llm.test_quality import compute_reference_metrics
from tests.support import assert_same_rows, collect_rows, read_table_rows
from tests.test_recovery import simulate_executor_loss


def run_reference_sql(data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(render_sql(name)).to_arrow_table().to_pylist()


def get_executed_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def test_url_verdicts(spark, data):
    assert_same_rows(
        collect_rows(jobs.url_verdicts(spark, data)),
        run_reference_sql(data, "url_verdicts"),
    )


@pytest.mark.parametrize("name", ["substring_dedup", "near_duplicates"])
def test_dedup_matches_reference_sql_after_shuffle_output_loss(spark, data, name):
    with simulate_executor_loss(spark, jobs_between_losses=7) as losses:
        rows = collect_rows(getattr(jobs, name)(spark, data))
    assert losses
    assert_same_rows(rows, run_reference_sql(data, name))


def test_quality_verdicts(spark, data):
    expected = {
        row["doc_id"]: compute_reference_metrics(row["text"])
        for row in read_table_rows(data, "documents")
    }
    rows = jobs.quality_verdicts(spark, data).collect()
    assert {row.doc_id: row[1:7] for row in rows} == expected
    assert all(row.kept != row.base_failed for row in rows)


def test_benchmark_overlap(spark, small_data):
    items = [tuple(row.values()) for row in read_table_rows(small_data, "benchmark")]
    expected = []
    for row in read_table_rows(small_data, "documents"):
        n_words, n_hit, ids = brute_force_benchmark_hits(row["text"], items)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected.append((row["doc_id"], n_words, n_hit, len(ids), digest, n_hit > 0))
    assert sorted(jobs.benchmark_overlap(spark, small_data).collect()) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_quality_rules_and_chat_formatting_use_no_python_udfs(spark, small_data):
    quality_metrics = measure_documents(read_table(spark, small_data, "documents"))
    chat_digests = jobs.compute_chat_digests(
        read_table(spark, small_data, "conversations")
    )
    for plan in map(get_executed_plan, (quality_metrics, chat_digests)):
        assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    "name", ["token_counts", "benchmark_overlap", "token_round_trip"]
)
def test_filtered_per_document_jobs_run_in_one_pass_without_shuffle(
    spark, small_data, name
):
    result = getattr(jobs, name)(spark, small_data)
    plan = get_executed_plan(result.where(col(result.columns[1]) > 0))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
