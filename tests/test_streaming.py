"""Tests that streaming jobs match batch results regardless of input batching and restarts."""

import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from corpusmill.jobs import JOBS
from corpusmill.statements import render_sql
from corpusmill.storage.tables import UpsertTable
from tests.plain_readers import read_web_rows
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_output_table,
    read_table_rows,
)

STREAMED_TABLES = {
    "stream_auto_label": "annotator_replies",
    "stream_clean_texts": "raw_texts",
    "stream_daily_source_quality": "raw_texts",
    "stream_feed_ingest": "http_responses",
    "stream_review_upsert": "review_exports",
}


class FileArrivalSimulator:
    """Simulate a data directory where one table arrives as three files of randomly ordered rows."""

    def __init__(self, data, input_dir, table_name):
        self.data_dir = str(input_dir)
        self._folder = input_dir / f"{table_name}.parquet"
        self._folder.mkdir(parents=True)
        for name in set(TABLE_SCHEMAS) - {table_name}:
            (input_dir / f"{name}.parquet").symlink_to(f"{data}/{name}.parquet")
        arrow_table = pq.read_table(f"{data}/{table_name}.parquet")
        permutation = random.Random(5).sample(range(len(arrow_table)), len(arrow_table))
        self._files = [arrow_table.take(permutation[i::3]) for i in range(3)]

    def deliver(self, n_files):
        for _ in range(n_files):
            pq.write_table(
                self._files.pop(), self._folder / f"part-{len(self._files)}.parquet"
            )


def expected_feed_entries(data):
    responses = {
        row["response_id"]: row for row in read_table_rows(data, "http_responses")
    }
    disabled_source_ids = {
        row["source_id"]
        for row in read_table_rows(data, "source_specs")
        if row["enabled"] is False
    }
    entries_by_text = defaultdict(list)
    for row in sorted(
        read_web_rows(data, "rss"),
        key=lambda row: (row["response_id"], row["position"]),
    ):
        if responses[row["response_id"]]["source_id"] not in disabled_source_ids:
            entries_by_text[row["text"]].append(row)
    return [
        {
            **{
                name: entries[0][name]
                for name in ("text", "label", "source", "response_id")
            },
            "times_listed": len(entries),
            "last_seen": max(
                responses[row["response_id"]]["fetched_at"] for row in entries
            ),
        }
        for entries in entries_by_text.values()
    ]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_failure_after_write_does_not_lose_or_duplicate_rows(
    spark, data, tmp_path, name
):
    simulator = FileArrivalSimulator(data, tmp_path / "in", STREAMED_TABLES[name])
    original_upsert = UpsertTable.upsert

    def run_job():
        return JOBS[name](
            spark, simulator.data_dir, tmp_path / "out", files_per_batch=1
        )

    def upsert_then_fail(table, df, batch):
        original_upsert(table, df, batch)
        if batch == "1":
            raise ConnectionError("stopped before the batch was recorded")

    simulator.deliver(2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_job()
    simulator.deliver(1)
    is_feed = name == "stream_feed_ingest"
    expected = (
        expected_feed_entries(data)
        if is_feed
        else run_duckdb_query(data, render_sql(name))
    )
    assert_same_rows(collect_rows(run_job()), expected)


def test_output_table_contains_all_rows_with_reviews_applied(
    spark, small_data, tmp_path
):
    simulator = FileArrivalSimulator(small_data, tmp_path / "in", "review_exports")
    simulator.deliver(2)
    JOBS["stream_review_upsert"](spark, simulator.data_dir, tmp_path / "out")
    simulator.deliver(1)
    JOBS["stream_review_upsert"](
        spark, simulator.data_dir, tmp_path / "out", compact=True
    )
    assert list(
        tmp_path.glob("out/progress/state/0/*/*.zip")
    ), "the seen ids must be in RocksDB"
    import_sql = render_sql("import_reviews")
    expected = run_duckdb_query(
        small_data, f"SELECT * EXCLUDE (reviewed) FROM ({import_sql})"
    )
    rows = read_output_table(spark, tmp_path / "out" / "labeled")
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )


def test_single_row_batch_does_not_rewrite_table(spark, small_data, tmp_path):
    simulator = FileArrivalSimulator(small_data, tmp_path / "in", "raw_texts")
    simulator.deliver(3)
    count_before = JOBS["stream_clean_texts"](
        spark, simulator.data_dir, tmp_path / "out"
    ).count()
    late_batch = make_arrow_table(
        "raw_texts", [(1, "A late text that is long enough to be kept.")]
    )
    pq.write_table(late_batch, tmp_path / "in" / "raw_texts.parquet" / "late.parquet")
    count_after = JOBS["stream_clean_texts"](
        spark, simulator.data_dir, tmp_path / "out"
    ).count()
    assert count_after == count_before + 1
    assert len(list(tmp_path.glob("out/cleaned/v*"))) == 1
    assert len(read_output_table(spark, tmp_path / "out" / "cleaned" / "changes")) == 1


def test_stream_without_input_files_returns_empty_table(spark, data, tmp_path):
    simulator = FileArrivalSimulator(data, tmp_path / "in", "raw_texts")
    assert (
        JOBS["stream_clean_texts"](spark, simulator.data_dir, tmp_path / "out").count()
        == 0
    )
    simulator.deliver(1)
    assert (
        JOBS["stream_clean_texts"](spark, simulator.data_dir, tmp_path / "out").count()
        > 0
    )


def test_scoring_resumes_with_the_saved_model(spark, small_data, tmp_path):
    simulator = FileArrivalSimulator(small_data, tmp_path / "in", "raw_texts")
    output_dir = tmp_path / "out"
    simulator.deliver(2)
    JOBS["stream_score_texts"](spark, simulator.data_dir, output_dir, files_per_batch=1)
    (tmp_path / "in" / "labeled_texts.parquet").unlink()
    simulator.deliver(1)
    rows = collect_rows(
        JOBS["stream_score_texts"](spark, simulator.data_dir, output_dir)
    )
    assert_same_rows(
        rows, run_duckdb_query(small_data, render_sql("stream_score_texts"))
    )

    parts = [
        json.loads(part.read_bytes())
        for part in output_dir.glob("review_tasks/*/*/part-*.json")
    ]
    disputed_ids = sorted(row["row_id"] for row in rows if row["is_disputed"])
    assert sorted(task["id"] for part in parts for task in part) == disputed_ids != []
