"""Tests for collecting, validating, sampling and merging sources."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from corpusmill.operators.deliveries import IncrementalCorpus
from corpusmill.plans import collection
from corpusmill.sources.specs import CollectionSettings
from corpusmill.statements import render_sql
from corpusmill.storage.folders import Location
from tests.awkward import FETCHED_AT, TABLES, make_feature, make_source_spec
from tests.plain_readers import read_enabled_source_rows
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_duckdb_query,
    read_output_table,
    read_table_rows,
    write_tables,
)


def deduplicate_rows(rows):
    first_by_text = {}
    for row in rows:
        first_by_text.setdefault(row["text"], row)
    columns = ("text", "label", "source", "collected_at")
    return [{name: row[name] for name in columns} for row in first_by_text.values()]


def expected_capped_sample(rows, default_cap):
    """Return the expected capped sample for a single source, in collection order."""
    spec = rows[0]["spec"]
    cap = spec["max_rows"] if (spec["max_rows"] or 0) > 0 else default_cap
    source_type = spec["source_type"].lower()
    if not source_type.endswith("dataset"):
        return rows[:cap]
    candidates = rows[: 2 * cap if source_type == "hf_dataset" else cap]
    indices_by_label = defaultdict(list)
    for i, row in enumerate(candidates):
        indices_by_label[row["label"]].append(i)
    unlabeled = indices_by_label.pop(None, [])
    selected = [
        i
        for indices in indices_by_label.values()
        for i in indices[: cap // len(indices_by_label)]
    ]
    return [candidates[i] for i in sorted(selected + unlabeled[: cap - len(selected)])]


def test_corpus_and_report_match_reference_implementation(spark, data, tmp_path):
    source_rows = read_enabled_source_rows(data)
    corpus = collect_rows(collection.collect_corpus(spark, data, tmp_path))
    assert_same_rows(corpus, deduplicate_rows(source_rows))
    assert_same_rows(read_output_table(spark, tmp_path / "raw"), corpus)
    report = read_output_table(spark, tmp_path / "sources")
    row_counts = {
        row["source_id"]: row["n_rows"]
        for row in report
        if row["status"] == "collected"
    }
    assert row_counts == Counter(row["spec"]["source_id"] for row in source_rows)
    assert "unknown source type" in (tmp_path / "COLLECTION_REPORT.md").read_text()


def test_capped_sample_respects_settings(spark, data):
    settings = CollectionSettings.from_mapping(
        {
            "general": {"max_samples_per_source": 31},
            "sources": {"scraping": False, "rss": True},
        }
    )
    rows = [
        row
        for row in read_enabled_source_rows(data)
        if not row["source"].startswith("scrape:")
    ]
    by_source = groupby(rows, lambda row: row["spec"]["source_id"])
    expected = deduplicate_rows(
        row for _, group in by_source for row in expected_capped_sample(list(group), 31)
    )
    sample_df = collection.collect_capped_sample(spark, data, settings=settings)
    assert_same_rows(collect_rows(sample_df), expected)


def test_report_includes_failure_reason_per_source(spark, tmp_path):
    extra_specs = [
        make_source_spec(11, "rss"),
        make_source_spec(12, "rss", enabled=False),
    ]
    responses = [
        (1, 11, 200, "<cut", FETCHED_AT),
        (2, 11, 503, "", FETCHED_AT),
        (3, 11, 503, "", FETCHED_AT),
    ]
    tables = TABLES | {
        "source_specs": TABLES["source_specs"] + extra_specs,
        "http_responses": responses,
    }
    report = collection.collection_report(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert {row.source_id: row.reason or row.status for row in report} == {
        **dict.fromkeys([1, 2, 3, 4], "collected"),
        5: "text or label column not found",
        6: "dataset not found",
        7: "no text",
        8: "no text",
        9: "unknown source type",
        10: "unknown source type",
        11: "HTTP status 503",
        12: "disabled",
    }


def test_collection_fails_only_when_empty_and_preserves_previous_corpus(
    spark, tmp_path
):
    def run_collection(run_name, *texts):
        responses = [
            (i, 1, 200, f"<p>{text}</p>", FETCHED_AT) for i, text in enumerate(texts)
        ]
        tables = {
            "source_specs": [make_source_spec(1, "scrape"), make_source_spec(2, "ftp")],
            "http_responses": responses,
        }
        collection.collect_corpus(
            spark, write_tables(tmp_path / run_name, **tables), tmp_path / "out"
        )

    run_collection("first", "old")
    run_collection("second", "new", "new")
    with pytest.raises(RuntimeError, match="No source"):
        run_collection("third", " ")
    [row] = read_output_table(spark, tmp_path / "out" / "raw")
    assert (row["text"], row["collected_at"]) == (
        "new",
        "2026-11-01T09:30:00.000250+00:00",
    )


def test_sources_are_validated_by_metadata_or_latest_response(spark, tmp_path):
    next_day = FETCHED_AT + timedelta(days=1)
    text_in_tenth, text_in_eleventh = (
        "[" + "{}, " * n + '{"text": "x"}]' for n in (9, 10)
    )
    data_dir = write_tables(
        tmp_path,
        source_specs=[
            make_source_spec(
                1, "HF_DATASET", features=[make_feature("id", "int64")], enabled=False
            ),
            make_source_spec(2, "hf_dataset"),
            make_source_spec(3, "kaggle_dataset"),
            make_source_spec(4, "kaggle_dataset", locator="no-owner"),
            make_source_spec(5, "kaggle_dataset"),
            *(make_source_spec(i, "api") for i in range(6, 11)),
            make_source_spec(11, "scrape"),
            make_source_spec(12, "rss"),
            make_source_spec(13, "api "),
            make_source_spec(14, None),
        ],
        archive_files=[(i, 1, i, "cover.png", None, FETCHED_AT) for i in (3, 4)],
        http_responses=[
            *[
                (2, 6, 500, text_in_tenth, FETCHED_AT),
                (1, 6, 200, text_in_tenth, next_day),
            ]
            * 2,
            (3, 7, 200, text_in_tenth, FETCHED_AT),
            (4, 7, 500, text_in_tenth, FETCHED_AT),
            (5, 8, 200, text_in_eleventh, FETCHED_AT),
            (6, 9, None, None, FETCHED_AT),
            (7, 11, 200, "<p>x</p>", FETCHED_AT),
            (8, 12, 200, "<rss><item><title>x</title></item></rss>", FETCHED_AT),
            (9, 13, 200, text_in_tenth, FETCHED_AT),
        ],
    )
    rows = collection.validate_sources(spark, data_dir).collect()
    assert {row.source_id: row.usable for row in rows} == {
        i: i in (1, 3, 6, 11, 12) for i in range(1, 15)
    }
    assert {row.source_type for row in rows} >= {"hf_dataset", "api ", None}


def test_shuffled_sample_selects_up_to_twice_the_cap(spark, data):
    source_by_row_id = {
        row["hub_row_id"]: row["source_id"] for row in read_table_rows(data, "hub_rows")
    }
    candidates = defaultdict(set)
    for row in run_duckdb_query(data, render_sql("load_hub_datasets")):
        candidates[source_by_row_id[row["hub_row_id"]]].add(row["hub_row_id"])
    caps = {
        row["source_id"]: row["max_rows"]
        for row in read_table_rows(data, "source_specs")
    }
    sample = sorted(collection.shuffled_source_sample(spark, data).collect())
    for source_id, row_ids in candidates.items():
        source_rows = [row for row in sample if row.source_id == source_id]
        expected_size = min(
            len(row_ids), 2 * (caps[source_id] if (caps[source_id] or 0) > 0 else 5000)
        )
        assert [row.draw for row in source_rows] == list(range(1, expected_size + 1))
        assert len(row_ids & {row.hub_row_id for row in source_rows}) == expected_size
        assert {row.n_candidates for row in source_rows} == {len(row_ids)}
    assert sample != sorted(
        collection.shuffled_source_sample(spark, data, seed=1).collect()
    )


def test_tables_merge_in_source_order(spark, tmp_path):
    # The conversation turns are synthetic test data.
    turns = [
        (1, None, "a", "x"),
        (1, 2, "b", "x"),
        (2, 0, None, "y"),
        (2, 0, "z", "y "),
    ] * 2
    data_dir = write_tables(
        tmp_path / "in",
        documents=[(9, " shared\u3000"), (8, "rated"), (7, None), (6, "\xa0")],
        labels=[(8, 1), (5, 0)],
        conversations=[*turns, (0, 0, "user", "shared")],
        benchmark=[(0, "x"), (1, "own")],
    )
    rows = collection.unify_and_merge_tables(
        spark, data_dir, tmp_path / "out"
    ).collect()
    assert sorted(row[:4] for row in rows) == [
        ("own", None, "benchmark", 1),
        ("rated", "1", "documents", 8),
        ("shared", None, "documents", 9),
        ("x", "b", "conversations", 1),
        ("y", "z", "conversations", 2),
    ]
    assert len({(row.source, row.collected_at) for row in rows}) == 3
    assert all(
        datetime.fromisoformat(row.collected_at).utcoffset() == timedelta()
        for row in rows
    )
    assert len(read_output_table(spark, tmp_path / "out" / "merged")) == 5


def test_incremental_merge_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    def merge_batch(batch_id, *rows):
        corpus = IncrementalCorpus(Location(spark, str(tmp_path)))
        corpus.merge(batch_id, make_df(spark, "raw_texts", rows))
        return sorted(
            corpus.read().select("text", "row_id", "delivery", "times_seen").collect()
        )

    merge_batch("march", (5, "a"), (6, "a "))
    merged_rows = merge_batch("january", (1, " a", "pos"), (2, "b"), (3, " "))
    assert merged_rows == [("a", 5, "march", 3), ("b", 2, "january", 1)]
    assert merge_batch("march", (5, "a"), (6, "a ")) == merged_rows


def test_monthly_merge_handles_malformed_and_duplicate_rows(spark, tmp_path):
    # Synthetic rows with null and duplicate IDs, null and blank texts, and invalid timestamps.
    raw_texts = [
        (9, "a", None, "web", "2026-01-31"),
        (9, "a", None, "web", "2026-01-31"),
        (1, "\u00a0a", "pos", "feed", "2026-02-01"),
        (9, "b", "neg", None, "2026-01-31T23:30-01:00"),
        (2, None, "pos", "web", "2026-03-01"),
        (3, " ", "pos", "web", "2026-03-01"),
        (4, "c", "pos", "web", "2026-04-01"),
        (None, "c", "neg", "web", "2026-04-01"),
        (5, "b ", "pos", "web", None),
        (6, "d", "pos", "web", "yesterday"),
    ]
    data_dir = write_tables(tmp_path, raw_texts=raw_texts)
    output_dir = tmp_path / "out"
    merged_df = collection.merge_monthly_collections(spark, data_dir, str(output_dir))
    assert merged_df.orderBy("text").collect() == [
        (9, "a", None, "web", "2026-01", 3),
        (9, "b", "neg", None, "2026-02", 2),
        (None, "c", "neg", "web", "2026-04", 2),
        (6, "d", "pos", "web", "unknown", 1),
    ]
    assert len(read_output_table(spark, output_dir / "corpus")) == 4


@pytest.mark.parametrize(
    "raw_texts", [[], [(1, None), (2, " ", None, None, "2026-01-01")]]
)
def test_monthly_merge_is_empty_without_valid_texts(spark, tmp_path, raw_texts):
    data_dir = write_tables(tmp_path, raw_texts=raw_texts)
    assert collection.merge_monthly_collections(spark, data_dir).collect() == []


def test_interrupted_monthly_merge_is_readable_and_resumes(
    spark, tmp_path, monkeypatch
):
    raw_texts = [
        (month, "a", None, None, f"2026-{month:02d}-01") for month in (1, 2, 3, 4)
    ]
    data_dir = write_tables(tmp_path, raw_texts=raw_texts)
    output_dir = str(tmp_path / "out")
    original_write_json = Location.write_json

    def fail_before_april_commit(location, marker):
        if marker["note"].get("batch") == "2026-04":
            raise InterruptedError
        original_write_json(location, marker)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_json", fail_before_april_commit)
        collection.merge_monthly_collections(spark, data_dir, output_dir)
    committed_df = IncrementalCorpus(Location(spark, output_dir) / "corpus").read()
    assert committed_df.select("row_id", "times_seen").collect() == [(1, 3)]
    for _ in range(2):
        merged_df = collection.merge_monthly_collections(spark, data_dir, output_dir)
        assert merged_df.select("row_id", "times_seen").collect() == [(1, 4)]
