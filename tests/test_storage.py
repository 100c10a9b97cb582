"""Tests for versioned tables, scratch space and reports."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, raise_error

from corpusmill.storage import reports
from corpusmill.storage.folders import Location
from corpusmill.storage.tables import UpsertTable, VersionedTable
from corpusmill.storage.workspace import scratch_space, shared_folder, stage


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


def test_failed_write_leaves_last_committed_version_readable(spark, folder):
    table = VersionedTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(1).select(raise_error(lit("stop")).cast("long").alias("id"))
        )
    (folder / "v000007" / "_version.json").write_text('{"format": "parq')
    assert table.read().count() == 3
    table.write(table.read().filter("id > 0"))
    assert table.read().count() == 2


def test_upsert_applies_each_batch_exactly_once_across_restarts(spark, folder):
    def open_table():
        return UpsertTable(
            folder, ["key"], lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
        )

    def make_batch(size):
        return spark.range(size).select(
            nullif("id", lit(0)).alias("key"), lit(1).alias("n")
        )

    for batch_id, size in [("a", 5000), ("b", 2), ("a", 5000), ("c", 1), ("b", 2)]:
        open_table().upsert(make_batch(size), batch_id)
    expected = {None: 3, 1: 2, **dict.fromkeys(range(2, 5000), 1)}
    assert (
        len(VersionedTable(folder).versions()) == 1
    ), "small batches must not rewrite the table"
    assert open_table().read().count() == 5000
    assert dict(open_table().read().collect()) == expected

    open_table().compact()
    open_table().upsert(make_batch(1), "c")
    assert dict(VersionedTable(folder).read().collect()) == expected

    superseded_paths = open_table().superseded()
    assert len(superseded_paths) == len(["the first whole version", "the first change"])
    for path in superseded_paths:
        shutil.rmtree(path)
    for batch_id in ("a", "b", "d"):
        open_table().upsert(make_batch(1), batch_id)
    assert dict(open_table().read().collect()) == expected | {None: 4}


def test_scratch_space_deletes_staged_tables_but_retains_results(spark):
    with scratch_space(spark) as scratch:
        staged_df = scratch.stage(spark.range(5))
        result_df = scratch.keep(staged_df)
        files = staged_df.inputFiles()
    assert result_df.count() == 5 and not any(
        Path(urlparse(file).path).exists() for file in files
    )


def test_stage_writes_to_shared_folder(spark):
    staged_df = stage(spark.range(10))
    root = shared_folder(spark).path.removeprefix("file:")
    assert staged_df.count() == 10
    assert all(root in file for file in staged_df.inputFiles())


def test_make_temporary_rejects_existing_folder(folder):
    with pytest.raises(FileExistsError):
        folder.make_temporary()


@pytest.mark.parametrize(
    ("before", "after", "shown"),
    [
        (5017, 4654, "-363 (-7.2%)"),
        (356, 183, "-173 (-48.6%)"),
        (100, 200, "+100 (+100.0%)"),
        (1.0016, 1.0165, "+0.0149 (+1.5%)"),
        (7, 7, "0 (0.0%)"),
    ],
)
def test_format_signed_change(before, after, shown):
    assert (
        reports.format_signed_change(after - before, 100 * (after - before) / before)
        == shown
    )


def test_markdown_table_escapes_cell_values(spark, folder):
    rows = [("x|y\nz", 0.5, None)]
    table = reports.markdown_table(["a", "b", "c"], rows)
    assert table.splitlines()[-1] == r"| x\|y z | 0.5000 | n/a |"
    df = spark.createDataFrame(rows, "a string, b double, c double")
    reports.write_document(
        folder / "table.md", reports.dataframe_to_markdown(df.columns, df)
    )
    assert (folder / "table.md").read_text() == table + "\n"


def test_dataframe_to_markdown_includes_all_rows_in_order(spark, folder):
    reports.write_document(
        folder / "ids.md",
        reports.dataframe_to_markdown(["id"], spark.range(0, 5000, 1, 12)),
    )
    assert (folder / "ids.md").read_text().splitlines()[2:] == [
        f"| {n} |" for n in range(5000)
    ]
