"""Helpers to build input tables and compare results against DuckDB or plain Python."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from corpusmill.storage.folders import Location
from corpusmill.storage.tables import VersionedTable

# Input table schemas in DuckDB DDL syntax.
TABLE_SCHEMAS = {
    "source_specs": (
        "source_id bigint, source_type text, locator text, enabled boolean, max_rows int, "
        "split_name text, text_field text, label_field text, selector text, fixed_label text, "
        "label_map struct(term text, label text)[], "
        "features struct(name text, dtype text, class_names text[])[]"
    ),
    "hub_rows": (
        "hub_row_id bigint, source_id bigint, split_name text, record_json text, "
        "fetched_at timestamptz"
    ),
    "archive_files": (
        "file_id bigint, download_id bigint, source_id bigint, file_path text, content text, "
        "fetched_at timestamptz"
    ),
    "http_responses": (
        "response_id bigint, source_id bigint, status_code int, body text, fetched_at timestamptz"
    ),
    "raw_texts": "row_id bigint, text text, label text, source text, collected_at text",
    "annotator_replies": (
        "reply_id bigint, first_row_id bigint, n_texts int, attempt int, reply text, "
        "replied_at timestamptz"
    ),
    "labeled_texts": (
        "text_id bigint, text text, label text, source text, collected_at text, auto_label text, "
        "confidence double"
    ),
    "review_exports": "review_id bigint, task_id bigint, task_json text, exported_at timestamptz",
    "model_scores": (
        "example_id bigint, model_name text, true_label text, probs struct(label text, p double)[]"
    ),
    "learning_histories": (
        "experiment_id bigint, strategy text, iteration int, n_labeled bigint, accuracy double, "
        "f1 double"
    ),
    "advisor_replies": (
        "advice_id bigint, experiment_id bigint, stage text, n_classes int, min_class_size bigint, "
        "max_class_size bigint, reply text"
    ),
    "documents": "doc_id bigint, text text, lang text, source text, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role text, text text",
    "benchmark": "item_id bigint, text text",
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples of leading columns; missing columns are null."""
    with duckdb.connect() as conn:
        conn.sql(f"CREATE TABLE blank ({TABLE_SCHEMAS[table_name]})")
        schema = conn.table("blank").to_arrow_table().schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet; unspecified tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(query).to_arrow_table().to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_output_table(spark, table_dir):
    """Return the rows in the current version of an output table."""
    return collect_rows(VersionedTable(Location(spark, str(table_dir))).read())


def _is_fractional(value):
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_is_fractional, value))
    )


def _values_match(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    sort_columns = [
        name
        for name in actual[0]
        if not any(_is_fractional(row[name]) for row in actual)
    ]

    def sort_rows(rows):
        return sorted(rows, key=lambda row: [repr(row[name]) for name in sort_columns])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)
