"""Tests that JSON parsing is independent of session config. Some inputs are intentionally malformed."""

import json

from pyspark.sql.functions import col, length

from corpusmill.functions.json_values import as_text, at, with_json
from corpusmill.jobs import JOBS
from corpusmill.operators.joins import create_local_dataframe
from tests.support import write_tables


def test_json_values_convert_to_text_with_default_session_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    text_by_value = {
        "1.50": "1.5",
        "1.0": "1.0",
        "1": "1",
        '{"b": 1, "a": [ true ]}': '{"a":[true],"b":1}',
    }
    text_by_value |= {
        '"é\\n"': "é\n",
        "null": None,
        "NaN": None,
        "1} x {": None,
        "'a'": None,
    }
    expected = {
        f'{{{prefix}"v": {value}}}': text
        for value, text in text_by_value.items()
        for prefix in ("", '"v": 0, ')
    }
    df = create_local_dataframe(
        spark, [(document,) for document in expected], "document string"
    )
    parsed_df = with_json(df, "value", col("document"))
    assert (
        dict(parsed_df.select("document", as_text(at(col("value"), "$.v"))).collect())
        == expected
    )


def test_duplicate_keys_and_large_strings_do_not_drop_records(spark, tmp_path):
    bodies = [
        '[{"text":"a"},{"text":"bc","id":1,"id":2}]',
        json.dumps([{"text": "x" * 21_000_000}, {"text": "abc"}]),
    ]
    annotations_json = '"annotations": [{"result": [{"type": "choices", "value": {"choices": ["neg"]}}]}]'
    hub_spec = {"source_id": 2, "source_type": "hf_dataset", "locator": "h"}
    data_dir = write_tables(
        tmp_path,
        source_specs=[
            (1, "api", "a"),
            hub_spec | {"features": [{"name": "text", "dtype": "string"}]},
        ],
        http_responses=[(n, 1, 200, body) for n, body in enumerate(bodies)],
        hub_rows=[(1, 2, "train", '{"text": "first", "text": "last"}')],
        review_exports=[(1, 1, f'{{"id": 1, "id": 2, {annotations_json}}}')],
    )
    lengths = (
        JOBS["unwrap_api_responses"](spark, data_dir).select(length("text")).collect()
    )
    assert sorted(row[0] for row in lengths) == [1, 2, 3, 21_000_000]
    assert JOBS["load_hub_datasets"](spark, data_dir).first().text == "last"
    assert (
        JOBS["parse_review_exports"](spark, data_dir).filter("readable").first().choice
        == "neg"
    )
