"""Tests for the command-line interface."""

import json

import pytest

from corpusmill.cli import main
from tests.support import read_output_table


def test_options_and_settings_are_passed_to_job(spark, small_data, tmp_path):
    main(["top_words", small_data, "--out", str(tmp_path), "--set", "k=3"])
    assert len(read_output_table(spark, tmp_path / "result")) == 3

    settings_path = tmp_path / "settings.json"
    annotation = {"labels": ["ham", "spam"], "batch_size": 1000}
    settings_path.write_text(
        json.dumps({"task": {"type": "spam filtering"}, "annotation": annotation})
    )
    main(
        [
            "build_batch_prompts",
            small_data,
            "--out",
            str(tmp_path),
            "--settings",
            str(settings_path),
        ]
    )
    [batch] = read_output_table(spark, tmp_path / "result")
    assert "spam filtering" in batch["prompt"] and "ham, spam" in batch["prompt"]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["top_words", "in", "--set", "colour=red"], "colour"),
        (["propose_taxonomy", "in"], "model"),
    ],
)
def test_invalid_arguments_fail_fast_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
