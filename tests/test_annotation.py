"""Tests for prompts, custom classifiers and LLM annotation. All responses and keys are synthetic."""

import io
import json
import re
import urllib.request
import uuid
from dataclasses import replace

import pytest

from corpusmill.annotation.chat import ChatEndpoint, try_call_model
from corpusmill.annotation.classifiers import annotate
from corpusmill.annotation.live import LiveAnnotator
from corpusmill.annotation.task import SENTIMENT, AnnotationTask
from corpusmill.learning.advisor import QuestionBuilder, query_advisor
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.plans import labeling, training
from corpusmill.storage.folders import Location
from tests.awkward import TABLES
from tests.support import make_df, read_output_table, read_table_rows, write_tables


def test_batch_prompts_group_consecutive_rows_by_ten(spark, data):
    rows = read_table_rows(data, "raw_texts")
    texts = sorted(
        (row["row_id"], row["text"]) for row in rows if row["text"] is not None
    )
    batches = sorted(labeling.build_batch_prompts(spark, data).collect())
    assert [batch.batch_no for batch in batches] == list(
        range(1, -(-len(texts) // 10) + 1)
    )
    for batch in batches:
        batch_texts = texts[10 * batch.batch_no - 10 : 10 * batch.batch_no]
        assert batch.row_ids == [row_id for row_id, _ in batch_texts]
        lines = [
            f"{i}. {text[:500]}" for i, (_, text) in enumerate(batch_texts, start=1)
        ]
        assert batch.numbered_texts == "\n".join(lines)
        assert (
            batch.numbered_texts in batch.prompt
            and "pos, neg, neutral, mixed" in batch.prompt
        )


def test_annotate_retries_classifier_and_pads_and_validates_results(spark):
    attempts = {}

    def classifier(texts):
        scenario = texts[0]
        attempts[scenario] = attempts.get(scenario, 0) + 1
        if texts != [scenario] * 2 or attempts[scenario] <= {"flaky": 2, "dead": 3}.get(
            scenario, 0
        ):
            raise ConnectionError("no answer")
        return {
            "short": [{"label": "NEG"}],
            "long": [
                {"label": "neg", "confidence": 7},
                {"label": "odd", "confidence": -1},
                None,
            ],
            "nonsense": [{"label": "neg", "confidence": "high"}] * 2,
        }.get(scenario, [{"label": "mixed", "confidence": 0.7}] * 2)

    scenarios = ["flaky", "dead", "short", "long", "nonsense"]
    df = make_df(
        spark,
        "raw_texts",
        [*enumerate(sorted(scenarios * 2, key=scenarios.index)), (99, None)],
    )
    result_df = annotate(
        df.coalesce(1), classifier, replace(SENTIMENT, batch_size=2), 0
    )
    assert [row[-3:] for row in sorted(result_df.collect())] == [
        *[("mixed", 0.7, False)] * 2,
        *[("pos", 0.0, True)] * 2,
        *[("neg", 0.5, True), ("pos", 0.0, True)],
        *[("neg", 1.0, False), ("pos", 0.0, True)],
        *[("pos", 0.0, True)] * 2,
    ]


def test_auto_label_writes_labels_and_failed_batches(spark, tmp_path):
    labeled_df = labeling.auto_label_texts(
        spark, write_tables(tmp_path / "in", **TABLES), tmp_path
    )
    assert (
        len(read_output_table(spark, tmp_path / "labeled"))
        == labeled_df.count()
        == len(TABLES["raw_texts"])
    )
    assert read_output_table(spark, tmp_path / "failed_batches")


def test_live_annotation_retries_only_failed_batches(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def model(prompt):
        text = re.search(r"(?m)^1\. (\w+)", prompt)[1]
        (calls_dir / f"{text}-{uuid.uuid4().hex}").touch()
        if text == "dead":
            raise TimeoutError
        if text == "flaky" and len(list(calls_dir.glob("flaky-*"))) < 3:
            return "Let me think."
        return json.dumps([{"label": text.upper(), "confidence": 0.9}])

    def run_annotation():
        task = AnnotationTask(("no", "fine"), allow_new_labels=True, batch_size=1)
        options = {
            "model": model,
            "task": task,
            "only_unlabeled": True,
            "retry_seconds": 0,
        }
        labeled_df = labeling.annotate_with_live_model(
            spark, data_dir, tmp_path / "out", **options
        )
        requested_texts = sorted(
            call.name.split("-")[0] for call in calls_dir.iterdir()
        )
        return (
            sorted(labeled_df.select("row_id", "auto_label", "confidence").collect()),
            requested_texts,
        )

    texts = [(1, "fine"), (5, "flaky"), (6, "dead"), (7, None), (8, "known", "TRUE")]
    data_dir = write_tables(tmp_path / "in", raw_texts=texts)
    expected_labels = [
        (1, "fine", 0.9),
        (5, "FLAKY", 0.9),
        (6, "no", 0.0),
        (8, "pos", 1.0),
    ]
    assert run_annotation() == (
        expected_labels,
        ["dead"] * 3 + ["fine"] + ["flaky"] * 3,
    )
    assert run_annotation() == (
        expected_labels,
        ["dead"] * 6 + ["fine"] + ["flaky"] * 3,
    )


def test_unavailable_model_raises_and_reports_failed_batches(spark, tmp_path):
    annotator = LiveAnnotator(lambda prompt: 1 / 0, batches_per_wave=2, retry_seconds=0)
    df = make_df(spark, "raw_texts", enumerate(["text"] * 45))
    with pytest.raises(RuntimeError, match="answered no batch"):
        annotator.annotate(df, Location(spark, str(tmp_path)))
    failed_batches = read_output_table(spark, tmp_path / "failed_batches")
    assert sorted(
        row_id for batch in failed_batches for row_id in batch["row_ids"]
    ) == list(range(45))
    assert len(list(tmp_path.glob("wave-*"))) == 1


def test_interrupted_live_annotation_resumes_from_checkpoint(
    spark, tmp_path, monkeypatch
):
    def annotate_with_label(label):
        response = json.dumps([{"label": label}] * 10)
        annotator = LiveAnnotator(lambda prompt: response, batches_per_wave=2)
        labeled_df = annotator.annotate(df, Location(spark, str(tmp_path)))
        return [row.auto_label for row in sorted(labeled_df.collect())]

    def fail_after_first_wave(annotator, requests, log):
        if not log.folder.path.endswith("1"):
            raise ConnectionError("stopped")
        return original_finish_wave(annotator, requests, log)

    df = make_df(spark, "raw_texts", enumerate(["text"] * 45))
    original_finish_wave = LiveAnnotator._finish_wave
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LiveAnnotator, "_finish_wave", fail_after_first_wave)
        annotate_with_label("neg")
    assert annotate_with_label("mixed") == ["neg"] * 20 + ["mixed"] * 25


def test_taxonomy_is_proposed_from_a_sample(spark, small_data):
    prompts = []

    def model(prompt):
        prompts.append(prompt)
        classes = [{"label": "pos", "description": "Praise."}, {"label": "irony"}]
        proposal = json.dumps({"assessment": "Too coarse.", "classes": classes})
        return f"```json\n{proposal}\n```" if len(prompts) > 1 else "{cut"

    options = {"model": model, "sample_size": 60, "named_labels": 2}
    rows = labeling.propose_taxonomy(spark, small_data, **options).collect()
    counts = [int(count) for count in re.findall(r'"n_existing": (\d+)', prompts[0])]
    n_texts = sum(
        bool((row["text"] or "").strip())
        for row in read_table_rows(small_data, "raw_texts")
    )
    assert (len(counts), sum(counts)) == (2 + 1, n_texts)
    assert {(row.label, row.is_new, row.n_existing > 0) for row in rows} == {
        ("pos", False, True),
        ("irony", True, False),
    }
    assert len(prompts) == 2 and prompts[0].count('"text": ') == 60


def test_annotation_guide_uses_high_confidence_examples(spark, small_data, tmp_path):
    examples = labeling.examples_per_label(spark, small_data).collect()

    def model(prompt):
        assert all(
            json.dumps(row.text, ensure_ascii=False) in prompt for row in examples
        )
        return "Intro\n## pos\nPraise.\n### Examples\n- x\n## Edge cases\nIrony."

    sections = labeling.write_annotation_guide(
        spark, small_data, tmp_path, model=model
    ).collect()
    assert [row.heading for row in sections] == ["", "pos", "Edge cases"]
    assert (tmp_path / "ANNOTATION_GUIDE.md").read_text().endswith("Irony.\n")
    with pytest.raises(RuntimeError, match="no annotation guide"):
        labeling.write_annotation_guide(
            spark, small_data, tmp_path, model=lambda prompt: " "
        )


def test_model_selection_uses_advisor_with_rule_based_fallback(spark, small_data):
    def advisor(prompt):
        assert '"n_classes":4' in prompt and "seed_size" in prompt
        return '{"model": "svm", "seed_size": 24, "reasoning": "Sparse features."}'

    choose_model = training.choose_model_by_advisor
    advice = choose_model(
        spark, small_data, model=advisor, purpose="active_learning"
    ).first()
    assert (advice.parsed, advice.model_key, advice.seed_size) == (True, "svm", 24)
    fallback = choose_model(spark, small_data, model=lambda prompt: 1 / 0).first()
    assert not fallback.parsed
    rule_based_choice = training.choose_model_by_profile(spark, small_data).first()
    assert fallback.model_key == rule_based_choice.model_key


def test_advisor_prompts_include_counts_samples_results_and_reports(spark, tmp_path):
    rows = [
        {"text_id": -n, "text": f"{n}" * 200, "auto_label": label}
        for n, label in enumerate("bacbac b")
    ]
    learning_curves = [
        (7, "random", 0, 50, 0.9, 0.9),
        *[(7, "random", 1, 70, 0.5, 0.25)] * 2,
        (7, "margin", 0, 50, 1, 0),
    ]
    data_dir = write_tables(
        tmp_path, labeled_texts=rows, learning_histories=learning_curves
    )
    reports_df = create_local_dataframe(
        spark, [(7, "r" * 2000)], "experiment_id long, report string"
    )
    active_learning_row, training_row = sorted(
        training.build_advisor_questions(
            spark, data_dir, experiment_reports=reports_df
        ).collect()
    )
    classes = (["b", "a", "c", " "], [3, 2, 2, 1])
    samples = [digit * 150 for digit in "76543"]
    assert active_learning_row[:-1] == (
        "active_learning",
        None,
        *classes,
        samples,
        [],
        [],
        [],
        [],
    )
    assert training_row[:-1] == (
        "training",
        7,
        *classes,
        [],
        ["margin", "random"],
        [50, 70],
        [1, 0.5],
        [0, 0.25],
    )
    assert all(
        part in active_learning_row.prompt
        for part in (*samples, "b: 3", '"imbalance":3.0', "seed_size")
    )
    assert (
        "r" * 1500 in training_row.prompt
        and "r" * 1501 not in training_row.prompt
        and "0.25" in training_row.prompt
    )
    no_examples_dir = write_tables(
        tmp_path / "none", learning_histories=learning_curves
    )
    assert training.build_advisor_questions(spark, no_examples_dir).count() == 0


@pytest.mark.parametrize(
    ("purpose", "answered"), [("active_learning", True), ("training", False)]
)
def test_advisor_allows_four_attempts_only_for_active_learning(
    spark, purpose, answered
):
    responses = ['{"model": "nb"}', "", " ", None]
    builder = QuestionBuilder(
        make_df(
            spark, "labeled_texts", [{"text_id": 1, "text": "a", "auto_label": "b"}]
        )
    )
    advice_df = query_advisor(
        builder.from_samples(purpose), lambda prompt: responses.pop(), retry_seconds=0
    )
    assert advice_df.first().parsed == answered


def test_chat_endpoint_sends_request_and_parses_response(monkeypatch):
    responses = [
        {"choices": [{"message": {"content": "hello"}}]},
        {"error": "over quota"},
    ]

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up-key"
        assert json.loads(request.data)["messages"] == [
            {"role": "user", "content": "привет"}
        ]
        return io.BytesIO(json.dumps(responses.pop(0)).encode())

    monkeypatch.setenv("CORPUSMILL_API_KEY", "made-up-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = ChatEndpoint("https://model.example/chat/completions", "any")
    assert endpoint("привет") == "hello"
    assert try_call_model(endpoint, "привет") is None
