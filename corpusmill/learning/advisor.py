"""LLM-based classifier recommendations, before and after active learning."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    bround,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    zip_with,
)

from corpusmill.annotation.chat import LanguageModel, call_with_retries
from corpusmill.learning.classifier import MODEL_NAMES
from corpusmill.learning.model_choice import (
    ACTIVE_LEARNING,
    TRAINING,
    parse_advice,
    profile_training_data,
)
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.ranking import top_rows
from corpusmill.storage.workspace import stage

DEFAULT_TASK = "sentiment analysis"

# Prompt limits: number of sample texts, and maximum sample and report lengths in code points.
_N_SAMPLES = 5
_SAMPLE_LENGTH = 150
_REPORT_LENGTH = 1500

_MAX_ATTEMPTS = {ACTIVE_LEARNING: 4, TRAINING: 1}
_REQUESTS = {
    ACTIVE_LEARNING: (
        "Name the model to guide active learning, and how many labelled examples to start from "
        "(at least two per class). Reply with only a JSON object: "
        '{"model": "...", "seed_size": 0, "reasoning": "..."}'
    ),
    TRAINING: (
        "Name the model to train on all examples. Reply with only a JSON object: "
        '{"model": "...", "reasoning": "..."}'
    ),
}

_RESULT_TYPES = {
    "strategies": "array<string>",
    "final_sizes": "array<bigint>",
    "final_accuracies": "array<double>",
    "final_f1s": "array<double>",
}
QUESTION_COLUMNS = (
    *("stage", "experiment_id", "class_labels", "class_counts", "sample_texts"),
    *_RESULT_TYPES,
    "prompt",
)


class QuestionBuilder:
    """Builds advisor prompts for a set of examples. Empty input produces no prompts.

    Each output row has the :data:`QUESTION_COLUMNS` and the examples' profile statistics.
    """

    def __init__(self, examples: DataFrame, task: str = DEFAULT_TASK):
        self._examples, self._task = examples, task
        classes = sort_array(collect_list(struct(-col("size"), "auto_label", "size")))
        class_aggs = classes["auto_label"].alias("class_labels"), classes["size"].alias(
            "class_counts"
        )
        self._profile = stage(
            profile_training_data(examples, *class_aggs).drop("model_key", "seed_size")
        )

    def from_samples(self, stage_name: str = ACTIVE_LEARNING) -> DataFrame:
        """Build a single prompt from the first few texts, for use before any experiment has run."""
        if stage_name not in _REQUESTS:
            raise ValueError(
                f"Unknown stage {stage_name!r}; choose {ACTIVE_LEARNING} or {TRAINING}."
            )
        truncated_df = self._examples.withColumn(
            "text", substring("text", 1, _SAMPLE_LENGTH)
        )
        samples = [
            row.text
            for row in sorted(top_rows(truncated_df, ["text_id"], _N_SAMPLES).collect())
        ]
        schema = "experiment_id bigint, sample_texts array<string>"
        samples_df = create_local_dataframe(
            truncated_df.sparkSession, [(None, samples)], schema
        )
        samples_df = samples_df.withColumns(
            {name: array().cast(dtype) for name, dtype in _RESULT_TYPES.items()}
        )
        context = concat_ws("\n- ", lit("Sample texts:"), "sample_texts")
        return self._worded(samples_df, stage_name, context)

    def from_results(
        self, histories: DataFrame, reports: DataFrame | None = None
    ) -> DataFrame:
        """Build one prompt per ``experiment_id``, with its ``report`` if ``reports`` has one."""
        last_iteration = F.max(
            struct("iteration", "n_labeled", "accuracy", "f1")
        ).alias("last")
        final_metrics = sort_array(collect_list(struct("strategy", "last.*")))
        field_aliases = zip(
            ("strategy", "n_labeled", "accuracy", "f1"), _RESULT_TYPES, strict=True
        )
        results_df = (
            histories.groupBy("experiment_id", "strategy")
            .agg(last_iteration)
            .groupBy("experiment_id")
            .agg(*(final_metrics[field].alias(name) for field, name in field_aliases))
            .withColumn("sample_texts", array().cast("array<string>"))
        )
        line_template = "- %s with %s labels: accuracy %s, macro F1 %s"
        lines = transform(
            arrays_zip(*_RESULT_TYPES),
            lambda metrics: format_string(
                line_template, *(metrics[name] for name in _RESULT_TYPES)
            ),
        )
        context = [lit("Results of active learning:"), lines]
        if reports is not None:
            results_df = results_df.join(reports, "experiment_id", "left")
            report_excerpt = substring("report", 1, _REPORT_LENGTH)
            context.append(concat(lit("Its report:\n"), report_excerpt))
        return self._worded(results_df, TRAINING, concat_ws("\n", *context)).drop(
            "report"
        )

    def _worded(self, df: DataFrame, stage_name: str, context: Column) -> DataFrame:
        profile = self._profile.select(struct("*")).scalar()
        profiled_df = df.withColumn("profile", profile).filter(isnotnull("profile"))
        imbalance = bround("imbalance", 1).alias("imbalance")
        stats_json = to_json(struct("total", "n_classes", "avg_text_len", imbalance))
        class_sizes = zip_with(
            "class_labels", "class_counts", lambda a, b: concat_ws(": ", a, b)
        )
        prompt = concat_ws(
            "\n",
            concat(
                lit(f"These figures describe the examples for {self._task}: "),
                stats_json,
            ),
            concat(lit("Examples per class: "), array_join(class_sizes, ", ")),
            context,
            lit(
                f"These models on TF-IDF features are available: {json.dumps(MODEL_NAMES)}"
            ),
            lit(_REQUESTS[stage_name]),
        )
        flattened_df = profiled_df.select(*df.columns, "profile.*")
        return flattened_df.withColumns({"stage": lit(stage_name), "prompt": prompt})


def query_advisor(
    questions: DataFrame, advisor: LanguageModel, retry_seconds: float = 1.0
) -> DataFrame:
    """Return each prompt's statistics and parsed advice, using heuristics if there is no reply.

    Prompts sent before active learning get four attempts at a non-blank reply; others get one.
    """

    @arrow_udf("string")
    def fetch_replies(prompts: pa.Array, stages: pa.Array) -> pa.Array:
        calls = zip(
            prompts.to_pylist(), map(_MAX_ATTEMPTS.get, stages.to_pylist()), strict=True
        )
        return pa.array(
            [call_with_retries(advisor, *call, retry_seconds) for call in calls],
            pa.string(),
        )

    replies_df = questions.withColumn(
        "reply", fetch_replies.asNondeterministic()("prompt", "stage")
    )
    return parse_advice(stage(replies_df.drop(*QUESTION_COLUMNS[2:]))).drop("reply")
