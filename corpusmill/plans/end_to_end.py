"""Resumable end-to-end pipeline, from source specs to a saved model."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from corpusmill.annotation.chat import LanguageModel
from corpusmill.annotation.live import LiveAnnotator
from corpusmill.annotation.task import SENTIMENT, AnnotationTask
from corpusmill.learning import advisor
from corpusmill.learning.experiment import Experiment
from corpusmill.operators.cleaning import CleaningPreset, resolve_preset
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.splits import ExampleColumns, select_examples
from corpusmill.plans.active_learning import (
    ALL_STRATEGIES_EXPERIMENT,
    REPORT_NAME,
    run_and_report,
)
from corpusmill.plans.collection import collect_texts
from corpusmill.plans.exploration import write_corpus_report
from corpusmill.plans.quality import clean_and_compare
from corpusmill.plans.review import report_annotation_quality
from corpusmill.plans.training import train_and_report
from corpusmill.sources.collector import (
    Collector,
    deduplicate_collected_texts,
    with_row_ids,
)
from corpusmill.sources.specs import DEFAULT_SETTINGS, CollectionSettings
from corpusmill.storage.folders import Location
from corpusmill.storage.reports import markdown_table, write_report
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder

__all__ = ["end_to_end_run"]

# Stages in execution order. Each name is both a Run method and an output directory.
STAGES = ("collect", "clean", "annotate", "active_learning", "train")


class StageResult(NamedTuple):
    rows_in: int
    rows_out: int
    macro_f1: float | None = None


@dataclass(frozen=True)
class Run:
    """A pipeline run. Each stage reads only the persisted outputs of upstream stages."""

    out: Location
    collector: Collector
    preset: CleaningPreset | str
    task: AnnotationTask
    experiment: Experiment
    model: LanguageModel | None

    def _table(self, stage: str, name: str) -> VersionedTable:
        return VersionedTable(self.out / stage / name)

    def _examples(self) -> DataFrame:
        """Return the labeled examples, excluding fallback labels with zero confidence."""
        labeled_df = self._table("annotate", "labeled").read()
        return select_examples(
            labeled_df.filter(col("confidence") > 0), ExampleColumns(id="row_id")
        )

    def _questions(self) -> advisor.QuestionBuilder:
        return advisor.QuestionBuilder(self._examples(), self.task.description)

    def _advice(self, question_df: DataFrame, out: Location) -> Row | None:
        if advice := advisor.query_advisor(question_df, self.model).first():
            (out / "advice.json").write_json(advice.asDict())
        return advice

    def collect(self, out: Location) -> StageResult:
        texts_df = collect_texts(self.collector, out)
        raw_df = self._table("collect", "raw").write(
            with_row_ids(deduplicate_collected_texts(texts_df))
        )
        write_corpus_report(raw_df, out)
        return StageResult(texts_df.count(), raw_df.count())

    def clean(self, out: Location) -> StageResult:
        raw_df = self._table("collect", "raw").read()
        clean_and_compare(raw_df, self.preset, out)
        return StageResult(
            raw_df.count(), self._table("clean", "cleaned").read().count()
        )

    def annotate(self, out: Location) -> StageResult:
        """Keep source labels that are in the taxonomy; label the rest with the LLM, if provided."""
        cleaned_df = self._table("clean", "cleaned").read()
        is_known_label = col("label").isin(*self.task.labels)
        prelabeled_df = cleaned_df.withColumns(
            {
                "auto_label": when(is_known_label, col("label")),
                "confidence": when(is_known_label, 1.0),
            }
        )
        annotated_df = self.task.flag_disputed(prelabeled_df)
        if self.model is not None:
            annotator = LiveAnnotator(self.model, self.task)
            llm_labeled_df = annotator.annotate(
                annotated_df.filter(isnull("auto_label")), out / "replies"
            )
            annotated_df = annotated_df.filter(is_known_label).unionByName(
                llm_labeled_df
            )
        labeled_df = self._table("annotate", "labeled").write(annotated_df)
        report_annotation_quality(labeled_df, out, self.task.threshold)
        return StageResult(labeled_df.count(), self._examples().count())

    def active_learning(self, out: Location) -> StageResult:
        examples_df = self._examples()
        experiment = self.experiment
        if self.model and (
            advice := self._advice(self._questions().from_samples(), out)
        ):
            experiment = replace(
                experiment, model_key=advice.model_key, seed_size=advice.seed_size
            )
        history_df = VersionedTable(out / "history").write(
            run_and_report(experiment, examples_df, out)
        )
        last_iteration_df = history_df.filter(col("iteration") == experiment.iterations)
        return StageResult(
            examples_df.count(),
            *last_iteration_df.agg(F.max("n_labeled"), F.max("f1")).first(),
        )

    def train(self, out: Location) -> StageResult:
        model_key = None
        if self.model:
            history_df = self._table("active_learning", "history").read()
            report_rows = [
                (1, (self.out / "active_learning" / REPORT_NAME).read_text())
            ]
            question_df = self._questions().from_results(
                history_df.withColumn("experiment_id", lit(1)),
                create_local_dataframe(
                    out.spark, report_rows, "experiment_id int, report string"
                ),
            )
            model_key = (advice := self._advice(question_df, out)) and advice.model_key
        class_metrics = train_and_report(self._examples(), out, model_key).collect()
        n_train = sum(row.n_train for row in class_metrics)
        n_test = sum(row.support for row in class_metrics)
        return StageResult(n_train + n_test, n_train, class_metrics[0].f1_macro)

    def finish(self, stage: str) -> StageResult:
        """Run a stage, or return its saved result. The completion marker is written last."""
        marker_file = self.out / stage / "_finished.json"
        if (saved_result := marker_file.read_json()) is not None:
            return StageResult(**saved_result)
        result = getattr(self, stage)(self.out / stage)
        marker_file.write_json(result._asdict())
        return result

    def claim_folder(self) -> None:
        """Save the run settings, or raise if the output directory already has different ones."""
        specs_df = self.collector.specs
        settings = {
            "source_list": specs_df.agg(
                bit_xor(xxhash64(to_json(struct("*"))))
            ).first()[0],
            "collection": asdict(self.collector.settings),
            "preset": asdict(resolve_preset(self.preset)),
            "task": asdict(self.task),
            "experiment": asdict(self.experiment),
            "uses_language_model": self.model is not None,
        }
        current_settings = json.loads(json.dumps(settings, default=sorted))
        settings_file = self.out / "settings.json"
        saved_settings = settings_file.read_json()
        if saved_settings is None:
            settings_file.write_json(current_settings)
        elif saved_settings != current_settings:
            raise ValueError(
                f"{self.out.path} holds a run with other settings; use a new folder."
            )


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: DataFrame | None = None,
    preset: CleaningPreset | str = "aggressive",
    settings: CollectionSettings = DEFAULT_SETTINGS,
    task: AnnotationTask = SENTIMENT,
    experiment: Experiment = ALL_STRATEGIES_EXPERIMENT,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Collect, clean, label, compare selection strategies and train the final model.

    ``sources`` defaults to the source specs in ``data_dir``. If given, the language ``model``
    labels the rows without a valid source label and recommends a classifier. Rerunning with the
    same ``out_dir`` resumes after the last completed stage.
    """
    out = output_folder(spark, out_dir, "run")
    collector = Collector.open(spark, data_dir, sources, settings)
    run = Run(out, collector, preset, task, experiment, model)
    run.claim_folder()
    results = [(stage, *run.finish(stage)) for stage in STAGES]
    outputs = [
        (
            stage,
            ", ".join(
                name for name in (out / stage).names() if not name.startswith("_")
            ),
        )
        for stage in STAGES
    ]
    sections = {
        "Stages": markdown_table(["Stage", "Rows in", "Rows out", "Macro F1"], results),
        "Outputs": markdown_table(["Folder", "Content"], outputs),
    }
    write_report(out / "RUN_REPORT.md", "Run report", sections)
    schema = "stage string, rows_in bigint, rows_out bigint, macro_f1 double"
    return create_local_dataframe(spark, results, schema)
