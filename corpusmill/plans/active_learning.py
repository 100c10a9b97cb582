"""Active learning jobs that select examples to label and measure the labelling effort saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from corpusmill.functions.probabilities import entropy
from corpusmill.learning import histories
from corpusmill.learning.experiment import SELECTION_VOCABULARY_SIZE, Experiment
from corpusmill.learning.selection import (
    BATCH_SIZE,
    ENTROPY,
    MARGIN,
    select_least_certain,
    move_to_labeled,
    sample_random_batch,
)
from corpusmill.learning.training import train
from corpusmill.operators.cleaning import clean
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.operators.ranking import DEFAULT_SEED, top_rows
from corpusmill.operators.splits import (
    AUTO_LABEL_COLUMNS,
    ExampleColumns,
    select_examples,
)
from corpusmill.plans.review import write_review_tasks
from corpusmill.sources.tables import read_table
from corpusmill.storage.folders import Location
from corpusmill.storage.reports import markdown_table, write_report
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder, stage

__all__ = [
    "active_learning_cycle",
    "active_learning_report",
    "active_learning_step",
    "compare_strategies",
    "learning_curve_table",
    "next_batch_to_label",
    "select_at_random",
    "select_by_entropy",
    "select_by_margin",
    "strategy_results_across_runs",
]

ALL_STRATEGIES_EXPERIMENT = Experiment()
REPORT_NAME = "ACTIVE_LEARNING_REPORT.md"


def _read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _read_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.deduplicate_points(
        read_table(spark, data_dir, "learning_histories")
    )


def _examples(spark: SparkSession, data_dir: str, columns: ExampleColumns) -> DataFrame:
    return select_examples(read_table(spark, data_dir, "labeled_texts"), columns)


def select_by_entropy(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Select each model's pool examples with the highest prediction entropy."""
    return select_least_certain(_read_model_scores(spark, data_dir), ENTROPY, size)


def select_by_margin(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Select each model's pool examples with the smallest margin between the top two classes."""
    return select_least_certain(_read_model_scores(spark, data_dir), MARGIN, size)


def select_at_random(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample pool examples for each model, as a baseline for the other strategies."""
    return sample_random_batch(_read_model_scores(spark, data_dir), size, seed)


def active_learning_step(
    spark: SparkSession, data_dir: str, strategy: str = ENTROPY, size: int = BATCH_SIZE
) -> DataFrame:
    """Move each model's least certain examples from its pool into its labelled set."""
    scores = _read_model_scores(spark, data_dir)
    return move_to_labeled(scores, select_least_certain(scores, strategy, size))


def next_batch_to_label(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = BATCH_SIZE,
    columns: ExampleColumns = AUTO_LABEL_COLUMNS,
) -> DataFrame:
    """Train on the labelled texts and export the most uncertain unlabelled ones for review."""
    model = train(
        _examples(spark, data_dir, columns), "logreg", SELECTION_VOCABULARY_SIZE
    )
    cleaned = clean(read_table(spark, data_dir, "raw_texts"), "aggressive")
    pool = stage(cleaned.filter(isnull("label")).select("row_id", "text"))
    scored = model.predict(pool).withColumn("entropy", entropy("probabilities"))
    selected = top_rows(scored, [-col("entropy"), "row_id"], size)

    out = output_folder(spark, out_dir, "next-batch")
    pool_size = pool.agg(count("*")).scalar()
    batch = VersionedTable(out / "batch").write(
        selected.withColumn("pool_size", pool_size)
    )
    tasks = batch.withColumnRenamed("predicted_label", "auto_label")
    write_review_tasks(tasks, "row_id", out, model.classes, model.model_key)
    return batch.select(
        "rank", "row_id", "text", "predicted_label", "entropy", "pool_size"
    )


def _run_and_write_histories(
    experiment: Experiment, examples: DataFrame, out: Location
) -> DataFrame:
    """Run an experiment and write each strategy's history as JSON, one record per iteration."""
    history = experiment.run(examples)
    steps = sorted(history.collect(), key=lambda step: step.iteration)
    for strategy in experiment.strategies:
        strategy_steps = [step.asDict() for step in steps if step.strategy == strategy]
        (out / f"history_{strategy}.json").write_json(strategy_steps)
    return create_local_dataframe(out.spark, steps, history.schema.toDDL())


def run_and_report(
    experiment: Experiment, examples: DataFrame, out: Location
) -> DataFrame:
    """Run an experiment, write its histories and its report, and return the histories."""
    history = _run_and_write_histories(experiment, examples, out)
    points = history.withColumn("experiment_id", lit(1))
    outcomes = sorted(histories.compute_strategy_outcomes(points).collect())
    curves = histories.pivot_curves(points).drop("experiment_id")

    def format_outcomes(*columns: str) -> str:
        return markdown_table(
            columns, [[row[name] for name in columns] for row in outcomes]
        )

    sections = {
        "Setup": markdown_table(["Setting", "Value"], vars(experiment).items()),
        "Final metrics": format_outcomes(
            "strategy", "final_size", "final_accuracy", "final_f1"
        ),
        "Learning curves": markdown_table(curves.columns, sorted(curves.collect())),
        "Savings against random selection": format_outcomes(
            "strategy", "reached_at", "saved", "saved_pct"
        ),
        "Best strategy": next(row.strategy for row in outcomes if row.is_best),
    }
    write_report(out / REPORT_NAME, "Active learning report", sections)
    return history


def active_learning_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strategy: str = ENTROPY,
    model_key: str = "logreg",
    columns: ExampleColumns = AUTO_LABEL_COLUMNS,
) -> DataFrame:
    """Run active learning with one strategy, retraining and evaluating after every batch."""
    experiment = Experiment((strategy,), model_key)
    out = output_folder(spark, out_dir, "active-learning")
    return _run_and_write_histories(
        experiment, _examples(spark, data_dir, columns), out
    ).drop("strategy")


def compare_strategies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiment: Experiment = ALL_STRATEGIES_EXPERIMENT,
    columns: ExampleColumns = AUTO_LABEL_COLUMNS,
) -> DataFrame:
    """Run entropy, margin and random selection on the same split and report their curves."""
    out = output_folder(spark, out_dir, "active-learning")
    return run_and_report(experiment, _examples(spark, data_dir, columns), out)


def learning_curve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot past learning curves to one row per experiment and labelled set size."""
    return histories.pivot_curves(_read_curve_points(spark, data_dir))


def active_learning_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each past experiment's final metrics, labels saved and best strategy."""
    out = output_folder(spark, out_dir, "learning-curves")
    points = stage(_read_curve_points(spark, data_dir))
    VersionedTable(out / "histories").add_version(points, "json")
    outcomes = VersionedTable(out / "outcomes").write(
        histories.compute_strategy_outcomes(points)
    )
    lines = histories.build_report_lines(outcomes, histories.pivot_curves(points))
    VersionedTable(out / "report").add_version(lines, "text")
    return outcomes.drop("gain")


def strategy_results_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate strategy results across all past experiments, since any single run is noisy."""
    outcomes = histories.compute_strategy_outcomes(
        stage(_read_curve_points(spark, data_dir))
    )
    return histories.aggregate_across_experiments(outcomes)
