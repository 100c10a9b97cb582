"""Learning curve analysis over rows of experiment, strategy, iteration, size, accuracy and F1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    format_string,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    stddev_samp,
    when,
)

from corpusmill.learning.selection import RANDOM, STRATEGIES
from corpusmill.operators.joins import union_all
from corpusmill.storage.reports import markdown_table

_RUN = ["experiment_id", "strategy"]
_ITERATIONS_PER_BLOCK = 10_000
_CURVE_COLUMNS = [
    (strategy, metric) for strategy in STRATEGIES for metric in ("accuracy", "f1")
]


def deduplicate_points(histories: DataFrame) -> DataFrame:
    """Deduplicate learning curve points by experiment, strategy and iteration."""
    return histories.dropDuplicates([*_RUN, "iteration"])


def compute_strategy_outcomes(points: DataFrame) -> DataFrame:
    """Summarize each strategy's run per experiment and compare it with the random baseline.

    ``reached_at`` is the labeled set size at which the strategy first reached the baseline's final
    F1, and ``saved`` is how many fewer labels it needed. Both are also computed for the baseline,
    to reveal savings caused only by a noisy curve. ``gain`` is the final F1 minus the baseline's.
    """
    # Add an iteration block to the join key so that a long run is not skewed onto a single task.
    bucketed_df = points.withColumn(
        "block", floor(col("iteration") / _ITERATIONS_PER_BLOCK)
    )
    summary_df = bucketed_df.groupBy(*_RUN).agg(
        min_by("n_labeled", "iteration").alias("start_size"),
        max_by("n_labeled", "iteration").alias("final_size"),
        max_by("accuracy", "iteration").alias("final_accuracy"),
        max_by("f1", "iteration").alias("final_f1"),
        collect_set("block").alias("block"),
    )
    experiment_window = Window.partitionBy("experiment_id")

    def get_baseline_value(column: str) -> Column:
        return F.max(when(col("strategy") == RANDOM, col(column))).over(
            experiment_window
        )

    comparison_df = summary_df.withColumns(
        {
            "budget": get_baseline_value("final_size"),
            "level": get_baseline_value("final_f1"),
            "place": row_number().over(
                experiment_window.orderBy(desc("final_f1"), "strategy")
            ),
        }
    )
    qualifying_iteration = when(col("f1") >= col("level"), col("iteration"))
    outcomes_df = (
        comparison_df.withColumn("block", explode("block"))
        .join(bucketed_df, [*_RUN, "block"])
        .groupBy(*comparison_df.drop("block").columns)
        .agg(min_by("n_labeled", qualifying_iteration).alias("reached_at"))
    )
    labels_saved = col("budget") - col("reached_at")
    outcome_columns = {
        "saved": labels_saved,
        "saved_pct": 100.0 * labels_saved / col("budget"),
        "is_best": col("place") == 1,
        "gain": col("final_f1") - col("level"),
    }
    return outcomes_df.withColumns(outcome_columns).drop("budget", "level", "place")


def aggregate_across_experiments(outcomes: DataFrame) -> DataFrame:
    """Aggregate wins, F1, gain and savings per strategy, weighting all experiments equally."""
    return outcomes.groupBy("strategy").agg(
        count("*").alias("n_experiments"),
        count_if("is_best").alias("n_best"),
        avg("final_f1").alias("mean_final_f1"),
        stddev_samp("final_f1").alias("std_final_f1"),
        count("gain").alias("n_compared"),
        avg("gain").alias("mean_gain"),
        count("reached_at").alias("n_reached"),
        avg("saved_pct").alias("mean_saved_pct"),
    )


def pivot_curves(points: DataFrame) -> DataFrame:
    """Pivot each strategy's mean accuracy and F1 into columns, per experiment and ``n_labeled``."""
    means = (
        avg(when(col("strategy") == strategy, col(metric))).alias(
            f"{strategy}_{metric}"
        )
        for strategy, metric in _CURVE_COLUMNS
    )
    return points.groupBy("experiment_id", "n_labeled").agg(*means)


def _format_table_lines(
    df: DataFrame, section: int, sort_key: str, columns: Sequence[str]
) -> DataFrame:
    """Format each experiment's rows as Markdown table lines, with four decimals for doubles."""
    dtypes = dict(df.dtypes)
    cells = (
        when(isnull(name), "n/a").otherwise(
            format_string("%.4f" if dtypes[name] == "double" else "%s", name)
        )
        for name in columns
    )
    line = concat(lit("| "), concat_ws(" | ", *cells), lit(" |"))
    return df.select(
        "experiment_id", lit(section).alias("section"), sort_key, line.alias("line")
    )


def build_report_lines(outcomes: DataFrame, curves: DataFrame) -> DataFrame:
    """Build a Markdown report on all experiments as ordered lines in the ``value`` column.

    Lines are generated and sorted as DataFrame rows, so the report can be of any length.
    """
    tables = {
        "Final metrics": (
            outcomes,
            ["strategy", "final_size", "final_accuracy", "final_f1"],
        ),
        "Learning curves": (
            curves,
            [name for name in curves.columns if name != "experiment_id"],
        ),
        "Savings against random": (
            outcomes,
            ["strategy", "reached_at", "saved", "saved_pct"],
        ),
    }
    summary_template = "\n## Experiment %d\n\nBest strategy: **%s** (F1 %.4f)"
    headings = [
        format_string(summary_template, "experiment_id", "strategy", "final_f1")
    ]
    for name, (_, columns) in tables.items():
        headings.append(lit(f"\n### {name}\n\n{markdown_table(columns, [])}"))
    # Headings have a null strategy and size. Nulls sort first, so each precedes its table's rows.
    headings_df = outcomes.filter("is_best").select(
        "experiment_id", posexplode(array(*headings)).alias("section", "line")
    )
    body_dfs = (
        _format_table_lines(df, section, columns[0], columns)
        for section, (df, columns) in enumerate(tables.values(), start=1)
    )
    sort_keys = ["experiment_id", "section", "strategy", "n_labeled"]
    return (
        union_all([headings_df, *body_dfs])
        .orderBy(*sort_keys)
        .select(col("line").alias("value"))
    )
