"""Model and seed set size selection, using heuristics or an advisor's recommendation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from corpusmill.functions.json_values import (
    as_integer,
    as_string,
    at,
    extract_bracketed,
    with_json,
)
from corpusmill.learning.classifier import MODEL_NAMES
from corpusmill.operators.splits import SEED_SIZE

ACTIVE_LEARNING = "active_learning"
TRAINING = "training"


def _model_by_rule() -> Column:
    """Choose class weighting if the imbalance ratio exceeds 3.05 (3 when rounded to one decimal)."""
    max_size, min_size = (
        col(f"{stat}_class_size").cast("decimal(20)") for stat in ("max", "min")
    )
    return when(100 * max_size > 305 * min_size, "logreg_balanced").otherwise("logreg")


def _seed_size_by_rule() -> Column:
    """Return a seed size of five examples per class, with a minimum of ``SEED_SIZE``."""
    return greatest(5 * col("n_classes").cast("long"), lit(SEED_SIZE))


def profile_training_data(examples: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute class sizes, imbalance and mean text length, and recommend a model and seed size.

    Returns one row, or none for empty input. ``extra_aggs`` may aggregate the per-class
    ``auto_label`` and ``size`` columns.
    """
    text_length = length("text") if "text" in examples.columns else col("n_chars")
    class_stats_df = examples.groupBy("auto_label").agg(
        count("*").alias("size"), F.sum(text_length).alias("chars")
    )
    profile_df = class_stats_df.agg(
        F.sum("size").alias("total"),
        count("*").cast("int").alias("n_classes"),
        F.min("size").alias("min_class_size"),
        F.max("size").alias("max_class_size"),
        (F.max("size") / F.min("size")).alias("imbalance"),
        expr("int(sum(chars) div sum(size))").alias("avg_text_len"),
        *extra_aggs,
    )
    return profile_df.filter(col("n_classes") > 0).withColumns(
        {"model_key": _model_by_rule(), "seed_size": _seed_size_by_rule().cast("int")}
    )


def parse_advice(replies: DataFrame) -> DataFrame:
    """Add ``parsed``, ``model_key``, ``seed_size`` and ``reasoning`` to an advisor's replies.

    Each input row has ``reply``, ``stage`` and the prompt's class statistics. Unknown models and
    invalid seed sizes get defaults, and replies without a JSON object fall back to the heuristics.
    """
    advice = col("_advice")
    is_training = col("stage") == TRAINING
    model = as_string(at(advice, "$.model"))
    size = as_integer(at(advice, "$.seed_size"))
    model_key = (
        when(isnull(advice), _model_by_rule())
        .when(model.isin(*MODEL_NAMES), model)
        .when(is_training, "logreg_balanced")
        .otherwise("logreg")
    )
    is_valid_size = size >= 2 * col("n_classes").cast("long")
    seed_size = when(is_valid_size, size).otherwise(_seed_size_by_rule())
    advice_columns = {
        "parsed": isnotnull(advice),
        "model_key": model_key,
        "seed_size": when(~is_training, seed_size),
        "reasoning": as_string(at(advice, "$.reasoning")),
    }
    parsed_df = with_json(replies, "_advice", extract_bracketed("reply", "{", "}"))
    return parsed_df.withColumns(advice_columns).drop("_advice")
