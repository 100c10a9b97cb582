"""Jobs that train and evaluate text classifiers on the labeled texts and run batch inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from corpusmill.annotation.chat import LanguageModel
from corpusmill.annotation.replies import prefer_existing_labels
from corpusmill.annotation.reviews import merge_reviews, read_reviews
from corpusmill.functions.labels import SENTIMENT_LABELS
from corpusmill.learning import advisor
from corpusmill.learning.classifier import MODEL_NAMES, TextClassifier, evaluate_models
from corpusmill.learning.concurrency import map_concurrently
from corpusmill.learning.model_choice import (
    TRAINING,
    parse_advice,
    profile_training_data,
)
from corpusmill.learning.training import fit, train
from corpusmill.learning.training_set import (
    TrainingSet,
    balanced_weights,
    tokenize_examples,
)
from corpusmill.learning.vocabulary import Vocabulary
from corpusmill.operators.cleaning import clean, normalize_corpus
from corpusmill.operators.evaluation import (
    class_metrics,
    confusion_counts,
    densify_confusion_matrix,
    overall_metrics,
)
from corpusmill.operators.joins import join_lookup, create_local_dataframe, union_all
from corpusmill.operators.ranking import top_rows
from corpusmill.operators.relabeling import find_inverted_sources, swap_labels
from corpusmill.operators.splits import (
    AUTO_LABEL_COLUMNS,
    TEST_SHARE,
    ExampleColumns,
    select_examples,
    train_test_split,
)
from corpusmill.sources.tables import read_table
from corpusmill.storage import reports
from corpusmill.storage.folders import Location
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder, stage

__all__ = [
    "build_advisor_questions",
    "choose_model_by_advisor",
    "choose_model_by_profile",
    "compare_models",
    "evaluate_saved_model",
    "parse_model_advice",
    "pseudo_label_unlabeled",
    "retrain_on_corrected_labels",
    "score_with_saved_model",
    "top_features",
    "train_calibrated_svm",
    "train_final_model",
    "train_logreg",
    "train_logreg_balanced",
    "train_naive_bayes",
]

_POLARITY_LABELS = ("neg", "pos")

SOURCE_LABEL_COLUMNS = ExampleColumns(label="label")


def _examples(spark: SparkSession, data_dir: str, columns: ExampleColumns) -> DataFrame:
    return select_examples(read_table(spark, data_dir, "labeled_texts"), columns)


def _filter_split(splits_df: DataFrame, name: str) -> DataFrame:
    return splits_df.filter(col("split") == name)


def _fit_on_split(
    examples_df: DataFrame, model_key: str | None, test_share: float = TEST_SHARE
) -> tuple[TextClassifier, DataFrame]:
    """Fit a model on the train split and return it with the split examples.

    If ``model_key`` is None, the model type is selected from the data profile.
    """
    examples_df = tokenize_examples(examples_df)
    if model_key is None:
        profile = profile_training_data(examples_df).first()
        model_key = profile.model_key if profile else "logreg"
    splits_df = train_test_split(examples_df, test_share)
    return train(_filter_split(splits_df, "train"), model_key), splits_df


def _predict_splits(model: TextClassifier, splits_df: DataFrame) -> DataFrame:
    predictions_df = model.predict(splits_df)
    return predictions_df.select(
        "text_id", "auto_label", "split", "predicted_label", "probabilities"
    )


def choose_model_by_profile(
    spark: SparkSession, data_dir: str, columns: ExampleColumns = AUTO_LABEL_COLUMNS
) -> DataFrame:
    """Profile the examples and select the model type and seed set size using heuristics."""
    return profile_training_data(_examples(spark, data_dir, columns))


def build_advisor_questions(
    spark: SparkSession,
    data_dir: str,
    description: str = advisor.DEFAULT_TASK,
    columns: ExampleColumns = AUTO_LABEL_COLUMNS,
    experiment_reports: DataFrame | None = None,
) -> DataFrame:
    """Build the initial advisor prompt for active learning, plus one per previous experiment.

    ``experiment_reports`` optionally provides a ``report`` to include for an ``experiment_id``.
    """
    builder = advisor.QuestionBuilder(_examples(spark, data_dir, columns), description)
    histories_df = read_table(spark, data_dir, "learning_histories")
    question_dfs = [
        builder.from_samples(),
        builder.from_results(histories_df, experiment_reports),
    ]
    return union_all(question_dfs).select(*advisor.QUESTION_COLUMNS)


def choose_model_by_advisor(
    spark: SparkSession,
    data_dir: str,
    *,
    model: LanguageModel,
    purpose: str = TRAINING,
    description: str = advisor.DEFAULT_TASK,
    columns: ExampleColumns = AUTO_LABEL_COLUMNS,
) -> DataFrame:
    """Ask an LLM to select the model type from the data profile, falling back to heuristics."""
    builder = advisor.QuestionBuilder(_examples(spark, data_dir, columns), description)
    return advisor.query_advisor(builder.from_samples(purpose), model).drop(
        "experiment_id"
    )


def parse_model_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the recommended model and seed set size from each logged advisor reply."""
    advice_df = parse_advice(read_table(spark, data_dir, "advisor_replies"))
    return advice_df.select("advice_id", "parsed", "model_key", "seed_size")


def train_logreg(
    spark: SparkSession, data_dir: str, columns: ExampleColumns = AUTO_LABEL_COLUMNS
) -> DataFrame:
    """Fit logistic regression on the train split and score every example."""
    return _predict_splits(
        *_fit_on_split(_examples(spark, data_dir, columns), "logreg")
    )


def train_logreg_balanced(
    spark: SparkSession, data_dir: str, columns: ExampleColumns = AUTO_LABEL_COLUMNS
) -> DataFrame:
    """Fit logistic regression with balanced class weights and score every example."""
    model, splits_df = _fit_on_split(
        _examples(spark, data_dir, columns), "logreg_balanced"
    )
    weights = balanced_weights(dict(zip(model.classes, model.class_sizes, strict=True)))
    weights_df = create_local_dataframe(
        spark, weights.items(), "auto_label string, class_weight double"
    )
    predictions_df = _predict_splits(model, splits_df)
    weighted_df = join_lookup(predictions_df, weights_df, ["auto_label"], "left")
    return weighted_df.select(*predictions_df.columns, "class_weight")


def train_calibrated_svm(
    spark: SparkSession, data_dir: str, columns: ExampleColumns = AUTO_LABEL_COLUMNS
) -> DataFrame:
    """Fit support vector classifiers with calibrated probabilities and score every example."""
    return _predict_splits(*_fit_on_split(_examples(spark, data_dir, columns), "svm"))


def fit_naive_bayes(labeled_df: DataFrame) -> TextClassifier:
    """Fit naive Bayes on all examples, with a vocabulary that also covers unlabeled texts."""
    return fit(
        TrainingSet(select_examples(labeled_df), Vocabulary.fit(labeled_df)), "nb"
    )


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes and return class probabilities for every text, including unlabeled ones."""
    texts_df = read_table(spark, data_dir, "labeled_texts").filter(isnotnull("text"))
    model = fit_naive_bayes(texts_df)
    class_probabilities = arrays_zip(lit(list(model.classes)), "probabilities")
    return model.predict(texts_df).select(
        "text_id", inline(class_probabilities).alias("class_label", "probability")
    )


def compare_models(
    spark: SparkSession, data_dir: str, columns: ExampleColumns = AUTO_LABEL_COLUMNS
) -> DataFrame:
    """Fit all four model types on the same features and rank them by macro F1 on the test set."""
    splits_df = train_test_split(tokenize_examples(_examples(spark, data_dir, columns)))
    with TrainingSet(_filter_split(splits_df, "train")) as training_set:
        models = map_concurrently(
            spark, lambda model_key: fit(training_set, model_key), MODEL_NAMES
        )
    scores_df = evaluate_models(models, _filter_split(splits_df, "test"))
    return top_rows(scores_df, [-col("f1_macro"), "model"], len(models)).select(
        get(lit(list(MODEL_NAMES)), "model").alias("model_key"),
        lit(training_set.size).cast("long").alias("train_size"),
        "test_size",
        "accuracy",
        "f1_macro",
        "f1_weighted",
        (col("rank") == 1).alias("is_best"),
    )


def top_features(
    spark: SparkSession,
    data_dir: str,
    k: int = 15,
    columns: ExampleColumns = AUTO_LABEL_COLUMNS,
) -> DataFrame:
    """Return the top ``k`` terms per class by coefficient in a pos/neg logistic regression."""
    examples_df = _examples(spark, data_dir, columns)
    model = train(examples_df.filter(col("auto_label").isin(*_POLARITY_LABELS)))
    pos_coefficient = element_at("coefficients", -1).alias("coefficient")
    terms_df = spark.createDataFrame(model.term_table()).select("term", pos_coefficient)
    return union_all(
        top_rows(terms_df, [sign * col("coefficient"), "term"], k).select(
            lit(polarity).alias("side"), "*"
        )
        for polarity, sign in (("pos", -1), ("neg", 1))
    )


def _write_model_report(
    model: TextClassifier,
    summary_metrics: dict,
    class_metrics_df: DataFrame,
    out: Location,
) -> None:
    json_parts = [
        reports.format_json_prefix(summary_metrics) + '  "per_class": [\n',
        reports.to_comma_separated_lines(
            class_metrics_df, "class_label", to_json(struct("*"))
        ),
        "  ]\n}\n",
    ]
    reports.write_document(out / "metrics.json", json_parts)
    report_columns = ["class_label", "precision", "recall", "f1", "support"]
    report_df = class_metrics_df.select(*report_columns).orderBy("class_label")
    sections = {
        "Model": (
            f"{MODEL_NAMES[model.model_key]} (`{model.model_key}`) on the TF-IDF weights of "
            f"{len(model.vocabulary.terms)} terms. Classes: {', '.join(model.classes)}."
        ),
        "Overall metrics": reports.markdown_table(
            ["Metric", "Value"], summary_metrics.items()
        ),
        "Metrics per class": reports.dataframe_to_markdown(report_columns, report_df),
    }
    reports.write_report(out / "MODEL_REPORT.md", "Model report", sections)


def evaluate_and_report(
    model: TextClassifier, examples_df: DataFrame, out: Location
) -> DataFrame:
    """Write a model's confusion matrix, metrics and report, and return the per-class metrics."""
    predictions_df = model.predict(examples_df).withColumnRenamed(
        "auto_label", "true_label"
    )
    confusion_df = VersionedTable(out / "confusion").write(
        densify_confusion_matrix(confusion_counts(predictions_df)), "json"
    )
    class_metrics_df = stage(class_metrics(confusion_df))
    summary_metrics = overall_metrics(class_metrics_df).first().asDict()
    training_stats = {
        "train_size": sum(model.class_sizes),
        "converged": model.converged,
    }
    _write_model_report(model, training_stats | summary_metrics, class_metrics_df, out)

    class_sizes = zip(model.classes, model.class_sizes, strict=True)
    metric_names = ("accuracy", "f1_macro", "f1_weighted")
    return (
        create_local_dataframe(
            out.spark, class_sizes, "class_label string, n_train bigint"
        )
        .join(class_metrics_df, "class_label", "full")
        .fillna(0)
        .withColumns(
            {name: lit(summary_metrics[name]).cast("double") for name in metric_names}
        )
    )


def _save_and_report(
    model: TextClassifier, splits_df: DataFrame, out: Location
) -> DataFrame:
    model.save(out / "model")
    (out / "model_config.json").write_json(model.configuration())
    metrics_df = evaluate_and_report(model, _filter_split(splits_df, "test"), out).drop(
        "f1_weighted"
    )
    model_key = lit(model.model_key).alias("model_key")
    return metrics_df.select("class_label", model_key, *metrics_df.columns[1:])


def train_and_report(
    examples_df: DataFrame,
    out: Location,
    model_key: str | None = None,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Train, evaluate and save a ``model`` with its metrics and report; return per-class metrics.

    If ``model_key`` is None, the model type is selected from the data profile.
    """
    return _save_and_report(*_fit_on_split(examples_df, model_key, test_share), out)


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_key: str | None = None,
    test_share: float = TEST_SHARE,
    columns: ExampleColumns = AUTO_LABEL_COLUMNS,
) -> DataFrame:
    """Select, train, evaluate and save the final classifier, with its metrics and a report."""
    out = output_folder(spark, out_dir, "train")
    return train_and_report(
        _examples(spark, data_dir, columns), out, model_key, test_share
    )


def retrain_on_corrected_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each text's final label and retrain the model.

    Reviews take precedence, followed by corrected source labels, then auto labels. Saves
    ``swapped_sources``, the corrected ``labeled`` table, and the model with its metrics.
    """
    out = output_folder(spark, out_dir, "retrain")
    labeled_df = read_table(spark, data_dir, "labeled_texts")
    inverted_sources_df = VersionedTable(out / "swapped_sources").write(
        find_inverted_sources(labeled_df), "json"
    )
    has_valid_label = col("label").isin(*SENTIMENT_LABELS)
    relabeled_df = swap_labels(labeled_df, inverted_sources_df).withColumns(
        {
            "auto_label": when(has_valid_label, col("label")).otherwise(
                col("auto_label")
            ),
            "confidence": when(has_valid_label, 1.0).otherwise(col("confidence")),
            "decided_by": when(has_valid_label, "source").when(
                isnotnull("auto_label"), "machine"
            ),
        }
    )
    reviewed_df = merge_reviews(
        relabeled_df, read_reviews(read_table(spark, data_dir, "review_exports"))
    )
    decided_by = when(col("reviewed"), "review").otherwise(col("decided_by"))
    corrected_df = VersionedTable(out / "labeled").write(
        reviewed_df.withColumn("decided_by", decided_by)
    )

    model, splits_df = _fit_on_split(select_examples(corrected_df), None)
    _save_and_report(model, splits_df, out)
    final_labels_df = corrected_df.select(
        "text_id", "label", "auto_label", "confidence", "decided_by"
    )
    return final_labels_df.withColumn("model_key", lit(model.model_key)).join(
        _predict_splits(model, splits_df).drop("auto_label"), "text_id", "left"
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    train_columns: ExampleColumns = SOURCE_LABEL_COLUMNS,
    test_table: str | None = None,
    test_columns: ExampleColumns = ExampleColumns("row_id", "text", "label"),
) -> DataFrame:
    """Evaluate a saved model on unseen labeled texts and write its metrics.

    Uses ``test_table`` if given, otherwise the conservatively cleaned raw texts. If ``model_dir``
    is None, a model is first trained on all labeled texts and saved.
    """
    out = output_folder(spark, out_dir, "evaluate-model")
    if model_dir is None:
        train(_examples(spark, data_dir, train_columns)).save(out / "model")
    model = TextClassifier.load(
        out / "model" if model_dir is None else Location(spark, model_dir)
    )
    if test_table is None:
        test_df = clean(read_table(spark, data_dir, "raw_texts"), "conservative")
    else:
        test_df = read_table(spark, data_dir, test_table)
    return evaluate_and_report(model, select_examples(test_df, test_columns), out)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the normalized raw texts with a saved model and write the ``predictions`` table.

    ``model_dir`` is a final model's ``model`` directory. If None, one is trained and saved first.
    """
    out = output_folder(spark, out_dir, "score")
    if model_dir is None:
        train_and_report(_examples(spark, data_dir, AUTO_LABEL_COLUMNS), out)
    model = TextClassifier.load(
        out / "model" if model_dir is None else Location(spark, model_dir)
    )
    predictions_df = model.annotate(
        normalize_corpus(read_table(spark, data_dir, "raw_texts"))
    ).select(
        "row_id",
        col("auto_label").alias("predicted_label"),
        "confidence",
        "is_disputed",
    )
    return VersionedTable(out / "predictions").write(predictions_df)


def pseudo_label_unlabeled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a pos/neg classifier on source labels and pseudo-label the unlabeled rows."""
    cleaned_df = stage(clean(read_table(spark, data_dir, "raw_texts"), "conservative"))
    train_df = cleaned_df.filter(col("label").isin(*_POLARITY_LABELS))
    model = train(
        train_df.withColumnsRenamed({"row_id": "text_id", "label": "auto_label"})
    )
    flagged_df = cleaned_df.withColumn("from_model", isnull("label"))
    annotated_df = union_all(
        [
            model.annotate(flagged_df.filter("from_model")),
            flagged_df.filter("not from_model"),
        ]
    )
    table = VersionedTable(output_folder(spark, out_dir, "pseudo-label") / "labeled")
    return table.write(prefer_existing_labels(annotated_df)).select(
        "row_id", "label", "from_model", "auto_label", "confidence", "is_disputed"
    )
