"""Jobs that evaluate auto-label quality and send low-confidence labels for human review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    isnotnull,
    lit,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
)

from corpusmill.annotation.reviews import (
    MODEL_VERSION,
    merge_reviews,
    read_export_files,
    read_reviews,
    build_review_form,
    task_json,
    build_text_index,
    resolve_review_matches,
)
from corpusmill.functions.labels import REVIEW_THRESHOLD, SENTIMENT_LABELS
from corpusmill.operators.agreement import (
    compute_agreement,
    compute_annotation_metrics,
    summarize_annotations,
    compute_confidence_histogram,
    count_by_auto_label,
)
from corpusmill.operators.joins import join_lookup, union_all
from corpusmill.operators.ranking import DEFAULT_SEED
from corpusmill.operators.sampling import draw
from corpusmill.sources.tables import read_table
from corpusmill.storage.folders import Location
from corpusmill.storage.reports import (
    to_comma_separated_lines,
    format_json_prefix,
    write_document,
)
from corpusmill.storage.tables import JSON_ARRAYS, VersionedTable
from corpusmill.storage.workspace import output_folder, stage

__all__ = [
    "agreement_by_source",
    "annotation_quality_report",
    "confidence_histogram",
    "export_review_tasks",
    "import_reviews",
    "parse_review_exports",
    "review_effect_report",
    "spot_check_sample",
]


def _read_labeled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_texts")


def _read_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(read_table(spark, data_dir, "review_exports"))


def report_annotation_quality(
    labeled_df: DataFrame, out: Location, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Write a labelled table's quality figures to ``quality_metrics.json`` and return their row.

    Only a caller who reads that row has all labels gathered in it.
    """
    metrics_df = stage(compute_annotation_metrics(labeled_df, threshold))
    label_counts_df = stage(count_by_auto_label(labeled_df))
    label_json = regexp_extract(to_json(array("auto_label")), r"(?s)^.(.*).\z", 1)
    document = [
        format_json_prefix(metrics_df.first().asDict()) + '  "auto_labels": [\n',
        to_comma_separated_lines(label_counts_df, "auto_label", label_json),
        '  ],\n  "auto_label_counts": [\n',
        to_comma_separated_lines(
            label_counts_df, "auto_label", col("count").cast("string")
        ),
        "  ]\n}\n",
    ]
    write_document(out / "quality_metrics.json", document)
    sorted_counts = label_counts_df.agg(
        sort_array(collect_list(struct("auto_label", "count")))
    ).scalar()
    array_columns = {
        "auto_labels": sorted_counts["auto_label"],
        "auto_label_counts": sorted_counts["count"],
    }
    return metrics_df.withColumns(array_columns)


def annotation_quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Evaluate auto labels against source labels, reporting agreement, kappa and confidence."""
    out = output_folder(spark, out_dir, "annotation-quality")
    return report_annotation_quality(
        _read_labeled_texts(spark, data_dir), out, threshold
    )


def agreement_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement and kappa per source to identify unreliable or inverted labels."""
    metrics_df = summarize_annotations(_read_labeled_texts(spark, data_dir), ["source"])
    return metrics_df.select(
        "source", "total", "n_pairs", "agreement", "kappa", "disputed_share"
    )


def confidence_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Count annotations per confidence bin to help choose the review threshold."""
    return compute_confidence_histogram(_read_labeled_texts(spark, data_dir), bins)


def spot_check_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw rows on which to compare both labels by eye; their kappa goes to ``spot_check.json``."""
    candidates_df = (
        _read_labeled_texts(spark, data_dir)
        .select("text_id", "text", "label", "auto_label")
        .dropna()
    )
    check_columns = {
        "agrees": col("label") == col("auto_label"),
        "n_candidates": candidates_df.agg(count("*")).scalar(),
    }
    out = output_folder(spark, out_dir, "spot-check")
    sample_df = draw(candidates_df, "text_id", size, seed).withColumns(check_columns)
    saved_sample_df = VersionedTable(out / "sample").write(sample_df)
    [metrics] = compute_agreement(saved_sample_df).collect()
    (out / "spot_check.json").write_json({**metrics.asDict(), "seed": seed})
    return saved_sample_df


def write_review_tasks(
    rows: DataFrame,
    id_column: str,
    out: Location,
    labels: Sequence[str] = SENTIMENT_LABELS,
    model_version: str = MODEL_VERSION,
) -> None:
    """Write the rows to ``review_tasks`` (one JSON array per file), plus the review tool's form."""
    tasks_df = rows.select(task_json(id_column, model_version).alias("value"))
    VersionedTable(out / "review_tasks").add_version(tasks_df, JSON_ARRAYS)
    (out / "review_form.xml").write_text(build_review_form(labels))


def export_review_tasks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
    export_all: bool = False,
) -> DataFrame:
    """Export the rows below the confidence threshold, or all rows, as pre-annotated tasks."""
    labeled_df = _read_labeled_texts(spark, data_dir)
    export_df = (
        labeled_df if export_all else labeled_df.filter(col("confidence") < threshold)
    )
    write_review_tasks(
        export_df, "text_id", output_folder(spark, out_dir, "review-export")
    )
    return export_df.select(
        "text_id",
        "text",
        col("auto_label").alias("choice"),
        when(isnotnull("auto_label"), col("confidence")).alias("score"),
        task_json("text_id").alias("task_json"),
    )


def parse_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text and final choice from each task exported by the review tool."""
    return _read_review_exports(spark, data_dir)


def _update_labeled_table(
    data_dir: str, reviews_df: DataFrame, out: Location
) -> DataFrame:
    """Insert any new labeled texts into the ``labeled`` table, then merge in the reviews."""
    table = VersionedTable(out / "labeled")
    labeled_df = _read_labeled_texts(out.spark, data_dir)
    if table.latest():
        new_df = labeled_df.join(table.read(), "text_id", "left_anti")
        labeled_df = union_all(
            [table.read(), new_df.withColumn("reviewed", lit(False))]
        )
    return table.write(merge_reviews(labeled_df, reviews_df))


def import_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the exported reviews into ``labeled``, a stored copy of the labeled texts."""
    out = output_folder(spark, out_dir, "review-import")
    return _update_labeled_table(
        data_dir, _read_review_exports(spark, data_dir), out
    ).select(
        "text_id",
        "text",
        "label",
        "auto_label",
        "confidence",
        "is_disputed",
        "reviewed",
    )


def import_review_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, export_path: str
) -> DataFrame:
    """Merge the review tool's export files into ``labeled`` and return each task's outcome.

    ``export_path`` is a file or a directory. Tasks are ordered by file name and position;
    ``is_final`` marks the last task for each row, which takes precedence. Files that do not
    contain a JSON array are recorded in ``unreadable``.
    """
    out = output_folder(spark, out_dir, "review-import")
    exports_df = stage(read_export_files(spark, export_path))
    is_task = isnotnull("review_id.position")
    unreadable_df = exports_df.filter(~is_task).select("review_id.file_name")
    VersionedTable(out / "unreadable").add_version(unreadable_df, "json")
    labeled_df = _update_labeled_table(data_dir, exports_df.filter(is_task), out)

    matches_df = stage(
        resolve_review_matches(
            exports_df.filter(is_task), stage(build_text_index(labeled_df))
        )
    )
    latest_reviews_df = matches_df.groupBy("text_id").agg(
        F.max("review_id").alias("last")
    )
    targets_df = stage(
        labeled_df.select("text_id", "label", "auto_label").join(
            latest_reviews_df, "text_id"
        )
    )
    return join_lookup(matches_df, targets_df, ["text_id"], "left").select(
        *("review_id.*", "choice", "outcome", "text_id", "label", "auto_label"),
        equal_null("review_id", "last").alias("is_final"),
    )


def review_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annotation quality before and after the exported reviews are merged."""
    labeled_df = _read_labeled_texts(spark, data_dir).withColumn(
        "machine_label", col("auto_label")
    )
    columns = ["label", "auto_label", "machine_label", "confidence", "reviewed"]
    snapshots = {
        "before": labeled_df.withColumn("reviewed", lit(False)).select(*columns),
        "after": stage(
            merge_reviews(labeled_df, _read_review_exports(spark, data_dir)).select(
                *columns
            )
        ),
    }
    is_corrected = col("reviewed") & ~equal_null("auto_label", "machine_label")
    count_exprs = {
        "n_reviewed": count_if("reviewed"),
        "n_corrected": count_if(is_corrected),
    }
    metric_columns = [
        "total",
        "n_pairs",
        "agreement",
        "kappa",
        "confidence_mean",
        "disputed_count",
    ]
    return union_all(
        summarize_annotations(df, **count_exprs).select(
            lit(name).alias("stage"), *metric_columns, *count_exprs
        )
        for name, df in snapshots.items()
    )
