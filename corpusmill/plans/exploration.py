"""Jobs that profile the raw corpus and compute statistics for reports and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, expr, format_number, lit

from corpusmill.operators import exploration
from corpusmill.operators.cleaning import CleaningPreset, clean
from corpusmill.sources.tables import read_table
from corpusmill.storage.folders import Location
from corpusmill.storage.reports import dataframe_to_markdown, write_report
from corpusmill.storage.tables import VersionedTable
from corpusmill.storage.workspace import output_folder

__all__ = [
    "before_after_lengths",
    "describe_lengths",
    "eda_report",
    "length_histograms",
    "preview_noise",
    "top_words",
    "top_words_by_class",
    "word_boxplot_by_class",
    "word_histogram_by_class",
]


def _read_raw_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_texts")


def write_corpus_report(rows: DataFrame, out: Location) -> DataFrame:
    """Profile a corpus and write the ``profile`` table and a Markdown report."""
    profile_df = VersionedTable(out / "profile").write(
        exploration.compute_corpus_profile(rows)
    )

    def render_distribution(section: str, heading: str) -> str:
        sorted_df = profile_df.filter(col("section") == section).orderBy(
            desc("value"), "name"
        )
        percent = concat(format_number("pct", 1), lit("%"))
        formatted_df = sorted_df.select("name", col("value").cast("long"), percent)
        return dataframe_to_markdown([heading, "Rows", "Share"], formatted_df)

    summary_df = profile_df.filter(col("section") == "summary").orderBy(desc("name"))
    formatted_summary_df = summary_df.select(
        "name", expr("format_number(value, '0.#')")
    )
    sections = {
        "Summary": dataframe_to_markdown(["Figure", "Value"], formatted_summary_df),
        "Classes": render_distribution("class", "Class"),
        "Sources": render_distribution("source", "Source"),
        "Missing values": render_distribution("nulls", "Column"),
    }
    write_report(out / "EXPLORATION_REPORT.md", "Exploration report", sections)
    return profile_df


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the raw texts by size, class, source and missing values, and write a report."""
    return write_corpus_report(
        _read_raw_texts(spark, data_dir), output_folder(spark, out_dir, "explore")
    )


def describe_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for raw text lengths in characters and words."""
    return exploration.describe_lengths(_read_raw_texts(spark, data_dir))


def length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two character-count histograms and one word-count histogram of the raw texts."""
    return exploration.compute_length_histograms(_read_raw_texts(spark, data_dir))


def before_after_lengths(
    spark: SparkSession, data_dir: str, preset: CleaningPreset | str = "aggressive"
) -> DataFrame:
    """Compare the distribution of text lengths before and after cleaning."""
    stages = {
        "raw": read_table(spark, data_dir, "raw_texts"),
        "cleaned": clean(
            _read_raw_texts(spark, data_dir).select("row_id", "text", "label"), preset
        ),
    }
    return exploration.stage_length_histograms(stages)


def word_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word-count histograms per class to check whether length alone predicts the class."""
    return exploration.word_histogram_by_class(_read_raw_texts(spark, data_dir))


def word_boxplot_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of word counts per class."""
    return exploration.word_boxplot_by_class(_read_raw_texts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent content words in the raw texts."""
    return exploration.top_words(_read_raw_texts(spark, data_dir), k)


def top_words_by_class(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent content words per class."""
    return exploration.top_words_by_class(_read_raw_texts(spark, data_dir), k)


def preview_noise(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the first ``k`` texts with residual HTML and the total number affected."""
    return exploration.preview_markup(read_table(spark, data_dir, "raw_texts"), k)
