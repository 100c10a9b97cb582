"""Exploratory corpus analysis: composition, text lengths, word frequencies and residual markup."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    struct,
    substring,
    try_divide,
    when,
)

from corpusmill.functions.expressions import lookup
from corpusmill.functions.labels import normalize_label
from corpusmill.functions.terms import STOP_WORDS, extract_ascii_words
from corpusmill.functions.text import word_count
from corpusmill.operators.distributions import (
    count_outliers,
    length_histogram,
    summarize_lengths,
    whisker_bounds,
)
from corpusmill.operators.joins import create_local_dataframe, union_all
from corpusmill.operators.quality import unpivot_metrics
from corpusmill.operators.ranking import top_rows, top_rows_per_group

# Display names used in reports for numeric class codes and unlabeled rows.
CLASS_NAMES = {"0": "negative", "1": "positive"}
UNLABELED = "unlabeled"

# Chart name -> (length column, clip value, number of bins).
LENGTH_CHARTS = {
    "chars": ("chars", 5000, 50),
    "chars_wide": ("chars", 8000, 60),
    "words": ("words", 800, 50),
}

# Substrings that indicate residual HTML.
HTML_MARKERS = ("&amp;", "&#39;", "<br", "&lt;", "&gt;")


def _texts(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("text"))


def _texts_with_class_label(df: DataFrame) -> DataFrame:
    class_label = coalesce(normalize_label("label"), lit(UNLABELED))
    return _texts(df).withColumn("class_label", class_label)


def _compute_text_lengths(df: DataFrame) -> DataFrame:
    return _texts(df).select(
        length("text").alias("chars"), word_count("text").alias("words")
    )


def _value_counts(df: DataFrame, section: str, group_col: Column) -> DataFrame:
    counts = df.groupBy(group_col.alias("name")).agg(
        count("*").cast("double").alias("value")
    )
    return counts.withColumn("section", lit(section))


def compute_corpus_profile(df: DataFrame) -> DataFrame:
    """Profile the corpus as ``section``, ``name``, ``value`` and ``pct`` (percent of all rows).

    The ``summary`` section holds totals and mean lengths, ``nulls`` holds null counts per column,
    and ``class`` and ``source`` hold row counts per value.
    """
    columns = ["text", "label", "source", "collected_at"]
    totals = df.agg(
        count("*").alias("total_rows"),
        count_distinct("source").alias("sources"),
        count("label").alias("labeled_rows"),
        count_if(isnull("label")).alias("unlabeled_rows"),
        avg(length("text")).alias("avg_chars"),
        avg(word_count("text")).alias("avg_words"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    metrics = unpivot_metrics(totals, totals.columns).select(
        when(col("metric").isin(columns), "nulls")
        .otherwise("summary")
        .alias("section"),
        col("metric").alias("name"),
        "value",
    )
    class_name = coalesce(lookup(CLASS_NAMES, col("label")), "label", lit(UNLABELED))
    source_name = coalesce(regexp_replace("source", "^rss:", "RSS: "), lit("unknown"))
    counts = [
        _value_counts(df, "class", class_name),
        _value_counts(df, "source", source_name),
    ]
    sections = union_all([metrics, *counts])
    percent = try_divide(100 * col("value"), df.agg(count("*")).scalar())
    return sections.withColumn("pct", when(col("section") != "summary", percent))


def describe_lengths(df: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for ``chars`` and ``words``."""
    # An all-null row keeps both measures in the output for an empty corpus without affecting stats.
    null_row_df = create_local_dataframe(
        df.sparkSession, [(None, None)], "chars int, words int"
    )
    lengths = (
        _compute_text_lengths(df)
        .union(null_row_df)
        .unpivot([], None, "measure", "value")
    )
    summary = summarize_lengths(lengths, col("value"), ["measure"])
    return summary.select(
        "measure", "n", "mean", "std", "minimum", "q1", "median", "q3", "maximum"
    )


def compute_length_histograms(
    df: DataFrame, charts: Mapping[str, tuple[str, int, int]] = LENGTH_CHARTS
) -> DataFrame:
    """Compute multiple length histograms in a single pass over the texts."""
    chart_structs = [
        struct(
            lit(chart).alias("chart"),
            least(length_col, lit(clip)).alias("clipped"),
            lit(bins).alias("n_bins"),
        )
        for chart, (length_col, clip, bins) in charts.items()
    ]
    chart_df = _compute_text_lengths(df).select(inline(array(*chart_structs)))
    return length_histogram(chart_df, "chart", col("clipped"), col("n_bins"))


def stage_length_histograms(
    stages: Mapping[str, DataFrame], clip: int = 6000, bins: int = 50
) -> DataFrame:
    """Compute a text length histogram for each named pipeline ``stage``."""
    lengths = union_all(
        _texts(df).select(lit(name).alias("stage"), length("text").alias("length"))
        for name, df in stages.items()
    )
    return length_histogram(lengths, "stage", least("length", lit(clip)), lit(bins))


def word_histogram_by_class(
    df: DataFrame, clip: int = 600, bins: int = 40
) -> DataFrame:
    """Compute a word count histogram per class, treating unlabeled texts as their own class."""
    clipped_length = least(word_count("text"), lit(clip))
    return length_histogram(
        _texts_with_class_label(df), "class_label", clipped_length, lit(bins)
    )


def word_boxplot_by_class(df: DataFrame) -> DataFrame:
    """Compute word count box plot statistics per class: quartiles, whiskers and outlier count."""
    low, high = whisker_bounds()
    return summarize_lengths(
        _texts_with_class_label(df), word_count("text"), ["class_label"]
    ).select(
        "class_label",
        "n",
        "minimum",
        low.alias("whisker_low"),
        "q1",
        "median",
        "q3",
        high.alias("whisker_high"),
        "maximum",
        count_outliers().alias("n_fliers"),
    )


def _word_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    words = df.select(*by, explode(extract_ascii_words("text")).alias("word"))
    content_words = words.filter(~col("word").isin(STOP_WORDS))
    return content_words.groupBy(*by, "word").agg(count("*").alias("n"))


def top_words(df: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent words, excluding stop words; break ties alphabetically."""
    return top_rows(_word_counts(df, []), [-col("n"), "word"], k)


def top_words_by_class(df: DataFrame, k: int = 10) -> DataFrame:
    """Return the :func:`top_words` for each class, excluding unlabeled texts."""
    counts = _word_counts(
        _texts_with_class_label(df.filter(isnotnull("label"))), ["class_label"]
    )
    top_df = top_rows_per_group(counts, ["class_label"], [desc("n"), "word"], k)
    return top_df.select("class_label", "rank", "word", "n")


def preview_markup(df: DataFrame, k: int = 5, snippet_length: int = 200) -> DataFrame:
    """Return snippets of the first ``k`` texts containing HTML, with the total match count."""
    markup_df = df.filter(reduce(operator.or_, map(col("text").contains, HTML_MARKERS)))
    return (
        markup_df.select(
            "row_id", substring("text", 1, snippet_length).alias("snippet")
        )
        .orderBy("row_id")
        .limit(k)
        .withColumn("n_matching", markup_df.agg(count("*")).scalar())
    )
