"""Exact quantiles, box plot statistics and histograms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    percentile,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from corpusmill.functions.expressions import total
from corpusmill.operators.ranking import with_row_numbers, with_range_buckets
from corpusmill.storage.workspace import stage

# Values more than this many interquartile ranges (IQRs) below Q1 or above Q3 are outliers.
OUTLIER_IQR_MULTIPLIER = 1.5


def summarize_lengths(
    rows: DataFrame, length: Column, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Compute exact length statistics, with one row per group or a single row if ``by`` is empty.

    Returns ``n``, ``mean``, ``std`` (sample), ``minimum``, ``q1``, ``median``, ``q3`` (linearly
    interpolated) and ``maximum`` of the non-null lengths, the ``frequencies`` used by
    :func:`count_lengths`, and the number of rows matching each of ``conditions``.

    Rows are pre-aggregated by length. A corpus needs about k * k / 2 characters to have k
    distinct lengths, so the frequency table stays small for any corpus.
    """
    length_counts = rows.groupBy(*by, length.cast("long").alias("length")).agg(
        count("*").alias("times"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    has_length = isnotnull("length")
    frequency = when(has_length, struct("length", "times"))
    summary = length_counts.groupBy(*by).agg(
        total(when(has_length, col("times"))).alias("n"),
        F.sum(col("length") * col("times")).alias("sum"),
        F.min("length").alias("minimum"),
        F.max("length").alias("maximum"),
        percentile("length", [0.25, 0.5, 0.75], col("times")).alias("quartiles"),
        sort_array(collect_list(frequency)).alias("frequencies"),
        *(total(name).alias(name) for name in conditions),
    )
    mean = try_divide("sum", "n")
    sum_of_squares = aggregate(
        "frequencies",
        lit(0.0),
        lambda acc, entry: acc + entry["times"] * F.pow(entry["length"] - mean, 2),
    )
    return summary.withColumns(
        {
            "mean": mean,
            "std": when(col("n") > 1, sqrt(sum_of_squares / (col("n") - 1))),
            "q1": get("quartiles", 0),
            "median": get("quartiles", 1),
            "q3": get("quartiles", 2),
        }
    ).drop("sum", "quartiles")


def iqr_bounds(iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER) -> tuple[Column, Column]:
    """Return the bounds ``iqr_multiplier`` IQRs below Q1 and above Q3 of a length summary."""
    margin = (col("q3") - col("q1")) * iqr_multiplier
    return col("q1") - margin, col("q3") + margin


def count_lengths(condition: Callable[[Column], Column]) -> Column:
    """Count the rows whose length satisfies ``condition``, using a length summary."""
    matching = F.filter("frequencies", lambda entry: condition(entry["length"]))
    return aggregate(
        matching, lit(0).cast("long"), lambda acc, entry: acc + entry["times"]
    )


def count_outliers(iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER) -> Column:
    """Count the rows strictly outside the IQR bounds, using a length summary."""
    return count_lengths(lambda length: ~length.between(*iqr_bounds(iqr_multiplier)))


def whisker_bounds() -> tuple[Column, Column]:
    """Return a length summary's min and max within the IQR bounds, extended to cover Q1 and Q3."""
    inliers = F.filter(
        col("frequencies.length"), lambda length: length.between(*iqr_bounds())
    )
    return least(array_min(inliers), "q1"), greatest(array_max(inliers), "q3")


def exact_median(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the exact, interpolated ``median`` of a column of any cardinality."""
    non_null_df = rows.filter(isnotnull(column))
    value_counts = stage(non_null_df.groupBy(column).agg(count("*").alias("times")))
    median_rank = (col("group_size") + 1) / 2
    median_rows = with_row_numbers(
        with_range_buckets(value_counts, column),
        by=[],
        order=[column],
        weight="times",
        wanted=lambda first, last: (first <= ceil(median_rank))
        & (last >= floor(median_rank)),
    )
    return median_rows.agg(avg(column).alias("median"))


def histogram(rows: DataFrame, by: Sequence[str], **aggs: Column) -> DataFrame:
    """Compute ``aggs`` over equal-width bins per group, including empty bins.

    Each row must have a ``value`` and its group's ``low``, ``high`` and number of ``bins``. The
    maximum falls in the last bin, and a zero-width range is padded by 0.5 on each side.
    """
    low = col("low")
    high = col("high")
    bins = col("bins")
    padding = when(low == high, 0.5).otherwise(0.0)
    bin_index = least(floor((col("value") - low) * bins / (high - low)), bins - 1)
    group_cols = [*by, "low", "high", "bins"]
    binned_df = (
        rows.withColumns({"low": low - padding, "high": high + padding})
        .groupBy(*group_cols, bin_index.cast("int").alias("bin"))
        .agg(struct(*(agg.alias(name) for name, agg in aggs.items())).alias("counts"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("bin", "counts"))).alias("filled"))
    )
    bin_counts = try_element_at("filled", "bin")
    return binned_df.withColumn("bin", explode(sequence(lit(0), bins - 1))).select(
        *by,
        "bin",
        (low + (high - low) * col("bin") / bins).alias("bin_start"),
        (low + (high - low) * (col("bin") + 1) / bins).alias("bin_end"),
        *(coalesce(bin_counts[name], lit(0)).alias(name) for name in aggs),
    )


def length_histogram(
    rows: DataFrame, by: str, clipped_length: Column, bins: Column
) -> DataFrame:
    """Count rows (``n``) per bin of ``clipped_length``, with bins spanning each group's range.

    One pass is enough because clipping limits the distinct lengths used to compute the range.
    """
    length_counts = rows.groupBy(
        by, clipped_length.alias("value"), bins.alias("bins")
    ).count()
    window = Window.partitionBy(by)
    bounds = {"low": F.min("value").over(window), "high": F.max("value").over(window)}
    return histogram(length_counts.withColumns(bounds), [by], n=F.sum("count"))
