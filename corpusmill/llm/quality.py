"""Document-level and host-level quality filters, implemented in Spark SQL.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's
failure rate is first shrunk towards the mean using a beta prior fitted to all hosts, so that a
small site is not rejected because of a few bad pages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    var_pop,
    when,
    xxhash64,
)

from corpusmill.functions.expressions import bind
from corpusmill.llm.batches import temp_column_name, with_fields
from corpusmill.operators.joins import join_lookup
from corpusmill.storage.workspace import stage

WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts.

    A document fails if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of
    them in repeated windows. A host is rejected if its smoothed failure rate exceeds both
    ``max_host_rate`` and the mean rate across hosts by more than ``margin`` standard deviations.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_rate: float = 0.5
    margin: float = 2.0


def measure_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and failure flags for each full ``text``, without a shuffle.

    The metrics are ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in trigrams that occur more than once in the text). The flags are ``too_short``,
    ``too_repetitive`` and ``base_failed`` (either of the two). Existing columns with these names
    are overwritten. Null text is treated as empty and flagged as too short. All rows are returned,
    including duplicates.
    """
    text = coalesce(col("text"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": bind(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # A generator is evaluated once per row; a plain column would be inlined into every later filter.
    words = array(regexp_extract_all(text, lit(WORD), 0))
    metrics_df = with_fields(docs, explode_outer(transform(words, compute_metrics)))
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics_df.withColumns(
        {
            "too_short": too_short,
            "too_repetitive": too_repetitive,
            "base_failed": too_short | too_repetitive,
        }
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a non-unique key. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), select_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once, in ``O(n log n)`` time.

    Each window's 32-bit hash and position are packed into a long and sorted to find candidate
    duplicates. Only those candidates are then sorted by their words to rule out hash collisions.
    """

    def get_window(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(_REPEAT_WINDOW)]

    def unpack_entry(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(concat_ws(" ", *get_window(pos)).alias("words"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(_REPEAT_WINDOW))
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    packed_hashes = transform(
        sequence(lit(0), size(words) - _REPEAT_WINDOW),
        lambda pos: shiftleft(xxhash64(*get_window(pos)), 32).bitwiseOR(
            pos.cast("long")
        ),
    )
    candidates = _find_duplicates(packed_hashes, lambda entry: shiftright(entry, 32))
    duplicates = _find_duplicates(
        transform(candidates, unpack_entry), lambda entry: entry["words"]
    )
    starts = sort_array(transform(duplicates, lambda entry: entry["at"]))
    return when(
        size(words) > _REPEAT_WINDOW, bind(starts, count_covered_words)
    ).otherwise(0)


def extract_domain(source: Column) -> Column:
    """Return the lowercase URL host or plain source name without ``www.``; null if blank."""
    normalized = lower(trim(source.cast("string")))
    host = regexp_extract(normalized, r"://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    domain = regexp_replace(
        when(normalized.contains("://"), host).otherwise(normalized), r"^www\.", ""
    )
    return nullif(domain, lit(""))


def _fit_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return (mean, strength).

    Hosts are weighted equally, regardless of size. Sampling noise, which mostly affects small
    hosts, is subtracted from the variance.
    """
    rate = col("n_failed") / col("n_docs")
    moments_df = hosts_df.agg(avg(rate), var_pop(rate), avg(1 / col("n_docs")))
    mean, variance, mean_inverse_size = moments_df.first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if mean is None:
        return 0.0, max_strength
    excess_variance = variance - mean_inverse_size * mean * (1 - mean)
    if excess_variance <= 1e-12:
        return mean, max_strength
    strength = (1 - mean_inverse_size) * mean * (1 - mean) / excess_variance - 1
    return mean, min(max(strength, min_strength), max_strength)


def evaluate_hosts(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
) -> DataFrame:
    """Return per-rule failure counts, smoothed ``host_rate`` and ``host_rejected`` by ``domain``."""
    counts_df = metrics_df.groupBy(extract_domain(col(source_col)).alias("domain")).agg(
        F.count("*").alias("n_docs"),
        count_if("too_short").alias("n_too_short"),
        count_if("too_repetitive").alias("n_too_repetitive"),
        count_if("base_failed").alias("n_failed"),
    )
    hosts_df = stage(counts_df.filter(col("domain").isNotNull()))
    mean, strength = _fit_prior(hosts_df)
    posterior_strength = col("n_docs") + strength
    rate = (col("n_failed") + mean * strength) / posterior_strength
    stddev = sqrt(greatest(rate * (1 - rate), lit(0)) / (posterior_strength + 1))
    lower_bound = rate - rules.margin * stddev
    return hosts_df.withColumns(
        {
            "host_rate": F.round(rate, 9),
            "host_rejected": lower_bound > max(rules.max_host_rate, mean),
        }
    )


def apply_host_rules(
    metrics_df: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
) -> DataFrame:
    """Add ``host_rate``, ``host_rejected`` and ``kept`` to the output of :func:`measure_documents`.

    A row is kept unless it fails the rules or its host is rejected. A row with a null or blank
    ``source_col`` has no host, so only the document rules apply. Duplicate rows are counted
    separately. ``metrics_df`` is staged, so drop any unneeded columns first.
    """
    join_key = temp_column_name()
    metrics_df = stage(metrics_df.drop("host_rate", "host_rejected", "kept"))
    hosts_df = evaluate_hosts(metrics_df, rules, source_col)
    lookup_df = hosts_df.select(
        col("domain").alias(join_key), "host_rate", "host_rejected"
    )
    keyed_df = metrics_df.withColumn(join_key, extract_domain(col(source_col)))
    joined_df = join_lookup(keyed_df, lookup_df, [join_key], "left")
    host_rejected = coalesce("host_rejected", lit(False))
    is_kept = ~col("base_failed") & ~host_rejected
    return joined_df.withColumns(
        {"host_rejected": host_rejected, "kept": is_kept}
    ).drop(join_key)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`apply_host_rules`, unchanged."""
    join_key = temp_column_name()
    key_expr = struct(
        "doc_id", col(source_col).alias("origin"), xxhash64("text").alias("text_hash")
    )
    keyed_df = docs.withColumn(join_key, key_expr)
    metrics_df = measure_documents(
        keyed_df.select(join_key, source_col, "text"), rules
    ).drop("text")
    rejected_df = (
        apply_host_rules(metrics_df, rules, source_col)
        .filter(~col("kept"))
        .select(join_key)
    )
    return keyed_df.join(rejected_df, join_key, "left_anti").drop(join_key)
