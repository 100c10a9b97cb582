"""Tokenization, n-gram generation and term counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from corpusmill.functions.expressions import bind

# A token is a sequence of two or more Unicode letters, numbers or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"

# English stop words of three or more letters, which carry no information about a corpus's topic.
STOP_WORDS = """
    the and but for with are was were been has have had this that they she you not its from his
    her their him would did does can could will what which who about just more also when there
    one all very out than into even some only other after how any your them then these those
    each over such through
""".split()


def extract_ascii_words(text: Column | str) -> Column:
    """Extract sequences of three or more letters a-z from the lowercased text."""
    return regexp_extract_all(lower(text), lit("[a-z]{3,}"), 0)


def tokenize(text: Column | str) -> Column:
    """Lowercase the text and return its tokens in order."""
    return regexp_extract_all(lower(text), lit(TOKEN), 0)


def get_tokens(df: DataFrame) -> Column:
    """Tokenize the ``text`` column if present, otherwise return the existing ``tokens`` column."""
    return tokenize("text") if "text" in df.columns else col("tokens")


def terms(tokens: Column) -> Column:
    """Return the unigrams followed by the space-joined bigrams."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = transform(
            next_words, lambda word, i: concat(get(words, i), lit(" "), word)
        )
        return concat(words, bigrams)

    return bind(tokens, append_bigrams)


def count_occurrences(values: Column) -> Column:
    """Count each distinct string in an array, returning structs of ``term`` and ``n``.

    The array is sorted and run-length encoded within the row to avoid a shuffle.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        def index_if_run_end(value: Column, i: Column) -> Column:
            return when(~equal_null(value, get(sorted_values, i + 1)), i)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, i: Column) -> Column:
                length = end - coalesce(get(run_ends, i - 1), lit(-1))
                return struct(
                    get(sorted_values, end).alias("term"),
                    length.cast("long").alias("n"),
                )

            return transform(run_ends, encode_run)

        return bind(
            F.filter(transform(sorted_values, index_if_run_end), isnotnull), encode_runs
        )

    return bind(sort_array(values), run_length_encode)
