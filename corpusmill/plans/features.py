"""Jobs that extract term counts and TF-IDF features from texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from corpusmill.functions.terms import tokenize
from corpusmill.learning.vocabulary import (
    VOCABULARY_SIZE,
    Vocabulary,
    count_terms,
    estimate_frequent_terms,
    build_vocabulary_table,
)
from corpusmill.operators.cleaning import normalize_corpus
from corpusmill.sources.tables import read_table

__all__ = [
    "approx_vocabulary",
    "term_counts",
    "tfidf_for_new_texts",
    "tfidf_weights",
    "vocabulary_idf",
]


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each document."""
    return count_terms(read_table(spark, data_dir, "documents"), "doc_id")


def vocabulary_idf(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary on the labeled texts and return the most frequent terms with their IDF."""
    return build_vocabulary_table(read_table(spark, data_dir, "labeled_texts"), size)


def approx_vocabulary(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Estimate the top terms in the raw texts without shuffling the long tail of rare bigrams."""
    return estimate_frequent_terms(read_table(spark, data_dir, "raw_texts"), size)


def tfidf_weights(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights, one row per vocabulary term in each labeled text."""
    texts_df = read_table(spark, data_dir, "labeled_texts")
    weights = Vocabulary.fit(texts_df, size).term_weights(tokenize("text"))
    return texts_df.select("text_id", inline(weights))


def tfidf_for_new_texts(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary on the labeled texts and report its coverage of each raw text."""
    vocabulary = Vocabulary.fit(read_table(spark, data_dir, "labeled_texts"), size)
    texts_df = normalize_corpus(read_table(spark, data_dir, "raw_texts"))
    coverage = vocabulary.coverage(tokenize("text")).alias("found")
    return texts_df.select("row_id", coverage).select("row_id", "found.*")
