"""TF-IDF features over unigrams and bigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline, ln

from corpusmill.functions.terms import count_occurrences, terms, tokenize, get_tokens
from corpusmill.operators.ranking import top_rows

VOCABULARY_SIZE = 15_000

# Number of term occurrences a task counts exactly before pruning rare terms.
_CHUNK_OCCURRENCES = 8_000_000


def count_terms(documents: DataFrame, id_col: str) -> DataFrame:
    """Count the occurrences ``n`` of each ``term`` per document, without a shuffle."""
    return documents.select(id_col, inline(count_occurrences(terms(tokenize("text")))))


def build_vocabulary_table(
    documents: DataFrame, size: int = VOCABULARY_SIZE, n_texts: int | None = None
) -> DataFrame:
    """Return the top ``size`` terms by count ``n``, with ``rank``, ``doc_freq`` and ``idf``.

    The IDF is smoothed. Both counts are pre-aggregated per Arrow batch and then summed by term, so
    Spark processes one row per distinct term in a batch rather than one per occurrence.
    Pass ``n_texts``, the number of non-null texts, to skip the scan that counts them.
    """
    texts = documents.dropna(subset="text" if "text" in documents.columns else "tokens")
    counts = (
        texts.select(get_tokens(texts).alias("tokens"))
        .mapInArrow(_count_batch_terms, "term string, n bigint, doc_freq bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("doc_freq").alias("doc_freq"))
    )
    n_documents = texts.agg(count("*")).scalar() if n_texts is None else n_texts
    idf = ln((1 + n_documents) / (1 + col("doc_freq"))) + 1
    top_terms = top_rows(counts, [-col("n"), "term"], size)
    return top_terms.select("term", "rank", "n", "doc_freq", idf.alias("idf"))


def estimate_frequent_terms(
    documents: DataFrame,
    size: int,
    error: float = 1e-6,
    chunk: int = _CHUNK_OCCURRENCES,
) -> DataFrame:
    """Estimate the top ``size`` terms, undercounting by at most ``error`` times total occurrences.

    Uses lossy counting (Manku and Motwani, 2002). Each task counts ``chunk`` occurrences at a time
    and prunes terms with a relative frequency of at most ``error``, which covers nearly all distinct
    bigrams. Each chunk's top ``size`` terms are always kept, so pruning never shortens the result.
    """

    def summarize_chunk(buffer: list[pa.Array]) -> pa.RecordBatch:
        occurrences = pa.chunked_array(buffer)
        values, counts = pc.value_counts(occurrences).flatten()
        n = counts.to_numpy()
        cutoff = np.partition(n, -size)[-size] if len(n) > size else 0
        keep_mask = (n > error * len(occurrences)) | (n > cutoff)
        tie_indices = np.flatnonzero(n == cutoff)
        keep_mask[tie_indices[: max(0, size - keep_mask.sum())]] = True
        return pa.record_batch({"term": values, "n": counts}).filter(keep_mask)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(_flatten_terms(batch.column(0))[1])
            if sum(map(len, buffer)) >= chunk:
                yield summarize_chunk(buffer)
                buffer = []
        if buffer:
            yield summarize_chunk(buffer)

    summaries = documents.select(tokenize("text")).mapInArrow(
        summarize_partition, "term string, n bigint"
    )
    estimates = summaries.groupBy("term").agg(F.sum("n").alias("n_estimate"))
    return top_rows(estimates, [-col("n_estimate"), "term"], size)


def _flatten_terms(token_lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the row indices and values of all unigrams and bigrams in a batch of token lists."""
    tokens = token_lists.flatten()
    rows = token_lists.value_parent_indices().to_numpy()
    is_same_row = rows[:-1] == rows[1:]
    bigrams = pc.binary_join_element_wise(
        tokens[:-1], tokens[1:], pa.scalar(" ", tokens.type)
    )
    ngrams = pa.concat_arrays([tokens, bigrams.filter(is_same_row)])
    return np.concatenate([rows, rows[1:][is_same_row]]), ngrams


def _count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's occurrence count and document frequency per batch of token lists."""
    for batch in batches:
        rows, ngrams = _flatten_terms(batch.column(0))
        encoded = ngrams.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        flat_indices, _ = np.unique(
            term_ids * batch.num_rows + rows, return_counts=True
        )
        counts = {
            "n": np.bincount(term_ids),
            "doc_freq": np.bincount(flat_indices // batch.num_rows),
        }
        yield pa.record_batch({"term": encoded.dictionary, **counts})


def to_row_lists(
    row_indices: np.ndarray, n_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TermWeights(NamedTuple):
    """A batch's sparse TF-IDF matrix in coordinate (COO) format, sorted by row and then term."""

    row: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray
    weight: np.ndarray
    n_rows: int

    def per_row(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        return to_row_lists(self.row, self.n_rows, values)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, values, self.n_rows)


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms in rank order, with their document frequencies and IDF.

    Its size is bounded regardless of corpus size, and it is serialised with each task. Terms are
    looked up one Arrow batch at a time, without a join or shuffle.
    """

    terms: pa.Array
    doc_freq: np.ndarray
    idf: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        size: int = VOCABULARY_SIZE,
        n_texts: int | None = None,
    ) -> Vocabulary:
        return cls.from_arrow(
            build_vocabulary_table(documents, size, n_texts).toArrow().sort_by("rank")
        )

    @classmethod
    def from_arrow(cls, ranked_terms: pa.Table) -> Vocabulary:
        stats = (ranked_terms[name].to_numpy() for name in ("doc_freq", "idf"))
        return cls(ranked_terms["term"].combine_chunks(), *stats)

    @property
    def dimension(self) -> int:
        """The length of a feature vector, which Spark ML needs to be at least 1."""
        return max(len(self.terms), 1)

    def weigh(self, token_lists: pa.ListArray) -> TermWeights:
        """Compute L2-normalised TF-IDF weights for each text's in-vocabulary terms."""
        rows, ngrams = _flatten_terms(token_lists)
        term_ids = pc.index_in(ngrams, self.terms).fill_null(-1).to_numpy()
        flat_indices, counts = np.unique(
            (rows * self.dimension + term_ids)[term_ids >= 0], return_counts=True
        )
        row, term = np.divmod(flat_indices, self.dimension)
        weights = counts * self.idf[term]
        norms = np.sqrt(np.bincount(row, weights * weights))
        return TermWeights(
            row, term.astype(np.int32), counts, weights / norms[row], len(token_lists)
        )

    def term_weights(self, tokens: Column) -> Column:
        """Return a text's TF-IDF weights as an array of structs with ``term`` and ``weight``."""

        @arrow_udf("array<struct<term: string, weight: double>>")
        def weights_by_term(token_lists: pa.Array) -> pa.Array:
            tfidf = self.weigh(token_lists)
            return tfidf.per_row(
                to_struct_array(term=self.terms.take(tfidf.term), weight=tfidf.weight)
            )

        return weights_by_term(tokens)

    def coverage(self, tokens: Column) -> Column:
        """Return a struct of a text's ``n_terms``, ``n_known``, ``term_ranks`` and ``weights``."""

        @arrow_udf(
            "n_terms long, n_known long, term_ranks array<int>, weights array<double>"
        )
        def weights_by_rank(token_lists: pa.Array) -> pa.Array:
            tfidf = self.weigh(token_lists)
            n_tokens = (
                token_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            )
            return to_struct_array(
                n_terms=np.maximum(2 * n_tokens - 1, 0),
                n_known=tfidf.row_sums(tfidf.occurrences).astype(np.int64),
                term_ranks=tfidf.per_row(tfidf.term + 1),
                weights=tfidf.per_row(tfidf.weight),
            )

        return weights_by_rank(tokens)
