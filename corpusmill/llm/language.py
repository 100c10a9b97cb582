"""Language identification using a nearest-centroid classifier over TF-IDF vectors.

Each text is represented as a unit vector of hashed byte n-grams. Each language has several
centroids, because its prose, lists and boilerplate have different distributions. A text is assigned
the language of the centroid with the highest cosine similarity. The prediction is rejected if the
similarity is far below what is typical for texts of that length.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    floor,
    greatest,
    log2,
    octet_length,
    shiftrightunsigned,
    stddev_pop,
    xxhash64,
)

from corpusmill.llm.batches import iter_chunks, with_computed_columns
from corpusmill.operators.joins import create_local_dataframe

UNDETERMINED = "und"

_DIMENSION_BITS = 14
_DIMENSIONS = 2**_DIMENSION_BITS
_GRAM_BYTES = (2, 3, 4)

# Limits the size of the broadcast model; each centroid takes 128 KiB.
_MAX_CENTROIDS = 2048

_LETTER_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)
_CLUSTERING_STEPS = 10
_VECTOR_BATCH_SIZE = 32


def count_ngrams(text: str) -> np.ndarray:
    """Count the hashed byte n-grams of the lowercased words, including word boundaries."""
    letters = b" ".join(
        [b"", *text.lower().encode().translate(_LETTER_TRANSLATION).split(), b""]
    )
    byte_windows = np.ndarray(len(letters), "<u4", letters + bytes(3), strides=(1,))
    ngrams = np.concatenate(
        [byte_windows[: 1 - size] & np.uint32(256**size - 1) for size in _GRAM_BYTES]
    )
    ngrams *= np.uint32(0x9E3779B1)
    ngrams >>= 32 - _DIMENSION_BITS
    return np.bincount(ngrams, minlength=_DIMENSIONS)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
        :, None
    ]
    return vectors


def _tfidf(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors.

    Square-root term frequencies dampen repeated n-grams and keep long and short texts comparable.
    """
    vectors = np.empty((len(texts), _DIMENSIONS), np.float32)
    for vector, text in zip(vectors, texts):
        vector[:] = count_ngrams(text)
    np.sqrt(vectors, out=vectors)
    vectors *= idf
    return _normalize_rows(vectors)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier holding L2-normalized ``centroids`` and their corresponding ``languages``.

    ``floors`` maps each language to log text lengths and the minimum cosine similarity accepted at
    each length.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: dict[str, tuple[list[float], list[float]]]

    def predict(self, batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("")
        is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        nearest = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        scorable_indices = np.flatnonzero(is_scorable)
        for start in range(0, len(scorable_indices), _VECTOR_BATCH_SIZE):
            indices = scorable_indices[start : start + _VECTOR_BATCH_SIZE]
            similarities = (
                _tfidf(texts.take(indices).to_pylist(), self.idf) @ self.centroids.T
            )
            nearest[indices] = [self.languages[i] for i in similarities.argmax(axis=1)]
            score[indices] = similarities.max(axis=1)
        score = score.clip(0, 1).round(6)

        log_length = np.log2(pc.binary_length(texts).to_numpy().clip(1))
        rejected = ~is_scorable
        for language in self.floors.keys() & set(nearest):
            threshold = np.interp(log_length, *self.floors[language])
            rejected |= (nearest == language) & (score < threshold)
        language = np.where(rejected, UNDETERMINED, nearest)
        return {
            "language": language,
            "nearest": nearest,
            "score": score,
            "rejected": rejected,
        }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language independently from its full ``text``, without a shuffle.

    Returns all rows, including duplicates, with the ``nearest`` language, its cosine similarity as
    ``score``, a ``rejected`` flag for low scores, and ``language``, which is ``und`` if rejected.
    Existing columns with these names are overwritten. Ties are broken alphabetically by language.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    had no training data.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = "language string, nearest string, score double, rejected boolean"
    return with_computed_columns(
        docs, ["text"], lambda: LanguageModel(**broadcast_model.value).predict, schema
    )


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 3.0,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Centroids are fitted on at most ``sample_per_language`` distinct texts per language, sampled by
    hash. Document frequencies and similarity thresholds are computed without sampling. Each
    threshold is ``tolerance`` standard deviations below the mean cosine similarity for its language
    and length bucket.
    """
    texts_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts_df = texts_df.select(
        "lang", "text", shiftrightunsigned(xxhash64("text"), 1).alias("draw")
    )
    sample_df = _sample(
        texts_df, sample_per_language, _MAX_CENTROIDS // centroids_per_language
    )
    idf = _compute_idf(texts_df)

    def fit_centroids(group: pa.Table) -> pa.Table:
        sampled_texts = group.sort_by("draw")["text"][:sample_per_language].to_pylist()
        centroids = _spherical_kmeans(
            _tfidf(sampled_texts, idf), centroids_per_language
        )
        return pa.table(
            {"lang": group["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    centroids_df = sample_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    )
    centroid_table = centroids_df.toArrow().sort_by("lang")
    centroids = (
        pc.list_flatten(centroid_table["centroid"]).to_numpy().reshape(-1, _DIMENSIONS)
    )
    model = LanguageModel(
        idf, centroids.astype(float), tuple(centroid_table["lang"].to_pylist()), {}
    )
    return replace(
        model,
        floors=_fit_similarity_thresholds(
            identify_languages(texts_df, model), tolerance
        ),
    )


def _sample(texts_df: DataFrame, sample_size: int, max_languages: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language.

    Targets slightly more than ``sample_size`` rows per language and always keeps at least one.
    """
    aggregations = approx_count_distinct("draw"), F.min("draw")
    language_stats = texts_df.groupBy("lang").agg(*aggregations).take(max_languages + 1)
    if len(language_stats) > max_languages:
        raise ValueError(
            f"A model of this size holds at most {max_languages} languages"
        )
    cutoffs = [
        (lang, max(1.3 * sample_size / n * 2.0**63, float(min_hash)))
        for lang, n, min_hash in language_stats
    ]
    cutoffs = create_local_dataframe(
        texts_df.sparkSession, cutoffs, "lang string, cut double"
    )
    sample_df = texts_df.join(broadcast(cutoffs), "lang").filter("draw <= cut")
    return sample_df.dropDuplicates(["lang", "draw"])


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute smoothed inverse document frequencies.

    Each task accumulates frequencies in one array, with an extra last slot for its document count.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_DIMENSIONS + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for chunk in iter_chunks(batch):
                for text in chunk["text"].to_pylist():
                    doc_freqs[:-1] += count_ngrams(text) > 0
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_doc_freqs, "slot long, n long"
    )
    totals = partial_counts_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(_DIMENSIONS + 1)
    doc_freqs[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)


def _spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids with spherical k-means. Assumes the vectors are shuffled."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_CLUSTERING_STEPS):
        membership = (assignments == np.unique(assignments)[:, None]).astype(np.float32)
        centroids = _normalize_rows(membership @ vectors)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _fit_similarity_thresholds(
    scored_df: DataFrame, tolerance: float
) -> dict[str, tuple[list[float], list[float]]]:
    """Fit a similarity threshold per language and log2 length bucket.

    Thresholds depend on length because short texts have low similarity to every centroid.
    """
    log_length = log2(octet_length("text"))
    # Enforce a minimum so that buckets with few texts, or only duplicates, still have a margin.
    stddev = greatest(stddev_pop("score"), avg("score") / 10)
    thresholds_df = (
        scored_df.filter(col("nearest") == col("lang"))
        .groupBy("lang", floor(log_length) + 0.5)
        .agg(F.round(avg("score") - tolerance * stddev, 6))
    )
    thresholds = defaultdict(lambda: ([], []))
    for language, length_bucket, threshold in sorted(thresholds_df.collect()):
        thresholds[language][0].append(length_bucket)
        thresholds[language][1].append(threshold)
    return dict(thresholds)
