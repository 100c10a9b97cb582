"""Detect benchmark contamination in documents with word-level Wu-Manber multi-pattern matching.

The search hashes the suffix block of each candidate window and looks up how many words it can
safely skip in a shift table. When the shift is zero, the block's hash bucket gives the candidate
patterns, which are filtered by their prefix hash and then verified word by word.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64

from corpusmill.llm.arrays import from_lists, concat_ranges
from corpusmill.llm.batches import with_computed_columns
from corpusmill.llm.words import SPANS_SCHEMA, WindowHasher, TokenizedTexts
from corpusmill.storage.workspace import stage_steps

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(
    sorted(set(range(128)) - set((string.ascii_letters + string.digits).encode()))
)

_BLOCK_WORDS = 3

# To vectorize the scan, each batch is split into lanes of this many words, with one cursor each.
_LANE_WORDS = 128

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>"
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Flag the spans of each ``text`` that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than ``window`` must match in full.
    Text is split on ASCII punctuation, whitespace and control characters, and A-Z is lowercased.

    Returns every row with ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` (distinct, sorted as
    strings) and ``contaminated``, overwriting any existing columns with those names. Null or empty
    texts have no words and no matches, and an empty benchmark matches nothing. Items with a null
    ID produce hits but are omitted from ``item_ids``. Duplicate documents are flagged
    independently; duplicate items count once.

    Documents are never shuffled. The benchmark is broadcast in shards of about ``shard_bytes`` of
    text, with one pass over the documents per shard. At most two passes are on disk at a time.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), "text"
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = -(-total_bytes // shard_bytes)
    initial_df = docs.withColumns(
        {
            "hit_spans": lit(None).cast(SPANS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )

    def match_shard(shard: int, df: DataFrame) -> DataFrame:
        in_shard = pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        return _mark_contamination(
            df, items.filter(in_shard & (col("text") != "")).toArrow(), window
        )

    *staged_steps, final_step = (
        partial(match_shard, shard) for shard in range(n_shards)
    )
    return final_step(stage_steps(initial_df, staged_steps)).withColumn(
        "contaminated", col("n_hit") > 0
    )


def _mark_contamination(docs: DataFrame, items: pa.Table, window: int) -> DataFrame:
    items_bc = docs.sparkSession.sparkContext.broadcast(items)
    input_cols = ["text", "hit_spans", "item_ids"]
    return with_computed_columns(
        docs,
        input_cols,
        lambda: _BenchmarkMatcher(items_bc.value, window).mark,
        _HITS_SCHEMA,
    )


class WuManber:
    """Wu-Manber matcher for distinct ``length``-word patterns at the word offsets ``starts``."""

    def __init__(
        self,
        patterns: TokenizedTexts,
        hasher: WindowHasher,
        starts: np.ndarray,
        length: int,
    ):
        self.length = length
        self._patterns = patterns
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._last_block = length - self._block
        n_slots = 16 * len(starts) + 1024
        self._shifts = np.full(
            n_slots, self._last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(self._last_block + 1):
            self._shifts[self._slots(hasher, starts + offset)] = (
                self._last_block - offset
            )
        keys = self._keys(hasher, starts)
        order = np.argsort(keys)
        self._bucket_keys = keys[order]
        self._starts = starts[order]

    def _slots(self, hasher: WindowHasher, block_starts: np.ndarray) -> np.ndarray:
        return hasher.at(block_starts, self._block) % len(self._shifts)

    def _keys(self, hasher: WindowHasher, starts: np.ndarray) -> np.ndarray:
        """Build lookup keys from the suffix bucket (high 32 bits) and prefix hash (low 32 bits)."""
        buckets = self._slots(hasher, starts + self._last_block)
        return buckets << 32 | hasher.at(starts, self._block) >> 32

    def stops(self, words: TokenizedTexts, hasher: WindowHasher) -> np.ndarray:
        """Return the candidate match positions, where the scan finds a shift of zero."""
        n_positions = len(words) - self.length + 1
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        ends = np.minimum(cursors + _LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hasher, cursors + self._last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < ends
            cursors, ends = cursors[active], ends[active]
        return np.concatenate(candidates)

    def find(
        self, words: TokenizedTexts, hasher: WindowHasher
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches as parallel arrays of text positions and pattern start offsets."""
        positions = self.stops(words, hasher)
        positions = positions[
            words.text_of(positions) == words.text_of(positions + self.length - 1)
        ]
        keys = self._keys(hasher, positions)
        cursors, ends = (
            np.searchsorted(self._bucket_keys, keys, side) for side in ("left", "right")
        )
        while (active := cursors < ends).any():
            positions = positions[active]
            cursors = cursors[active]
            ends = ends[active]
            match_starts = positions
            pattern_starts = self._starts[cursors]
            for offset in range(self.length):
                expected = self._patterns.spelling(pattern_starts + offset)
                is_match = np.asarray(
                    pc.equal(words.spelling(match_starts + offset), expected)
                )
                match_starts = match_starts[is_match]
                pattern_starts = pattern_starts[is_match]
            yield match_starts, pattern_starts
            cursors = cursors + 1


class _BenchmarkMatcher:
    """Match each pattern length separately, so short items do not limit the shift for long ones."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"].combine_chunks(), _SEPARATORS, lower=True)
        hasher = WindowHasher(words)
        self._words = words
        self._ids = items["item_id"].to_pylist()
        self._searches = []
        # Patterns are deduplicated; map each one's start offset to the item IDs of its duplicates.
        self._also_in = defaultdict(set)
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_mask = lengths == length
            starts = concat_ranges(
                words.bounds[:-1][item_mask], words.counts[item_mask] - length + 1
            )
            columns = (words.spelling(starts + offset) for offset in range(length))
            ngrams = pc.binary_join_element_wise(
                *columns, pa.scalar(b" ", pa.large_binary())
            )
            codes = ngrams.dictionary_encode().indices.to_numpy()
            unique_starts = starts[np.unique(codes, return_index=True)[1]]
            is_duplicate = unique_starts[codes] != starts
            for start, item in zip(
                unique_starts[codes[is_duplicate]].tolist(),
                words.text_of(starts[is_duplicate]),
            ):
                self._also_in[start].add(self._ids[item])
            self._searches.append(WuManber(words, hasher, unique_starts, length))

    def mark(self, batch: pa.RecordBatch) -> dict:
        """Merge this benchmark shard's matches with the batch's existing hits."""
        words = TokenizedTexts(batch["text"], _SEPARATORS, lower=True)
        hasher = WindowHasher(words)
        row_indices, existing_spans = from_lists(batch["hit_spans"])
        starts, ends = (
            [offsets.to_numpy() + words.bounds[row_indices]]
            for offsets in existing_spans.flatten()
        )
        item_ids = [set(ids) for ids in batch["item_ids"].to_pylist()]
        for matcher in self._searches:
            for match_starts, pattern_starts in matcher.find(words, hasher):
                starts.append(match_starts)
                ends.append(match_starts + matcher.length)
                hits = np.stack(
                    (
                        words.text_of(match_starts),
                        pattern_starts,
                        self._words.text_of(pattern_starts),
                    ),
                    1,
                )
                for row, pattern_start, item in set(map(tuple, hits.tolist())):
                    item_ids[row].update(
                        [self._ids[item]], self._also_in.get(pattern_start, ())
                    )
        spans, n_hit = words.merge_spans(np.concatenate(starts), np.concatenate(ends))
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "hit_spans": spans,
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
        }
