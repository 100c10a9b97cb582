"""Cross-document substring deduplication using progressively doubled window lengths.

Every full window has a *seed* (minimizer): its sub-window with the smallest fingerprint. Equal
windows have equal seeds and adjacent windows usually share one, so the first level compares only
about one window in twenty. Only seeds found in multiple documents are doubled in length and
compared again. This repeats until no candidates remain or the full length is reached. Longer
duplicates are unions of full windows, so they need no further levels.

After each level the corpus is pruned to *passages*, the spans whose windows are still candidates.
Pruning never misses a duplicate. Windows match if the 64-bit fingerprints of both halves are equal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, flatten, lit, struct, xxhash64

from corpusmill.llm.arrays import (
    from_lists,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
)
from corpusmill.llm.batches import map_texts, temp_column_name, with_computed_columns
from corpusmill.llm.words import SPANS_SCHEMA, WHITESPACE, WindowHasher, TokenizedTexts
from corpusmill.operators.joins import aggregate_for_skew_join
from corpusmill.storage.workspace import ScratchSpace, scratch_space

# The text hash distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "first_word"]
_PASSAGE_FIELDS = "doc_id long, text_hash long, first_word int"
_PASSAGES_SCHEMA = f"{_PASSAGE_FIELDS}, text string, likeness long"
_OCCURRENCES_SCHEMA = (
    f"{_PASSAGE_FIELDS}, head long, tail long, last_id long, starts array<int>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, levels: int = 3
) -> DataFrame:
    """Remove each run of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and the first document containing a passage keeps every occurrence
    of it. ``levels`` is the number of window lengths compared, and only affects performance.

    Returns all rows with deduplicated ``text``, plus ``n_words`` (before removal), ``n_removed``
    and ``removed_spans``, overwriting existing columns with these names. Whitespace outside the
    removed spans is preserved. Null or empty text has no words and is returned unchanged. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Empty input produces empty output.
    """
    if window < 1 or levels < 1:
        raise ValueError("window and levels must be positive")
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        lit(0).alias("first_word"),
        "text",
    )
    lengths = tuple(sorted({-(-window // 2**halvings) for halvings in range(levels)}))
    with scratch_space(docs.sparkSession) as scratch:
        duplicates_df = scratch.keep(
            _find_windows_to_remove(texts_df, lengths, scratch)
        )

    temp_col = temp_column_name()
    removal = col(temp_col)
    join_condition = [
        col("doc_id") == removal["doc_id"],
        xxhash64("text") == removal["text_hash"],
    ]
    # Use a shuffle hash join to avoid sorting the texts.
    removals_df = duplicates_df.select(struct("*").alias(temp_col)).hint("shuffle_hash")
    joined_df = docs.join(removals_df, join_condition, "left")
    return with_computed_columns(
        joined_df,
        ["text", removal["starts"].alias("starts")],
        lambda: partial(_remove_windows, window=window),
        f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}",
    ).drop(temp_col)


def _find_windows_to_remove(
    passages_df: DataFrame, lengths: tuple[int, ...], scratch: ScratchSpace
) -> DataFrame:
    """Return, per document, the start offsets of full windows also found in an earlier document."""
    for depth in range(1, len(lengths)):
        level = _LevelProcessor(lengths[:depth], lengths[-1])
        with scratch_space(passages_df.sparkSession) as level_scratch:
            candidates_df = scratch.stage(
                _find_repeated_windows(passages_df, level, level_scratch)
            )
        if candidates_df.isEmpty():
            return candidates_df
        matched_df = passages_df.join(candidates_df.hint("shuffle_hash"), _PASSAGE_KEY)
        passages_df = scratch.stage(
            map_texts(matched_df, level.narrow, _PASSAGES_SCHEMA)
        )
    if len(lengths) > 1:
        # Co-locate similar passages so most windows are resolved within a batch, without a shuffle.
        sort_cols = ["likeness", "doc_id"]
        passages_df = passages_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
    return _find_repeated_windows(
        passages_df, _LevelProcessor(lengths, lengths[-1]), scratch
    )


def _find_repeated_windows(
    passages_df: DataFrame, level: _LevelProcessor, scratch: ScratchSpace
) -> DataFrame:
    """Return the start offsets of this level's windows that also occur in another document.

    At full length, only matches in an earlier document count.
    """
    occurrences_df = scratch.stage(
        map_texts(passages_df, level.sight, _OCCURRENCES_SCHEMA)
    )
    resolved_df = occurrences_df.filter(col("head").isNull())
    unresolved_df = occurrences_df.filter(col("head").isNotNull())
    # At full length, skip windows whose later occurrences were all resolved within their batch.
    max_doc_id = F.max("doc_id" if level.is_full else "last_id")
    agg_exprs = F.min("doc_id").alias("earliest"), max_doc_id.alias("latest")
    shared_df = aggregate_for_skew_join(
        unresolved_df, ["head", "tail"], *agg_exprs
    ).filter("earliest < latest")
    duplicates_df = unresolved_df.join(shared_df, ["head", "tail"])
    if level.is_full:
        duplicates_df = duplicates_df.filter("earliest < doc_id")
    return (
        resolved_df.unionByName(duplicates_df.select(*resolved_df.columns))
        .groupBy(*(_DOCUMENT_KEY if level.is_full else _PASSAGE_KEY))
        .agg(flatten(collect_set("starts")).alias("starts"))
    )


@dataclass(frozen=True)
class _LevelProcessor:
    """Processes passage batches for one level. ``lengths`` runs from seed to current length."""

    lengths: tuple[int, ...]
    window: int

    @property
    def is_full(self) -> bool:
        return self.lengths[-1] == self.window

    def _extended_seeds(
        self, words: TokenizedTexts, hasher: WindowHasher, window_starts: np.ndarray
    ) -> np.ndarray:
        """Return the start offset of each full window's seed, extended to this level's length."""
        if self.is_full or not len(window_starts):
            return window_starts
        seed_len = self.lengths[0]
        fingerprints = hasher.at(np.arange(len(words) - seed_len + 1), seed_len)
        starts = _leftmost_minima(fingerprints, self.window - seed_len + 1)[
            window_starts
        ]
        for prev_len, next_len in pairwise(self.lengths):
            can_extend_right = starts + next_len <= window_starts + self.window
            starts = np.where(can_extend_right, starts, starts - (next_len - prev_len))
        return starts

    def sight(self, batch: pa.RecordBatch) -> dict:
        """Emit each distinct window's fingerprints only for its earliest document in the batch.

        Occurrences in later documents are known duplicates. They are grouped by passage with a null
        ``head``, so even a very frequent window is shuffled just once per batch.
        """
        batch = batch.sort_by("doc_id")
        words = TokenizedTexts(batch["text"])
        hasher = WindowHasher(words)
        is_seed_start = np.zeros(len(words), bool)
        is_seed_start[
            self._extended_seeds(words, hasher, words.window_starts(self.window))
        ] = True
        starts = np.flatnonzero(is_seed_start)
        length = self.lengths[-1]
        half = (length + 1) // 2
        head, tail = (
            hasher.at(starts + offset, half).view(np.int64)
            for offset in (0, length - half)
        )
        order = np.lexsort((tail, head))
        starts, head, tail = starts[order], head[order], tail[order]

        passage_idx = words.text_of(starts)
        doc_id = batch["doc_id"].to_numpy()[passage_idx]
        group_offsets = run_offsets(head, tail)
        group_idx = offsets_to_row_indices(group_offsets)
        is_resolved = doc_id > doc_id[group_offsets[group_idx]]
        resolved_idx = np.flatnonzero(is_resolved)[np.argsort(starts[is_resolved])]
        output_idx = np.concatenate((np.flatnonzero(~is_resolved), resolved_idx))
        row_offsets = run_offsets(
            np.where(is_resolved, -1, group_idx)[output_idx], passage_idx[output_idx]
        )
        first_idx = output_idx[row_offsets[:-1]]
        doc_positions = (
            starts
            - words.bounds[passage_idx]
            + batch["first_word"].to_numpy()[passage_idx]
        )
        return {
            name: batch[name].take(passage_idx[first_idx]) for name in _PASSAGE_KEY
        } | {
            "head": pa.array(head[first_idx], mask=is_resolved[first_idx]),
            "tail": tail[first_idx],
            "last_id": doc_id[group_offsets[group_idx[first_idx] + 1] - 1],
            "starts": to_lists(row_offsets, doc_positions[output_idx].astype(np.int32)),
        }

    def narrow(self, batch: pa.RecordBatch) -> dict:
        """Prune passages to the runs of full windows whose extended seeds are in ``starts``."""
        words = TokenizedTexts(batch["text"])
        hasher = WindowHasher(words)
        doc_to_batch_offset = words.bounds[:-1] - batch["first_word"].to_numpy()
        row_idx, starts = from_lists(batch["starts"])
        is_duplicate = np.zeros(len(words), bool)
        is_duplicate[starts.to_numpy() + doc_to_batch_offset[row_idx]] = True
        window_starts = words.window_starts(self.window)
        candidates = window_starts[
            is_duplicate[self._extended_seeds(words, hasher, window_starts)]
        ]

        runs = run_offsets(candidates - np.arange(len(candidates)))
        first_word = candidates[runs[:-1]]
        last_word = candidates[runs[1:] - 1] + self.window - 1
        passage_idx = words.text_of(first_word)
        fingerprints = hasher.at(candidates, self.window).view(np.int64)
        return {name: batch[name].take(passage_idx) for name in _DOCUMENT_KEY} | {
            "first_word": first_word - doc_to_batch_offset[passage_idx],
            "text": [
                words.data[a:b]
                for a, b in zip(words.starts[first_word], words.ends[last_word])
            ],
            "likeness": np.minimum.reduceat(fingerprints, runs[:-1]),
        }


def _leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` values, by upper 32 bits."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _remove_windows(batch: pa.RecordBatch, window: int) -> dict:
    """Merge the windows at ``starts`` into spans and remove each with its trailing whitespace."""
    words = TokenizedTexts(batch["text"])
    row_idx, starts = from_lists(batch["starts"])
    starts = starts.to_numpy() + words.bounds[row_idx]
    spans, n_removed = words.merge_spans(starts, starts + window)
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(n_removed):
        text = texts[row]
        word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        offsets = np.append(word_starts - words.text_starts[row], len(text))
        segments, pos = [], 0
        for span in spans[row].as_py():
            segments.append(text[pos : offsets[span["start"]]])
            pos = offsets[span["end"]]
        prefix, suffix = b"".join(segments), text[pos:]
        texts[row] = prefix + suffix if suffix else prefix.rstrip(WHITESPACE)
    return {
        "text": texts,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": spans,
    }
