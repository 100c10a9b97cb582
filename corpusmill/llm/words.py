"""Vectorized word tokenization into byte offsets, with hashing of words and word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from corpusmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_lists,
)

WHITESPACE = b" \t\n\v\f\r"

# Text spans as zero-based word offsets; ``end`` is exclusive.
SPANS_SCHEMA = "array<struct<start:int,end:int>>"

# Words of up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class TokenizedTexts:
    """A text column split into words, indexed consecutively across texts. Nulls have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    ``separators`` are ASCII bytes, and ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        delimiter = separators[:1]
        joined = delimiter.join([b"", *encoded, delimiter * 8])
        self.data = joined.lower() if lower else joined
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.bounds = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, words, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window contained in a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def spelling(self, words: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges[1:]), buffers
        )
        return segments.take(2 * words)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            byte_mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            chunk = uint64_view[self.starts[pending] + offset] & byte_mask
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def merge_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Merge overlapping or adjacent spans; return each text's spans and covered word count."""
        n_starts, n_ends = (
            np.bincount(edge, minlength=len(self) + 1) for edge in (starts, ends)
        )
        covered = np.flatnonzero(np.cumsum(n_starts - n_ends))
        text_idx = self.text_of(covered)
        runs = run_offsets(covered - np.arange(len(covered)), text_idx)
        span_text_idx = text_idx[runs[:-1]]
        span_starts = (covered[runs[:-1]] - self.bounds[span_text_idx]).astype(np.int32)
        span_bounds = [span_starts, span_starts + np.diff(runs).astype(np.int32)]
        spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        list_offsets = lengths_to_offsets(
            np.bincount(span_text_idx, minlength=len(self.counts))
        )
        return to_lists(list_offsets, spans), np.bincount(
            text_idx, minlength=len(self.counts)
        )


class WindowHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word window in constant time."""

    def __init__(self, words: TokenizedTexts):
        powers = np.cumprod(np.full(len(words), _HASH_MULTIPLIER, np.uint64))
        self._undo = np.cumprod(
            np.full(len(words), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.hashes() * powers, out=self._sums[1:])

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._undo[starts]
        )
