"""Compute exact token counts for every prefix of a text using dynamic programming.

Of the tokens that end at a position, exactly one is compatible with the last token of the preceding
prefix. This determines the last token of every prefix, whose count is the preceding prefix's count
plus one. Truncating a text to any token budget then only requires a lookup.
"""

from __future__ import annotations

from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, left, reverse, size, transform, when

from corpusmill.llm.batches import BatchTransform, with_computed_columns
from corpusmill.llm.tokens.vocabulary import (
    START,
    BoundedCache,
    TokenMatcher,
    Vocabulary,
    make_splitter,
)

# A prefix ending in one of these matches is pre-tokenized differently from the full text: a
# whitespace run keeps its last character, and a partial contraction no longer matches as one.
_UNSTABLE_SPLIT_PATTERN = r"\s{2,}|'(?:[rv](?=e)|l(?=l))"

_COUNTS_SCHEMA = (
    "n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 512,
    keep_prefixes: bool = False,
) -> DataFrame:
    """Count the tokens in each full ``text`` and find its longest prefix within ``limit``.

    Returns all rows, including duplicates, with ``n_bytes``, ``n_tokens``, ``over_limit``, and the
    prefix length in code points (``fit_chars``) and tokens (``fit_tokens``). ``keep_prefixes`` adds
    ``prefix_tokens``, where entry ``k`` is the token count of the first ``k`` code points, for
    truncating to other budgets later. Existing columns with these names are overwritten. Null text
    is treated as empty, and each special token counts as one token. Does not shuffle.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")

    def make_batch_counter() -> BatchTransform:
        counter = PrefixCounter(vocabulary)

        def count_batch(batch: pa.RecordBatch) -> dict:
            texts = batch["text"].fill_null("")
            prefix_counts = [counter.prefix_counts(text) for text in texts.to_pylist()]
            totals = np.array([counts[-1] for counts in prefix_counts])
            fit_chars = [
                np.flatnonzero(counts <= limit)[-1] for counts in prefix_counts
            ]
            return {
                "n_bytes": pc.binary_length(texts),
                "n_tokens": totals,
                "over_limit": totals > limit,
                "fit_chars": fit_chars,
                "fit_tokens": [
                    counts[length] for counts, length in zip(prefix_counts, fit_chars)
                ],
                "prefix_tokens": prefix_counts,
            }

        return count_batch

    schema = (
        f"{_COUNTS_SCHEMA}, prefix_tokens array<int>"
        if keep_prefixes
        else _COUNTS_SCHEMA
    )
    return with_computed_columns(docs, ["text"], make_batch_counter, schema)


def truncate_to_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of ``text`` within ``budget`` tokens, using precomputed counts.

    Completing a word can lower the token count, so the search runs backwards from the end.
    """
    within_budget = transform(reverse(prefix_tokens), lambda count: count <= budget)
    pos_from_end = array_position(within_budget, True)
    return when(
        pos_from_end > 0, left(text, (size(prefix_tokens) - pos_from_end).cast("int"))
    )


class PrefixCounter:
    """Counts the tokens in every prefix of a text, as if each prefix were encoded separately."""

    def __init__(self, vocabulary: Vocabulary):
        matcher = TokenMatcher(vocabulary)
        self._steps = BoundedCache(lambda piece: _token_count_deltas(matcher, piece))
        self._split = make_splitter()
        self._splits_differently = regex.compile(_UNSTABLE_SPLIT_PATTERN)
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return ``len(text) + 1`` token counts, from the empty prefix to the full text."""
        counts = np.zeros(len(text) + 1, np.int32)
        pos = 0
        for match in self._special.finditer(text):
            # An incomplete special token is tokenized as ordinary text.
            start, end = match.span()
            counts[pos:end] = counts[pos] + self._ordinary_counts(text[pos : end - 1])
            counts[end], pos = counts[start] + 1, end
        counts[pos:] = counts[pos] + self._ordinary_counts(text[pos:])
        return counts

    def _piece_steps(self, text: str) -> np.ndarray:
        deltas = b"".join(map(self._steps.__getitem__, self._split(text)))
        return np.frombuffer(deltas, np.int16)

    def _ordinary_counts(self, text: str) -> np.ndarray:
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(self._piece_steps(text), dtype=np.int32, out=counts[1:])
        for match in self._splits_differently.finditer(text):
            start, end = match.span()
            if match[0][0] == "'":
                counts[end] = counts[end - 1] + 1
            else:
                counts[end] = counts[start] + self._piece_steps(match[0]).sum()
        return counts


def _token_count_deltas(matcher: TokenMatcher, piece: str) -> bytes:
    """Return the token count delta at each code point of a piece, packed as 16-bit integers."""
    data = piece.encode().decode("latin-1")
    last_token = [START] + [None] * len(data)
    counts = [0] * (len(data) + 1)
    compatible = matcher.compatible
    for end, (token, length) in matcher.automaton.iter(data):
        end += 1
        if last_token[end] is None and compatible[last_token[end - length], token]:
            last_token[end] = token
            counts[end] = counts[end - length] + 1
    if len(data) > len(piece):
        counts = [
            count
            for count, byte in zip(counts, data + " ")
            if not "\x80" <= byte <= "\xbf"
        ]
    return array("h", [curr - prev for prev, curr in pairwise(counts)]).tobytes()
