"""Byte-level BPE encoding (greedy longest match with backtracking) and decoding.

At each position, the encoder picks the longest token that is compatible with the previous token,
and backtracks if there is none. Every prefix has exactly one encoding, so dead-end positions are
never revisited and the running time is linear in the text length.
"""

from __future__ import annotations

import hashlib
import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from corpusmill.llm.arrays import lengths_to_offsets, to_lists
from corpusmill.llm.batches import BatchTransform, with_computed_columns
from corpusmill.llm.tokens.vocabulary import (
    SPLIT_PATTERN,
    START,
    BoundedCache,
    TokenMatcher,
    Vocabulary,
    make_splitter,
)

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, ids_sha256 string"


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Pre-tokenize each full ``text`` with ``pattern`` and encode it without special tokens.

    Returns all rows, including duplicates, with ``token_ids``, ``n_tokens`` and ``ids_sha256`` (a
    checksum of the ids as little-endian 32-bit integers). Existing columns with these names are
    overwritten. Null text is treated as empty and has no tokens. Does not shuffle.
    """
    return with_computed_columns(
        docs,
        ["text"],
        lambda: _make_batch_encoder(vocabulary, pattern),
        _ENCODED_SCHEMA,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes in ``decoded``; null for a null list or a null or unknown id."""
    decode_table = _build_decode_table(vocabulary)

    @arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode(decode_table, token_ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through the Python worker."""

    def encode_and_decode(
        encoder: BatchTransform, decode_table: pa.Array, batch: pa.RecordBatch
    ) -> dict:
        encoded = encoder(batch)
        return {**encoded, "decoded": _decode(decode_table, encoded["token_ids"])}

    return with_computed_columns(
        docs,
        ["text"],
        lambda: partial(
            encode_and_decode,
            _make_batch_encoder(vocabulary, pattern),
            _build_decode_table(vocabulary),
        ),
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


class BacktrackingEncoder:
    """Encodes one pre-tokenized piece of text at a time."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        # With a rank file, a piece that equals a token maps to it, even if no merges produce it.
        self._whole = ids if vocabulary.merges is None else {}
        self._matcher = TokenMatcher(vocabulary)
        self._shorter = {}
        for token, id_ in ids.items():
            length = len(token) - 1
            while length > 0 and token[:length] not in ids:
                length -= 1
            if length > 0:
                self._shorter[id_] = ids[token[:length]], length

    def encode(self, piece: str) -> list[int]:
        data = piece.encode().decode("latin-1")
        if not data:
            return []
        if data in self._whole:
            return [self._whole[data]]
        longest_match = [None] * len(data)
        for end_idx, match in self._matcher.automaton.iter(data):
            longest_match[end_idx + 1 - match[1]] = match

        compatible = self._matcher.compatible
        longest_prefix = self._shorter
        tokens = [START]
        lengths = []
        dead_ends = set()
        pos = 0
        token, length = longest_match[0]
        while True:
            if pos + length not in dead_ends and compatible[tokens[-1], token]:
                tokens.append(token)
                lengths.append(length)
                pos += length
                if pos == len(data):
                    return tokens[1:]
                token, length = longest_match[pos]
            elif length > 1:
                token, length = longest_prefix[token]
            else:
                dead_ends.add(pos)
                token, length = tokens.pop(), lengths.pop()
                pos -= length


def _make_batch_encoder(vocabulary: Vocabulary, pattern: str) -> BatchTransform:
    encoder = BacktrackingEncoder(vocabulary)
    split = make_splitter(pattern)

    def encode_and_pack(piece: str) -> bytes:
        ids = encoder.encode(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    cache = BoundedCache(encode_and_pack)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].fill_null("").to_pylist()
        packed = [b"".join(map(cache.__getitem__, split(text))) for text in texts]
        counts = np.array([len(ids) // 4 for ids in packed])
        return {
            "token_ids": to_lists(
                lengths_to_offsets(counts), np.frombuffer(b"".join(packed), "<i4")
            ),
            "n_tokens": counts,
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in packed],
        }

    return encode_batch


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build an array of token bytes indexed by id, with nulls for unused ids."""
    bytes_by_id = {
        id_: token.encode("latin-1") for token, id_ in vocabulary.ids.items()
    }
    return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary())


def _decode(decode_table: pa.Array, token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(decode_table)))
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    tokens = to_lists(offsets, decode_table.take(pc.if_else(in_range, ids, None)))
    return pc.if_else(token_ids.is_valid(), pc.binary_join(tokens, b""), None)
