"""Byte-level BPE vocabularies, and the test of whether two tokens can stand side by side.

A token sequence is what BPE makes of its bytes exactly if BPE gives back each adjacent pair when
run on that pair alone. Encoding and counting rest on this, and never run merges over a whole text.
Bytes are held as Latin-1 strings, one character each, because pyahocorasick searches strings.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Any

import ahocorasick
import regex

# The split of GPT-2 style tokenizers; merges never cross from one match to the next.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The letters and digits that were added after Unicode 16. ``regex`` knows them, but to ``tiktoken``
# and ``tokenizers`` they are unassigned code points, which split like punctuation.
_RECENT_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_UNASSIGNED = "\uffff"

# Stands for the token before the first.
START = -1


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """The file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the tokenizer folder, or set TOKENIZER_DIR")
    return Path(folder, name)


def make_splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Lists the matches in a text, with the character classes of the tokenizer libraries."""
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("The split pattern may not have capturing groups")
    recent = _any_of(_RECENT_CHARACTERS)

    def split(text: str) -> list[str]:
        if text.isascii() or not recent.search(text):
            # Releasing the interpreter lock for each match would take as long as finding it.
            return compiled.findall(text, concurrent=False)
        matches = compiled.finditer(recent.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    return split


def _any_of(hex_ranges: list[str]) -> re.Pattern:
    """Matches a character of ascending ranges; those below the first cost a single comparison."""
    members = "".join(
        "-".join(chr(int(end, 16)) for end in span.split("-")) for span in hex_ranges
    )
    return re.compile(f"[{members[0]}-\U0010ffff](?<=[{members}])")


@dataclass(frozen=True)
class Vocabulary:
    """Token ``ids`` by spelling. Without ``merges``, a merge ranks as the id of its result."""

    ids: dict[str, int]
    merges: dict[tuple[str, str], int] | None = None
    special: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(chr(byte) not in self.ids for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @staticmethod
    def from_ranks(path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` file, whose lines hold a token in Base64 and its rank."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ids = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        return Vocabulary(ids)

    @staticmethod
    def from_json(path: str | Path) -> Vocabulary:
        """Read a byte-level BPE file of the ``tokenizers`` library."""
        file = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(file):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # These files write the bytes without a visible Latin-1 form as U+0100 and onwards.
        invisible = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        as_bytes = dict(enumerate(invisible, 256))
        special = tuple(token["content"] for token in file["added_tokens"])
        model = file["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return Vocabulary(
            {text.translate(as_bytes): id_ for text, id_ in model["vocab"].items()},
            {
                (a.translate(as_bytes), b.translate(as_bytes)): n
                for n, (a, b) in enumerate(pairs)
            },
            special,
        )

    def rank(self, left: str, right: str) -> float:
        if self.merges is None:
            return self.ids.get(left + right, math.inf)
        return self.merges.get((left, right), math.inf)

    def history(self, token: str) -> list[tuple[float, str, str]]:
        """BPE by its definition on one token's bytes, as its states before and between merges.

        A state is the rank of the next merge, which is infinite in the last, and the outer parts.
        """
        parts, states = list(token), []
        while True:
            ranks = [self.rank(*pair) for pair in pairwise(parts)]
            best = min(ranks, default=math.inf)
            states.append((best, parts[0], parts[-1]))
            if best == math.inf:
                return states
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)


def _is_plain_byte_bpe(file: dict) -> bool:
    model = file["model"]
    split = file.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not file.get("normalizer")
        and not any(map(model.get, options))
        and not any(
            any(map(token.get, token_options)) for token in file["added_tokens"]
        )
    )


class BoundedCache(dict):
    """A cache that computes what it lacks, and starts afresh at about ``max_bytes``."""

    _ENTRY_BYTES = 160

    def __init__(self, compute: Callable[[Any], Any], max_bytes: int = 64 * 2**20):
        super().__init__()
        self._compute = compute
        self._max_bytes = self._room = max_bytes

    def __missing__(self, key: Hashable) -> Any:
        if self._room < 0:
            self.clear()
            self._room = self._max_bytes
        self._room -= self._ENTRY_BYTES + 4 * len(key)
        value = self[key] = self._compute(key)
        return value


class TokenMatcher:
    """A vocabulary made ready in a task.

    ``automaton`` finds all tokens in a string, each as (id, length). ``compatible[left, right]``
    tells whether BPE leaves two ids next to each other; ``left`` may be :data:`START`.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for token, id_ in vocabulary.ids.items():
            self.automaton.add_word(token, (id_, len(token)))
        self.automaton.make_automaton()
        spelling = {id_: token for token, id_ in vocabulary.ids.items()}
        histories = BoundedCache(vocabulary.history)

        def survives(pair: tuple[int, int]) -> bool:
            """Replay the merges of both tokens by rank, and watch for one across their border."""
            right = histories[spelling[pair[1]]]
            is_reached = right[-1][1] == spelling[pair[1]]
            if pair[0] == START or not is_reached:
                return is_reached
            left = histories[spelling[pair[0]]]
            on_left = 0
            on_right = 0
            while True:
                (left_rank, _, last), (right_rank, first, _) = (
                    left[on_left],
                    right[on_right],
                )
                if left_rank > vocabulary.rank(last, first) <= right_rank:
                    return False
                if left_rank == right_rank == math.inf:
                    return True
                if left_rank <= right_rank:
                    on_left += 1
                else:
                    on_right += 1

        self.compatible = BoundedCache(survives)
