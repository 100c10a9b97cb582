"""Block feature extraction: tag path, hashed bag of words, size and position in the page."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corpusmill.llm.arrays import offsets_to_row_indices
from corpusmill.llm.pages.blocks import BLOCK_TAGS, Element, Page
from corpusmill.llm.pages.markup import CONTENT, CUES, collect_cues
from corpusmill.llm.words import TokenizedTexts

# A tag path is encoded as a bitmask with one bit for each of these features.
_PATH_FEATURES = [
    *((relation, tag) for relation in ("own", "parent", "above") for tag in sorted(BLOCK_TAGS)),
    *((relation, cue) for relation in ("within", "nearest") for cue in (*CUES, "furniture")),
]
_PATH_FEATURE_BITS = {feature: 1 << i for i, feature in enumerate(_PATH_FEATURES)}
_PATH_BYTES = -(-len(_PATH_FEATURES) // 8)

_WORD_BUCKETS = 128
_GROUP_LEVELS = 3
_N_NUMERIC_FEATURES = 8 + 7 * _GROUP_LEVELS

N_FEATURES = 8 * _PATH_BYTES + _WORD_BUCKETS + _N_NUMERIC_FEATURES


class BlockFeatures(NamedTuple):
    """Compact block features, which :func:`vectors` expands into a dense vector."""

    text: str
    path: int
    measures: tuple[float, ...]


class _ElementContext(NamedTuple):
    """An element's DOM context: its nearest block element, ancestor tags and exact path ID.

    ``groups`` holds the nearest enclosing elements that span successively more blocks.
    """

    box: Element
    above: int
    steps: int
    route: int
    groups: tuple[Element, ...]


def _build_element_contexts(page: Page) -> dict[Element, _ElementContext]:
    root, path_ids = page.elements[0], {}
    contexts = {root: _ElementContext(root, 0, _PATH_FEATURE_BITS["own", root.tag], -1, (root,) * _GROUP_LEVELS)}
    for element in page.elements[1:]:
        ctx = parent_ctx = contexts[element.parent]
        if element.tag in BLOCK_TAGS:
            groups = parent_ctx.groups
            if 1 < element.last - element.first < groups[0].last - groups[0].first:
                groups = (element, *groups[:-1])
            ancestor_mask = parent_ctx.above | _PATH_FEATURE_BITS["above", parent_ctx.box.tag]
            path_mask = ancestor_mask | _PATH_FEATURE_BITS["parent", parent_ctx.box.tag] | _PATH_FEATURE_BITS["own", element.tag]
            path_id = path_ids.setdefault((parent_ctx.route, element.tag, element.names), len(path_ids))
            ctx = _ElementContext(element, ancestor_mask, path_mask, path_id, groups)
        contexts[element] = ctx
    return contexts


def _encode_cues(cues: tuple[str, ...]) -> int:
    mask = 0
    for relation, relation_cues in (("within", cues), ("nearest", cues[-1:])):
        for cue in relation_cues:
            mask |= _PATH_FEATURE_BITS[relation, cue] | (0 if cue in CONTENT else _PATH_FEATURE_BITS[relation, "furniture"])
    return mask


def extract_block_features(page: Page) -> list[BlockFeatures]:
    """Return the features of each block in document order."""
    blocks, contexts, cues_by_element = page.blocks, _build_element_contexts(page), collect_cues(page)
    if not blocks:
        return []
    cue_masks = {cues: _encode_cues(cues) for cues in set(cues_by_element.values())}
    block_contexts = [contexts[block.element] for block in blocks]
    cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
    cum_link_chars = [0, *accumulate(block.link_chars for block in blocks)]
    cum_titles = [0, *accumulate(ctx.box.tag == "h1" for ctx in block_contexts)]
    chars_by_path, chars_by_group = Counter(), Counter()
    for block, ctx in zip(blocks, block_contexts):
        chars_by_path[ctx.route] += len(block.text) - block.link_chars
        chars_by_group[ctx.groups[0]] += len(block.text) - block.link_chars
    max_path_chars, max_group_chars = max(*chars_by_path.values(), 1), max(*chars_by_group.values(), 1)

    def compute_group_features(group: Element) -> tuple[float, ...]:
        n_chars = cum_chars[group.last] - cum_chars[group.first]
        return (
            n_chars / cum_chars[-1],
            (cum_link_chars[group.last] - cum_link_chars[group.first]) / n_chars,
            math.log(group.last - group.first) / 3,
            cum_titles[group.last] > cum_titles[group.first],
            chars_by_group[group] / max_group_chars,
        )

    group_features = {group: compute_group_features(group) for group in {g for c in block_contexts for g in c.groups}}
    block_features = []
    for i, (block, ctx) in enumerate(zip(blocks, block_contexts)):
        n_chars = len(block.text)
        numeric_features = [
            math.log(n_chars) / 3 - 1,
            block.link_chars / n_chars,
            block.text[-1] in ".!?…。",
            n_chars / cum_chars[-1],
            cum_chars[i] / cum_chars[-1],
            cum_titles[i] > 0,
            chars_by_path[ctx.route] / max_path_chars,
            chars_by_path[ctx.route] / cum_chars[-1],
        ]
        for group in ctx.groups:
            numeric_features += *group_features[group], i == group.first, i + 1 == group.last
        path_mask = ctx.steps | cue_masks[cues_by_element[block.element]]
        block_features.append(BlockFeatures(block.text, path_mask, tuple(numeric_features)))
    return block_features


def vectors(blocks: Sequence[BlockFeatures]) -> np.ndarray:
    """Return a feature matrix with one row per block and :data:`N_FEATURES` columns."""
    texts, path_masks, numeric_features = zip(*blocks)
    packed_masks = np.frombuffer(b"".join(mask.to_bytes(_PATH_BYTES) for mask in path_masks), np.uint8)
    words = TokenizedTexts(pa.array(texts), lower=True)
    flat_indices = offsets_to_row_indices(words.bounds) * _WORD_BUCKETS + (words.hashes() % _WORD_BUCKETS).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(len(blocks), -1)
    term_freqs = counts / (words.counts[:, None] + 4)
    # Clip numeric features so that very large pages stay within the range seen in training.
    parts = np.unpackbits(packed_masks).reshape(len(blocks), -1), term_freqs, np.minimum(numeric_features, 1.5)
    return np.hstack(parts, dtype=np.float32)
