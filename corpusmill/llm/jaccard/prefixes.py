"""Adaptive prefix filtering (Wang, Li and Feng, 2012) and exact verification.

Under a global shingle ordering, two sets that meet the threshold share a shingle in their basic
prefixes. Each extra prefix shingle raises the required overlap by one, which prunes candidates but
adds posting lists to scan. Each set uses the prefix length with the lowest estimated cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from corpusmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from corpusmill.llm.jaccard.shingles import estimate_doc_frequencies

# ``ranks`` holds the set's sorted shared shingles; the first ``n_prefix`` form its adaptive prefix.
# ``basic_prefix`` is its minimum-length prefix, and ``commonness`` its mean log document frequency.
PREFIXED_SETS_SCHEMA = "node long, size long, ranks binary, n_prefix int, basic_prefix array<long>, commonness float"


def choose_prefix_length(doc_freqs: np.ndarray, basic: int, max_matches: int) -> int:
    """Return the prefix length that minimizes the estimated index scan and verification cost.

    ``doc_freqs`` are the document frequencies of the set's shared shingles. If the prefix's posting
    lists hold ``n`` entries for other sets, at most ``n / m`` sets can match it ``m`` times.
    """
    n_postings = np.cumsum(doc_freqs[: basic + max_matches - 1] - 1)[basic - 1 :]
    n_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return basic + int(np.argmin(n_postings + n_candidates * len(doc_freqs)))


def build_prefixed_sets(
    sizes: dict[int, int],
    nodes: np.ndarray,
    ranks: np.ndarray,
    threshold: Fraction,
    max_matches: int,
) -> Iterator[dict]:
    """Yield a record for each set in ``sizes`` with enough shared shingles to meet the threshold."""
    order = np.argsort(nodes)
    nodes, ranks = nodes[order], ranks[order]
    for node, size in sizes.items():
        set_ranks = np.sort(
            ranks[nodes.searchsorted(node) : nodes.searchsorted(node, "right")]
        )
        set_ranks = set_ranks[run_start_mask(set_ranks)]
        basic_length = len(set_ranks) - math.ceil(threshold * size) + 1
        if size and basic_length > 0:
            doc_freqs = estimate_doc_frequencies(set_ranks)
            yield {
                "node": node,
                "size": size,
                "ranks": set_ranks.tobytes(),
                "n_prefix": choose_prefix_length(doc_freqs, basic_length, max_matches),
                "basic_prefix": set_ranks[:basic_length],
                "commonness": np.log(doc_freqs).sum() / size,
            }


class Tile:
    """In-memory similarity join over a bounded number of sets.

    Sets flagged with ``probes`` are joined against the rest. With no flags, this is a self-join.
    """

    def __init__(self, sets: pa.Table, threshold: Fraction):
        sets = sets.sort_by([("probes", "ascending"), ("commonness", "descending")])
        self._threshold = threshold
        self._nodes, self._sizes, self._roots, self._n_prefix = (
            sets[name].to_numpy() for name in ("node", "size", "root", "n_prefix")
        )
        n_probes = int(sets["probes"].to_numpy().sum())
        self._n_indexed = len(sets) - n_probes
        self._probes = range(self._n_indexed if n_probes else 1, len(sets))

        packed = sets["ranks"].to_pylist()
        ranks = np.frombuffer(b"".join(packed), np.int64)
        self._n_shared = np.array([len(rank_bytes) // 8 for rank_bytes in packed])
        self._starts = lengths_to_offsets(self._n_shared)[:-1]
        self._prefix_ends = ranks[self._starts + self._n_prefix - 1]
        self._shingles, unique_ranks = pd.factorize(ranks)
        self._marks = np.zeros(len(unique_ranks), bool)

        lengths = self._n_prefix[: self._n_indexed]
        indexed = self._shingles[
            concat_ranges(self._starts[: self._n_indexed], lengths)
        ]
        self._lists = offsets_to_row_indices(lengths_to_offsets(lengths))[
            np.argsort(indexed)
        ]
        self._list_lengths = np.bincount(indexed, minlength=len(unique_ranks))
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def _needed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each pair needs to meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(
            -numerator
            * (self._sizes[probe] + self._sizes[candidates])
            // (numerator + denominator)
        )

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indices of indexed sets before ``probe`` that pass the prefix filter."""
        prefix = self._shingles[self._starts[probe] :][: self._n_prefix[probe]]
        postings = self._lists[
            concat_ranges(self._list_starts[prefix], self._list_lengths[prefix])
        ]
        prefix_overlap = np.bincount(postings)[:probe]
        candidates = np.flatnonzero(prefix_overlap)
        # Any remaining overlap must come after whichever prefix ends first in the global order.
        ends_first = np.where(
            self._prefix_ends[probe] <= self._prefix_ends[candidates], probe, candidates
        )
        max_overlap = (
            prefix_overlap[candidates]
            + self._n_shared[ends_first]
            - self._n_prefix[ends_first]
        )
        size_bound = np.minimum(self._n_shared[candidates], self._n_shared[probe])
        return candidates[
            np.minimum(max_overlap, size_bound) >= self._needed(probe, candidates)
        ]

    def _intersections(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._shingles[self._starts[probe] :][: self._n_shared[probe]]
        lengths = self._n_shared[candidates]
        self._marks[probe_shingles] = True
        in_probe = self._marks[
            self._shingles[concat_ranges(self._starts[candidates], lengths)]
        ]
        self._marks[probe_shingles] = False
        return np.add.reduceat(
            in_probe, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def links(self) -> Iterator[dict]:
        """Yield every pair that meets the threshold, with its Jaccard similarity."""
        for probe in self._probes:
            candidates = self.candidates(probe)
            overlap = self._intersections(probe, candidates)
            is_match = overlap >= self._needed(probe, candidates)
            similarity = overlap / (
                self._sizes[probe] + self._sizes[candidates] - overlap
            )
            for other, jaccard in zip(
                self._nodes[candidates[is_match]], similarity[is_match]
            ):
                low, high = sorted((other, self._nodes[probe]))
                yield {"node": low, "other": high, "jaccard": jaccard}

    def merged_roots(self) -> pa.Table:
        """Merge matching components and return edges from old roots to new roots.

        Already connected pairs skip verification, which does not affect the resulting components.
        """
        roots = self._roots.copy()
        for probe in self._probes:
            candidates, batch_size = self.candidates(probe), 1
            while len(candidates := candidates[roots[candidates] != roots[probe]]):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                matches = batch[
                    self._intersections(probe, batch) >= self._needed(probe, batch)
                ]
                for root in set(roots[matches]):
                    low, high = sorted((root, roots[probe]))
                    roots[roots == high] = low
        changed = roots != self._roots
        return pa.table({"node": self._roots[changed], "root": roots[changed]})
