"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

``shingles`` ranks shingles by ascending document frequency, ``prefixes`` selects prefixes and
verifies candidates, ``join`` partitions sets into tasks, and ``components`` computes connected
components of the matching pairs.
"""
