"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from itertools import combinations

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "x" * 70_000,
    "a b c \x00 \x1f 😀 İ ß",
    "\n\nend\n",
]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Replace randomly chosen words with tokens unique to the seed and edit."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a multi-partition documents DataFrame from (doc_id, text[, lang[, source]]) rows."""
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def sliding_windows(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def expected_deduplicated_words(rows, length):
    """Yield each row's words, excluding windows that also occur in a row with a smaller id."""
    min_doc_ids = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for window in sliding_windows(split_words(text), length):
                min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words, duplicate_positions = split_words(text), set()
        for i, window in enumerate(sliding_windows(words, length)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                duplicate_positions.update(range(i, i + length))
        yield [word for i, word in enumerate(words) if i not in duplicate_positions]


def shingle_set(text, width=5):
    words = split_words(lowercase_ascii(text))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def groups(rows, width=5, percent=75):
    """Yield (doc_id, n_shingles, component_id, group_size) per row using all-pairs Jaccard."""
    sets = [shingle_set(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, sets, components):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), len(component)


def brute_force_benchmark_hits(text, items, length=10):
    """Return (word count, matched word count, sorted matched item ids) by exhaustive search."""

    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(length, len(tokenize(item)))
        item_windows = set(sliding_windows(tokenize(item), size)) if size else set()
        for i, window in enumerate(sliding_windows(words, size)):
            if window in item_windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )
