"""Train the block labeller and use it to extract the main text from web pages."""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, octet_length, xxhash64

from corpusmill.llm.arrays import lengths_to_offsets
from corpusmill.llm.batches import with_computed_columns
from corpusmill.llm.pages import lstm
from corpusmill.llm.pages.blocks import Page
from corpusmill.llm.pages.features import extract_block_features, vectors
from corpusmill.llm.pages.layouts import generate_labelled_page
from corpusmill.llm.pages.markup import infer_labels_from_markup

_VECTOR_BATCH_SIZE = 4096

# Fallback text for synthetic layouts when none of the sampled pages contain text.
_PLACEHOLDER = (
    "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor"
)


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 250,
    max_page_bytes: int = 200_000,
    max_page_blocks: int = 400,
    n_layouts: int = 2000,
    n_steps: int = 400,
) -> lstm.Weights:
    """Train the labeller on a bounded sample of the ``html`` column, without manual labels.

    Samples at most ``sample_pages`` pages by hash, subject to the byte and block limits. Pages
    whose markup identifies the article are labelled from that markup. Text from all sampled pages
    is also used to generate ``n_layouts`` synthetic pages. The limits apply only to training;
    extraction processes every page in full.
    """
    stride = max(1, pages.count() // (4 * sample_pages))
    html_hash = xxhash64("html")
    eligible_df = pages.filter(
        (octet_length("html") <= max_page_bytes) & (html_hash % stride == 0)
    )
    sample_df = (
        eligible_df.select("html").distinct().orderBy(html_hash).limit(sample_pages)
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_pages = map(Page, sorted(batch["sample"][0].as_py()))
            training_pages = [
                page for page in parsed_pages if len(page.blocks) <= max_page_blocks
            ]
            buffer = io.BytesIO()
            np.savez(buffer, **train_on_pages(training_pages, n_layouts, n_steps))
            yield pa.record_batch({"weights": [buffer.getvalue()]})

    weights_df = sample_df.agg(collect_list("html").alias("sample")).mapInArrow(
        fit, "weights binary"
    )
    return dict(np.load(io.BytesIO(weights_df.collect()[0].weights)))


def train_on_pages(pages: list[Page], n_layouts: int, n_steps: int) -> lstm.Weights:
    texts = [block.text for page in pages for block in page.blocks] or [_PLACEHOLDER]
    markup_examples = ((page, infer_labels_from_markup(page)) for page in pages)
    synthetic_examples = (
        generate_labelled_page(texts, seed) for seed in range(n_layouts)
    )
    examples = [
        (vectors(extract_block_features(page)).astype(np.float16), np.array(labels))
        for page, labels in chain(markup_examples, synthetic_examples)
        if labels
    ]
    return lstm.train(*zip(*examples), n_steps)


def extract_main_text(pages: DataFrame, weights: lstm.Weights) -> DataFrame:
    """Extract the blocks classified as main content from each row's full ``html``.

    Scripts, styles, comments, controls and hidden elements are excluded. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Returns all rows, including duplicates, with ``text``, ``n_chars``, ``n_blocks`` and ``n_kept``,
    overwriting existing columns with these names. Null, empty or textless pages produce an empty
    string. No shuffle is required, and the weights have a fixed size of about 120 KB.
    """
    schema = "text string, n_chars long, n_blocks long, n_kept long"
    html_col = col("html").alias("text")
    return with_computed_columns(
        pages, [html_col], lambda: partial(extract_main_text_batch, weights), schema
    )


def extract_main_text_batch(weights: lstm.Weights, batch: pa.RecordBatch) -> dict:
    pages = [
        extract_block_features(Page(source or ""))
        for source in batch["text"].to_pylist()
    ]
    blocks = list(chain.from_iterable(pages))
    block_counts = np.array(list(map(len, pages)))
    is_main = []
    if blocks:
        starts = range(0, len(blocks), _VECTOR_BATCH_SIZE)
        chunks = (blocks[start : start + _VECTOR_BATCH_SIZE] for start in starts)
        embeddings = np.concatenate(
            [lstm.embed(weights, vectors(chunk)) for chunk in chunks]
        )
        is_main = (lstm.probabilities(weights, embeddings, block_counts) > 0.5).tolist()
    main_block_texts = [
        [block.text for block in compress(blocks[start:end], is_main[start:end])]
        for start, end in pairwise(lengths_to_offsets(block_counts))
    ]
    texts = list(map("\n".join, main_block_texts))
    return {
        "text": texts,
        "n_chars": list(map(len, texts)),
        "n_blocks": block_counts,
        "n_kept": list(map(len, main_block_texts)),
    }
