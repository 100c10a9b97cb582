"""Jobs that run each operator on a full table in a data directory, replacing texts with digests.

The digests allow comparing two runs, or two versions of a corpus, without storing the full text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from corpusmill.llm import chat
from corpusmill.llm.decontamination import find_benchmark_passages
from corpusmill.llm.jaccard.join import find_near_duplicate_groups
from corpusmill.llm.language import fit_language_model, identify_languages
from corpusmill.llm.pages.extraction import extract_main_text, fit_block_labeller
from corpusmill.llm.quality import apply_host_rules, measure_documents
from corpusmill.llm.substrings import remove_repeated_passages
from corpusmill.llm.tokens.counting import count_tokens
from corpusmill.llm.tokens.encoding import round_trip
from corpusmill.llm.tokens.vocabulary import Vocabulary, tokenizer_file
from corpusmill.llm.urls import build_index, apply_url_rules
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.sources.tables import read_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"

# Default URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and count removed words per document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = regexp_replace(
        regexp_replace("text", r"[\x09-\x0D]", " "), "  +", " "
    )
    digest = sha2(coalesce(trim(normalized_text), lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and find its truncation point for a 512-token context."""
    vocabulary = Vocabulary.from_json(tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag whether each document and its source pass the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = apply_host_rules(measure_documents(docs).drop("text"))
    return verdicts.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_rate", "host_rejected"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, defaulting to allow."""
    index = build_index(
        create_local_dataframe(spark, rules, "host string, path string, verdict string")
    )
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), index)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-gram matches with benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def compute_chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and training target text parsed from the result."""
    conversations = chat.merge_conversation_parts(
        chat.format_conversations(turns, template)
    )
    formatted = chat.formatted_text(col("segments"))
    parsed = conversations.withColumns(
        {
            "turns": template.read_turns(formatted),
            "trained": chat.trained_text(col("segments"), template),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on a 75% split and predict the language of every document."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = identify_languages(docs, fit_language_model(docs.filter(fold != 2)))
    predicted_lang = col("nearest").alias("lang_pred")
    return predictions.select("doc_id", "held_out", predicted_lang, "score", "rejected")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(
        tokenizer_file(ENCODING_TOKENIZER, tokenizer_dir)
    )
    round_tripped = round_trip(read_table(spark, data_dir, "documents"), vocabulary)
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return round_tripped.select("doc_id", "n_tokens", "ids_sha256", digest)
