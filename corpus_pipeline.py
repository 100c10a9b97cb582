"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage consumes the output of the previous one, and all but the last preserve their input
columns. Null and empty texts are dropped in the first stage, and duplicate rows in the second;
later stages pass them through when run standalone. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, when

from corpusmill.llm.decontamination import find_benchmark_passages
from corpusmill.llm.jaccard.join import drop_near_duplicates
from corpusmill.llm.jobs import ENCODING_TOKENIZER
from corpusmill.llm.quality import drop_low_quality
from corpusmill.llm.substrings import remove_repeated_passages
from corpusmill.llm.tokens.encoding import round_trip
from corpusmill.llm.tokens.vocabulary import Vocabulary, tokenizer_file
from corpusmill.sources.tables import read_table
from corpusmill.storage.workspace import stage_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and entire sources that mostly consist of them."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents emptied as a result.

    ``n_chars``, if present, is recomputed for modified documents.
    """
    deduped = remove_repeated_passages(_pack_passthrough_columns(docs))
    changed = col("n_removed") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(changed, length).otherwise(col("rest.n_chars"))
        deduped = deduped.withColumn("rest", col("rest").withField("n_chars", n_chars))
    return _restore_columns(
        deduped.filter(~changed | (col("n_removed") < col("n_words"))), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    flagged = find_benchmark_passages(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute SHA-256 digests of its token ids and decoded bytes."""
    encoded = round_trip(
        docs, Vocabulary.from_ranks(tokenizer_file(ENCODING_TOKENIZER))
    )
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", "ids_sha256", digest, "token_ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging data as Parquet on shared storage."""

    def run_stage(stage_fn: Stage, docs: DataFrame) -> DataFrame:
        return stage_fn(spark, docs, sf_dir)

    steps = [partial(run_stage, stage_fn) for _, stage_fn in STAGES]
    return stage_steps(read_table(spark, sf_dir, "documents"), steps)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into a ``rest`` struct so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _restore_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack ``rest`` into the original columns of ``docs``, taking ``text`` from ``packed``."""
    rest = col("rest")
    columns = (
        name if name == "text" else rest[name].alias(name) for name in docs.columns
    )
    return packed.select(*columns)
