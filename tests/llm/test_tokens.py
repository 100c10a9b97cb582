import hashlib
import struct
import sys
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from corpusmill.llm.jobs import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from corpusmill.llm.tokens.counting import (
    PrefixCounter,
    count_tokens,
    truncate_to_budget,
)
from corpusmill.llm.tokens.encoding import (
    BacktrackingEncoder,
    decode,
    encode,
    round_trip,
)
from corpusmill.llm.tokens.vocabulary import (
    SPLIT_PATTERN,
    BoundedCache,
    Vocabulary,
    make_splitter,
    tokenizer_file,
)
from corpusmill.operators.joins import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "'",
    "'re",
    "'ll",
    "ve",
    "s",
    "the",
    "aaa",
]
FRAGMENTS += ["12", "é", "世界", "😀", "<|endoftext|>", "<|", "!", "====", "tion", "́"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "They're  here,\n\n\nwe'll <|endoftext|>see ",
    " " * 5000,
    generate_text(1, 100_000),
]


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.from_ranks(tokenizer_file(ENCODING_TOKENIZER))


@pytest.fixture(scope="module")
def merges():
    return Vocabulary.from_json(tokenizer_file(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_encoding(ranks):
    mergeable_ranks = {
        token.encode("latin-1"): rank for token, rank in ranks.ids.items()
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=mergeable_ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(COUNTING_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_prefix_counts_match_huggingface_tokenizer(merges, library_count):
    counter = PrefixCounter(merges)

    @given(EDGE_CASE_TEXT_STRATEGY)
    @settings(max_examples=1500, deadline=None, database=None)
    def check_prefix_counts(text):
        expected = [library_count(text[:end]) for end in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == expected

    check_prefix_counts()


def test_backtracking_encoder_matches_tiktoken(ranks, library_encoding):
    encoder = BacktrackingEncoder(ranks)

    @given(st.text("aeinrstéñ世", max_size=40) | st.text("=-.*", max_size=200))
    @settings(max_examples=1500, deadline=None, database=None)
    def check_encoding(piece):
        assert encoder.encode(piece) == library_encoding.encode_ordinary(piece)

    check_encoding()


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference_encoding = tiktoken.Encoding(
        "bytes",
        pat_str=character_class,
        mergeable_ranks=single_byte_ranks,
        special_tokens={},
    )
    expected_chars = reference_encoding.decode(
        reference_encoding.encode_ordinary(all_chars)
    )
    assert set(make_splitter(character_class)(all_chars)) ^ set(expected_chars) == set()


def test_splitting_of_recent_unicode_characters_matches_reference_tokenizers(
    ranks, merges, library_encoding, library_count
):
    unassigned_chars = (
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) == "Cn"
    )
    counter = PrefixCounter(merges)
    encoder = BacktrackingEncoder(ranks)
    split = make_splitter()
    for character in regex.findall(r"[\p{L}\p{N}]", "".join(unassigned_chars)):
        text = f"a{character}'s 1{character}'re"
        assert counter.prefix_counts(text)[-1] == library_count(text)
        ids = [id_ for piece in split(text) for id_ in encoder.encode(piece)]
        assert ids == library_encoding.encode_ordinary(text)


def test_encode_decode_round_trip(spark, ranks, library_encoding):
    docs_df = make_documents_df(
        spark, [*enumerate(TEXTS), (None, "twice"), (None, "twice")]
    )
    docs_df = docs_df.withColumn("n_tokens", lit("mine")).coalesce(1)
    for result_df in (
        round_trip(docs_df, ranks),
        decode(encode(docs_df, ranks), ranks),
    ):
        rows = result_df.collect()
        assert len(rows) == len(TEXTS) + 2
        for row in rows:
            ids = library_encoding.encode_ordinary(row.text or "")
            assert (row.token_ids, row.n_tokens) == (ids, len(ids))
            assert (
                row.ids_sha256
                == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
            )
            assert row.decoded == (row.text or "").encode()


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [[0, 1], None, [0, 10**6], [-1], [None], []]
    tokens_df = create_local_dataframe(
        spark, [(ids,) for ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode(tokens_df, ranks).collect()] == [
        b'!"',
        *[None] * 4,
        b"",
    ]


def test_counts_tokens_and_truncates_to_budget(spark, merges, library_count):
    docs_df = make_documents_df(
        spark, [*enumerate(TEXTS), (None, "a b c d e")]
    ).withColumn("n_bytes", lit("x"))
    counts_df = count_tokens(docs_df, merges, limit=5, keep_prefixes=True)
    truncated_col = truncate_to_budget(col("text"), col("prefix_tokens"), 5)
    for row in (
        counts_df.withColumn("cut", truncated_col).drop("prefix_tokens").collect()
    ):
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), library_count(text))
        assert row.over_limit == (row.n_tokens > 5)
        assert (row.cut or "") == text[: row.fit_chars]
        assert library_count(row.cut) == row.fit_tokens <= 5
        assert not row.over_limit or library_count(text[: row.fit_chars + 1]) > 5


def test_empty_input_returns_no_rows(spark, ranks, merges):
    docs_df = make_documents_df(spark, [])
    assert (
        count_tokens(docs_df, merges).collect()
        == round_trip(docs_df, ranks).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(tokenizer_file("word_bpe_49k.json"))


def test_cache_size_is_bounded():
    cache = BoundedCache(str.upper, max_bytes=2000)
    assert [cache[f"k{n}"] for n in range(500)] == [f"K{n}" for n in range(500)]
    assert len(cache) < 15
