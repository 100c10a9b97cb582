import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from corpusmill.llm.decontamination import WuManber, find_benchmark_passages
from corpusmill.llm.words import WindowHasher, TokenizedTexts
from corpusmill.operators.joins import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_benchmark_hits,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def assert_matches_brute_force(spark, rows, items, **options):
    benchmark = create_local_dataframe(spark, items, "item_id long, text string")
    docs = make_documents_df(spark, rows).withColumns(
        {"item_ids": lit(1), "N_HIT": lit("mine")}
    )
    results = find_benchmark_passages(docs, benchmark, **options).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in results]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *brute_force_benchmark_hits(text, items)) for doc_id, text in rows
    )
    assert all(
        sum(end - start for start, end in row.hit_spans) == row.n_hit for row in results
    )
    return sum(row.contaminated for row in results)


def test_detects_reformatted_partial_and_short_items_with_edge_case_rows(spark):
    item = generate_text(1, 30).split()
    items = [
        (9, " ".join(item)),
        (10, " ".join(item[5:20])),
        (2, "Café au-lait"),
        (3, "solo"),
    ]
    items += [(None, "no id here"), (4, None), (5, "?!"), (3, "solo"), (6, "y" * 50)]
    texts = [
        "-- ".join(item).upper(),
        " ".join(item[:9]),
        " ".join(item[:10]),
        " ".join(item[20:]),
    ]
    texts += [
        "café, AU lait!",
        "CAFÉ au lait",
        "solos",
        "solo solo",
        "No id here.",
        "y" * 50,
        "y" * 51,
    ]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(2, 200_000)} {' '.join(item)}"]
    rows = [*enumerate(texts), (None, "solo"), (1, "solo"), (1, "solo")]
    assert assert_matches_brute_force(spark, rows, items) == 11


@pytest.mark.parametrize("shard_bytes", [400, 2**20])
def test_detects_overlapping_patterns_with_small_vocabulary(spark, shard_bytes):
    items = [(n, generate_text(-n, 6 + n % 15, vocabulary=3)) for n in range(1, 30)]
    rows = [(n, generate_text(n + 100, 7 * n, vocabulary=3)) for n in range(60)]
    assert (
        20
        < assert_matches_brute_force(spark, rows, items, shard_bytes=shard_bytes)
        < 60
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a"), (2, None)], [])])
def test_empty_tables(spark, rows, items):
    assert assert_matches_brute_force(spark, rows, items) == 0


def run_pattern_search(pattern, texts):
    patterns = TokenizedTexts(pa.array([pattern]))
    words = TokenizedTexts(pa.array(texts))
    matcher = WuManber(patterns, WindowHasher(patterns), patterns.window_starts(10), 10)
    matches = [
        pos
        for positions, _ in matcher.find(words, WindowHasher(words))
        for pos in positions
    ]
    return matcher.stops(words, WindowHasher(words)), matches


def test_most_positions_are_skipped_and_no_match_spans_two_texts():
    item = generate_text(1, 10).split()
    candidate_positions, matches = run_pattern_search(
        " ".join(item), [" ".join(item[:5]), " ".join(item[5:]), generate_text(2, 9000)]
    )
    assert len(candidate_positions) < 20 and matches == []


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    assert run_pattern_search(
        generate_text(1, 12), [f"{generate_text(2, 40)} {generate_text(1, 10)} end"]
    )[1] == [40]
