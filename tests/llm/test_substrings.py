import random

import pytest
from pyspark.sql.functions import lit

from corpusmill.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    expected_deduplicated_words,
    generate_text,
    split_words,
)


def assert_matches_brute_force(spark, rows, window=50, **options):
    deduplicated_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window, **options
    ).collect()
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            retained_words,
        )
        for (doc_id, text), retained_words in zip(
            rows, expected_deduplicated_words(rows, window)
        )
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    return sum(row.n_removed for row in deduplicated_rows)


def test_handles_repeated_passages_duplicates_and_edge_case_rows(spark):
    passage = generate_text(1, 80)
    long_text = generate_text(2, 400_000)
    rows = [
        (n, f"{generate_text(n, n)} {passage}\n{generate_text(-n, 30)}")
        for n in range(10, 40)
    ]
    rows += [
        (n, replace_random_words(generate_text(3, 400), n, n % 7))
        for n in range(40, 60)
    ]
    rows += [(60 + n, " ".join(passage.split()[5 : 5 + n])) for n in (49, 50, 51)]
    rows += [
        (200, "la " * 300),
        (201, "la " * 49),
        (202, "x " + "la " * 60),
        (203, passage.upper()),
    ]
    rows += [
        (300, long_text),
        (301, replace_random_words(long_text, 4, 500)),
        *enumerate(EDGE_CASE_TEXTS * 2, 400),
    ]
    rows += [
        (None, passage),
        (-(2**62), generate_text(5, 60)),
        (2**62, generate_text(5, 70)),
    ]
    rows += [
        (7, generate_text(6, 90)),
        (7, generate_text(6, 90)),
        (7, generate_text(6, 55)),
        (8, generate_text(6, 70)),
        (8, "other"),
    ]
    assert assert_matches_brute_force(spark, rows) > 300_000


@pytest.mark.parametrize("window, levels", [(1, 3), (2, 2), (9, 1), (11, 4), (16, 5)])
def test_finds_all_repeats_with_small_vocabulary_across_levels(spark, window, levels):
    rng = random.Random(window)
    rows = [
        (rng.randrange(150), generate_text(n, rng.randrange(90), vocabulary=2))
        for n in range(120)
    ]
    assert assert_matches_brute_force(spark, rows, window, levels=levels) > 0


def test_preserves_whitespace_outside_removed_spans_and_overwrites_output_columns(
    spark,
):
    rows = [
        (1, "a b c a b c"),
        (2, " x\ty\n\na  b\nc z \n"),
        (3, "q\na b c\n"),
        (4, None),
    ]
    conflicting_columns = ("starts", "text_hash", "first_word", "N_WORDS", "odd.name")
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in conflicting_columns}
    )
    deduplicated_rows = (
        remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduplicated_rows] == [
        "a b c a b c",
        " x\ty\n\nz \n",
        "q",
        None,
    ]
    assert [list(map(tuple, row.removed_spans)) for row in deduplicated_rows] == [
        [],
        [(2, 5)],
        [(1, 4)],
        [],
    ]
    assert (
        deduplicated_rows[1].starts,
        deduplicated_rows[1]["odd.name"],
        deduplicated_rows[1].n_words,
    ) == ("mine", "mine", 6)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 200)), (2, generate_text(2, 200))]]
)
def test_doubling_terminates_when_no_candidates_remain(spark, rows):
    assert assert_matches_brute_force(spark, rows) == 0
