import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from corpusmill.llm.jaccard.components import connected_components
from corpusmill.llm.jaccard.join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from corpusmill.llm.jaccard.prefixes import choose_prefix_length
from corpusmill.session import temporary_settings
from corpusmill.storage.workspace import scratch_space, stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    groups,
    to_sorted_tuples,
    generate_text,
    shingle_set,
)
from tests.test_scale import find_plan_nodes


def collect_duplicate_groups(spark, rows, **options):
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), JaccardJoin(**options)
    )
    return to_sorted_tuples(
        groups_df.select("doc_id", "n_shingles", "component_id", "group_size").collect()
    )


def test_grouping_handles_duplicates_chains_threshold_and_edge_cases(spark):
    tokens = [f"t{n}" for n in range(400)]
    rows = [
        (n, replace_random_words(generate_text(1, 150), n, n % 7))
        for n in range(100, 250)
    ]
    rows += [(300 + n, " ".join(tokens[10 * n : 10 * n + 100])) for n in range(25)]
    rows += [
        (400, generate_text(2, 104)),
        (401, generate_text(2, 79)),
        (402, generate_text(3, 105)),
        (403, generate_text(3, 79)),
    ]
    rows += [
        (500, "Two  WORDS"),
        (501, "two\nwords"),
        (502, "É"),
        (503, "é"),
        (504, "two words x"),
    ]
    rows += [
        (600, generate_text(4, 60_000)),
        (601, replace_random_words(generate_text(4, 60_000), 1, 900)),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2, 700),
        (None, generate_text(2, 100)),
        (None, "lonely"),
        (None, None),
    ]
    rows += [
        (9, generate_text(5, 60)),
        (9, generate_text(5, 60)),
        (9, generate_text(6, 60)),
        (-(2**62), generate_text(6, 61)),
    ]
    expected = list(groups(rows))
    assert {(401, 75, 400, 3), (403, 75, 403, 1), (324, 96, 300, 25)} <= set(expected)
    assert collect_duplicate_groups(spark, rows) == to_sorted_tuples(expected)


def test_small_block_size_preserves_groups(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(n, rng.randrange(6, 18), vocabulary=17)) for n in range(400)
    ]
    expected = list(groups(rows, width=1, percent=70))
    assert 50 < len({group[2] for group in expected}) < 350
    assert collect_duplicate_groups(
        spark, rows, width=1, threshold=0.7, block_sets=8
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("max_matches", [1, 32])
def test_all_pairs_are_found_at_any_prefix_length(spark, max_matches):
    rows = [(n, generate_text(n, 8 + n % 20, vocabulary=25)) for n in range(200)] + [
        (900, generate_text(0, 8, 25))
    ]
    sets = {doc_id: shingle_set(text, 1) for doc_id, text in rows[:-1]}
    scores = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    join = JaccardJoin(width=1, threshold=0.6, max_matches=max_matches, block_sets=30)
    pairs, membership = find_similar_pairs(make_documents_df(spark, rows), join)
    assert to_sorted_tuples(pairs.collect()) == to_sorted_tuples(
        pair for pair in scores if pair[2] >= 0.6
    )
    assert dict(membership.collect()) == {n: n for n in range(200)} | {900: 0}


def test_prefix_extends_over_rare_shingles_and_stops_before_common_ones():
    frequencies = np.full(100, 2.0)
    assert choose_prefix_length(frequencies, basic=10, max_matches=8) == 17
    assert (
        choose_prefix_length(
            np.append(frequencies[:13], frequencies[13:] * 5000),
            basic=10,
            max_matches=8,
        )
        == 13
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (6, replace_random_words(text, 1, 2)),
        (7, None),
        (8, None),
        (5, "b"),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(1) for name in ("node", "text_hash", "a.b")}
    )
    deduplicated = drop_near_duplicates(stage(docs))
    assert deduplicated.columns == docs.columns
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = find_plan_nodes(deduplicated, "Exchange")
    assert sum("text" in shuffle.schema().fieldNames() for shuffle in shuffles) == 1
    expected = [(5, text), (5, "b"), (7, None), (8, None)]
    assert to_sorted_tuples(
        deduplicated.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_groups(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(901, 900)]
    with scratch_space(spark) as scratch:
        roots = connected_components(
            spark.createDataFrame(edges, "node long, root long"), scratch
        )
        assert dict(roots.collect()) == {n: 0 for n in range(1, 300)} | {901: 900}
