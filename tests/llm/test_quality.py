import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpusmill.llm.quality import (
    apply_host_rules,
    drop_low_quality,
    evaluate_hosts,
    measure_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    sliding_windows,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(trigrams := sliding_windows(words, 3))
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_implementation(spark):
    half_repeated = " ".join(
        [generate_text(1, 25), generate_text(2, 50), generate_text(1, 25)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx \nx\r\n<#>",
        "ab c d a bc d",
        half_repeated,
    ]
    texts += [
        half_repeated.replace(generate_text(2, 50), generate_text(2, 49)),
        generate_text(3, 49),
        generate_text(3, 50),
    ]
    # The long text has enough distinct trigrams to cause 32-bit hash collisions.
    texts += [
        generate_text(4, 300_000),
        *(generate_text(n, 5 * n, vocabulary=6) for n in range(40)),
    ]
    metrics_df = measure_documents(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", *METRIC_COLUMNS
    )
    expected = [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, metrics_df.collect())) == expected
    assert [row[-1] for row in expected[11:15]] == [False, True, True, False]


@pytest.fixture(scope="module")
def sites(spark):
    counts_by_source = {f"site{n}.example": (n % 5, 20) for n in range(30)}
    counts_by_source |= {
        "https://WWW.Spam.example/a?b": (36, 40),
        "unlucky.example": (2, 3),
        None: (30, 31),
    }
    rows = [
        ("short" if n < n_failed else generate_text(n, 60), "en", source)
        for source, (n_failed, n_docs) in counts_by_source.items()
        for n in range(n_docs)
    ]
    return make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_shrinkage_is_strongest_for_small_hosts_and_only_spam_host_is_rejected(sites):
    hosts = {
        row.domain: row for row in evaluate_hosts(measure_documents(sites)).collect()
    }
    assert [domain for domain, host in hosts.items() if host.host_rejected] == [
        "spam.example"
    ]
    assert 0.75 < hosts["spam.example"].host_rate < 36 / 40
    assert 0.15 < hosts["unlucky.example"].host_rate < 0.4
    assert 0 < hosts["site0.example"].host_rate < 0.05


def test_excludes_passing_documents_from_rejected_hosts(sites):
    rows = apply_host_rules(measure_documents(sites)).collect()
    excluded_counts = Counter(
        row.source for row in rows if not row.kept and not row.base_failed
    )
    assert excluded_counts == {"https://WWW.Spam.example/a?b": 4}
    assert not any(row.kept and row.base_failed for row in rows)


def test_filter_preserves_null_and_duplicate_ids_and_conflicting_columns(spark):
    valid_text = generate_text(1, 60)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "bad"),
        (None, valid_text),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("kept", "n_words")}
    )
    filtered_rows = (
        drop_low_quality(docs_df).select("doc_id", "text", "kept", "n_words").collect()
    )
    assert to_sorted_tuples(filtered_rows) == to_sorted_tuples(
        (doc_id, valid_text, "mine", "mine") for doc_id in (1, 1, None)
    )
    assert apply_host_rules(measure_documents(docs_df)).filter("kept").count() == 3


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_documents_df(spark, [])).count() == 0
