import random
import re

import pytest
from pyspark.sql.functions import col, format_string, lit

from corpusmill.llm.jobs import URL_RULES
from corpusmill.llm.urls import build_index, apply_url_rules
from corpusmill.operators.joins import create_local_dataframe
from tests.llm.corpus import lowercase_ascii, to_sorted_tuples


def collect_rule_matches(spark, urls, rules, **options):
    index = build_index(
        create_local_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        **options,
    )
    pages_df = create_local_dataframe(
        spark, [(url,) for url in urls], "url string"
    ).coalesce(2)
    conflicting_df = pages_df.withColumns(
        {name: lit(1) for name in ("HOST", "rule", "text")}
    )
    return to_sorted_tuples(
        apply_url_rules(conflicting_df, index)
        .select("host", "path", "rule", "verdict")
        .collect()
    )


def match_rules_brute_force(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{lowercase_ascii(host)}".endswith(f".{rule_host}")
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return lowercase_ascii(host), path, rule, verdict


def test_longest_rule_takes_precedence_and_malformed_urls_are_unmatched(spark):
    expected = {
        "https://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?a=/en/": ("example.com", "", None, "allow"),
        "://net/fr/\nx://b": ("net", "/fr/\nx://b", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"ftp://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    assert collect_rule_matches(spark, [*expected] * 2, URL_RULES) == to_sorted_tuples(
        [*expected.values()] * 2
    )


@pytest.mark.parametrize(
    "options", [{"digest_bits": 2, "file_bytes": 500}, {"file_bytes": 900}]
)
def test_hash_collisions_and_sharding_do_not_affect_matches(spark, options):
    rng = random.Random(1)

    def generate_host_and_path(max_length):
        labels, path = (
            rng.choices(alphabet, k=rng.randint(1, max_length))
            for alphabet in ("abc", "xé/")
        )
        return ".".join(labels), "/" + "".join(path[1:])

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    urls = ["http://" + "".join(generate_host_and_path(5)) for _ in range(1000)]
    assert collect_rule_matches(spark, urls, rules, **options) == to_sorted_tuples(
        match_rules_brute_force(url, rules) for url in urls
    )


def test_large_rule_set_is_fully_indexed(spark):
    host = format_string("h%d.test", "id")
    columns = {"host": host, "path": lit("/"), "verdict": lit("block")}
    index = build_index(
        spark.range(0, 200_000, 2).withColumns(columns), file_bytes=2**20
    )
    assert len(index.files) == index.n_shards == 3
    pages_df = spark.range(200_000).withColumn(
        "url", format_string("http://www.%s/a", host)
    )
    verdict_counts = (
        apply_url_rules(pages_df, index)
        .groupBy(col("id") % 2, "verdict")
        .count()
        .collect()
    )
    assert sorted(verdict_counts) == [(0, "block", 100_000), (1, "allow", 100_000)]


def test_handles_edge_case_rules_and_empty_tables(spark):
    rules = [
        (None, "/", "block"),
        ("b", "/", None),
        ("A", None, "block"),
        ("c", "x", "block"),
    ]
    assert collect_rule_matches(
        spark, ["x://a", "x://b/", "x://c/xy", "x://cx"], rules
    ) == [
        ("a", "", "a", "block"),
        ("b", "/", None, "allow"),
        ("c", "/xy", "c/x", "block"),
        ("cx", "", None, "allow"),
    ]
    assert collect_rule_matches(spark, ["x://a"], []) == [("a", "", None, "allow")]
    assert collect_rule_matches(spark, [], URL_RULES) == []
