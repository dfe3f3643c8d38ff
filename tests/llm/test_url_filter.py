"""Test URL rule matching against a brute-force search of all rules."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from cropledger.llm.prefix_sweep import match_prefixes
from cropledger.llm.queries import URL_RULES, url_verdicts
from cropledger.llm.statements import URL_VERDICTS_SQL
from cropledger.llm.url_filter import apply_url_rules, filter_allowed_pages
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    assert_no_python_or_cross_join,
    assert_conflicting_columns_preserved,
    table,
    collect_sorted,
    add_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"


def test_parses_and_classifies_example_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?a=/b",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#/es/",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("://com/de/\nÄ", "com", "/de/\nÄ", "com/de/", "block"),
        (
            "http://Ä.com/de/" + "x" * 200_000,
            "Ä.com",
            "/de/" + "x" * 200_000,
            "com/de/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(spark, enumerate(case[0] for case in cases), PAGES_SCHEMA)
    verdicts_df = apply_url_rules(pages_df, table(spark, URL_RULES, RULES_SCHEMA))
    assert collect_sorted(verdicts_df) == [
        (page_id, *case) for page_id, case in enumerate(cases)
    ]
    assert_no_python_or_cross_join(verdicts_df)


def test_deeply_nested_rules_match_brute_force(spark):
    rng = Random(1)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("a/😀", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = {
        generate_host_and_path(3, 5): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [generate_host_and_path(5, 7) for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        longest_match = max(
            matching_rules, key=lambda r: (len("".join(r)), len(r[0])), default=None
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    verdicts_df = apply_url_rules(
        table(
            spark,
            enumerate(f"https://{host}{path}" for host, path in urls),
            PAGES_SCHEMA,
        ),
        table(
            spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
        ),
        default="block",
    )
    assert collect_sorted(verdicts_df.select("page_id", "rule", "verdict")) == expected


def test_hot_key_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    prefixes_df = table(
        spark, [("h", 1), ("ho", 2), ("hut", 3)], "prefix string, value int"
    )
    matched_df = match_prefixes(spark.range(4000), lit("hot"), prefixes_df)
    partition_stats = (
        matched_df.groupBy(spark_partition_id(), "matches").count().collect()
    )
    assert {tuple(row.matches) for row in partition_stats} == {(1, 2)}
    counts = [row["count"] for row in partition_stats]
    assert sum(counts) == 4000 > 1.7 * max(counts)


def test_handles_edge_case_rules_and_rows(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("b", "", None),
    ]
    rows = [(1, "x://a.org"), (2, "x://b"), (2, "x://b"), (None, "x://b"), (3, None)]
    pages_df = add_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    rules = table(spark, rules, RULES_SCHEMA)
    assert collect_sorted(
        apply_url_rules(pages_df, rules).select("page_id", "verdict")
    ) == [
        (None, "allow"),
        (1, "block"),
        (2, "allow"),
        (3, "allow"),
    ]
    allowed_df = filter_allowed_pages(pages_df, rules)
    assert collect_sorted(allowed_df.select("page_id")) == [(None,), (2,), (2,), (3,)]
    assert_conflicting_columns_preserved(allowed_df)


def test_handles_empty_input(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), table(spark, URL_RULES, RULES_SCHEMA)
        ).count()
        == 0
    )
    verdicts_df = apply_url_rules(
        table(spark, [(1, "x://a/b")], PAGES_SCHEMA), table(spark, [], RULES_SCHEMA)
    )
    assert collect_sorted(verdicts_df) == [(1, "x://a/b", "a", "/b", None, "allow")]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="must be allow or block"):
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA),
            table(spark, [("a", "/", "deny")], RULES_SCHEMA),
        )


def test_query_matches_reference_sql(spark, small_folder):
    assert assert_matches_sql(
        url_verdicts(spark, small_folder), URL_VERDICTS_SQL, small_folder
    )
