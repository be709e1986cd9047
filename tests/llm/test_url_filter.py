"""Tests for URL filtering against a brute-force scan of all rules."""

from itertools import product

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import PAGES_SCHEMA, collect_sorted, table
from tripledger.llm import corpus_sql, queries
from tripledger.llm.url_filter import apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = (
    *(
        None,
        "",
        "example.net/en/",
        "://net/",
        "x://",
        "http://NET",
        "http://a.net?q=/en/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/x#/de/",
        "http://example.net/EN/",
        "http://example.net/en",
    ),
    *(
        "http://badexample.net/en/",
        "http://example.net:80/en/",
        "http://u@example.com/de/",
    ),
    *(
        "http://É.example.com/de/\n",
        "http://a.org/fr/?next=http://b.net/",
        "http://net.com/",
    ),
    *("http://example.net./en/", "http://" + "a." * 5000 + "org/fr/" + "b/" * 5000),
)


def make_pages_df(spark, urls):
    return table(
        spark, [(page_id, url, "") for page_id, url in enumerate(urls)], PAGES_SCHEMA
    )


def test_edge_case_urls_match_reference_sql(spark, tmp_path):
    make_pages_df(spark, EDGE_CASE_URLS).write.parquet(str(tmp_path / "pages.parquet"))
    verdicts = queries.url_verdicts(spark, str(tmp_path))
    assert_matches_sql(verdicts, corpus_sql.URL_VERDICTS_SQL, str(tmp_path))


def test_generated_urls_match_reference_sql(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts, corpus_sql.URL_VERDICTS_SQL, sample_dir)


def test_prefix_collisions_do_not_change_verdicts(spark):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "cc"], repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y/", "/y"]
    host_paths = list(product(hosts, paths))
    rules = [
        (*pair, "block" if n % 3 else "allow") for n, pair in enumerate(host_paths[::4])
    ]

    def match_rule(host, path):
        matches = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matches, default=(0, "block", 0, None))
        return rule, verdict

    pages = make_pages_df(spark, [f"https://{host}{path}" for host, path in host_paths])
    verdicts = apply_url_rules(
        pages, table(spark, rules, RULES_SCHEMA), default="block", prefix_bytes=1
    )
    assert [(row.rule, row.verdict) for row in collect_sorted(verdicts)] == [
        match_rule(*pair) for pair in host_paths
    ]


@pytest.mark.parametrize(
    "rules", [[], [(None, "/", "block"), ("", "", "block"), ("a", "/", None)]]
)
def test_returns_default_verdict_per_distinct_page_without_valid_rules(spark, rules):
    pages = table(
        spark,
        [(1, "http://a/", ""), (1, "http://a/", ""), (None, None, None)],
        PAGES_SCHEMA,
    )
    verdicts = apply_url_rules(pages, table(spark, rules, RULES_SCHEMA)).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(verdicts, [(1, None, "allow"), (None, None, "allow")])
