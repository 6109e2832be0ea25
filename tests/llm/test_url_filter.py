"""Tests for URL rules and their propagation to aliases. All URLs and pages are synthetic."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm.queries import URL_RULES, build_url_rules, url_verdicts
from starmart.llm.url_filter import classify_urls
from starmart.llm.urls import extract_canonical_link, extract_refresh_link, resolve_url
from tests.llm.corpus import read_table_rows
from tests.rows import make_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    "HTTP://A.Example.NET/en/1?x=/de/#y",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://net/",
    "http://b.example.net",
    "http://example.net:80/x",
    "http://example.com?/de/",
    "x?u=ftp://É.org/fr/\nnext://a.net/",
    "example.net/x",
    "",
    None,
]


def get_expected_verdict(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_query_applies_longest_matching_rule(spark, medium_data, tmp_path):
    urls = [
        page["url"] for page in read_table_rows(medium_data, "pages")
    ] + EDGE_CASE_URLS
    pages_df = make_df(
        spark, [(n, url, None) for n, url in enumerate(urls)], PAGE_SCHEMA
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = collect_sorted_rows(
        url_verdicts(spark, str(tmp_path)).drop("decided_by", "alias_group")
    )
    assert actual == [(n, *get_expected_verdict(url)) for n, url in enumerate(urls)]


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.test/x/y/z?q=1"
    links = [
        "http://b.test/c",
        "//b.test/c",
        "/c?d",
        "c",
        "./c/",
        "../c",
        "../../../c#f",
        "?p=2",
    ]
    df = make_df(spark, enumerate(links), "n int, link string")
    actual = collect_sorted_rows(df, "n", resolve_url(lit(base_url), col("link")))
    assert actual == [(n, urljoin(base_url, link)) for n, link in enumerate(links)]


def test_extracts_links_only_from_valid_tags(spark):
    cases = [
        ('<LINK HREF="/a?b=1&amp;c=2" REL=canonical>', "/a?b=1&c=2", None),
        ("<link rel='icon' href='/i'><link rel='canonical' href='/c'/>", "/c", None),
        ("""<meta content="0; URL='/to'" http-equiv="Refresh">""", None, "/to"),
        ('<meta http-equiv="refresh" content="30">', None, None),
        ('<!-- <link rel="canonical" href="/a"> -->', None, None),
        ('<script>w(\'<link rel="canonical" href="/a">\')</script>', None, None),
    ]
    df = make_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)], "n int, html string"
    )
    actual = collect_sorted_rows(
        df, "n", extract_canonical_link(col("html")), extract_refresh_link(col("html"))
    )
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_block_verdict_propagates_to_aliases_unless_one_is_allowed(
    spark, without_broadcasts
):
    pages = [
        (0, "http://mirror.test/a", '<link rel="canonical" href="https://bad.net/a/">'),
        (1, "http://hop0.test/?utm_source=x", None),
        (
            2,
            "http://old.test/",
            '<meta http-equiv="refresh" content="0;url=//mirror.test/a#top">',
        ),
        (
            3,
            "http://copy.test/b",
            '<link rel="canonical" href="http://example.net/en/b">',
        ),
        (
            4,
            "http://bad.net/b",
            '<link rel="canonical" href="http://example.net/en/b">',
        ),
        (5, "http://alone.test/", '<link rel="canonical" href="/">'),
    ]
    redirects = [
        (f"http://hop{n}.test/", f"http://hop{(n + 1) % 12}.test/") for n in range(12)
    ]
    redirects += [
        ("http://hop7.test", "http://old.test"),
        (None, "http://bad.net/"),
        ("x", "y"),
    ]
    classified_df = classify_urls(
        make_df(spark, pages, PAGE_SCHEMA),
        build_url_rules(spark),
        make_df(spark, redirects, "url string, target string"),
    )
    assert collect_sorted_rows(
        classified_df, "page_id", "rule", "verdict", "decided_by", "alias_group"
    ) == [
        (0, None, "block", "net/", "bad.net/a"),
        (1, None, "block", "net/", "bad.net/a"),
        (2, None, "block", "net/", "bad.net/a"),
        (3, None, "allow", "example.net/en/", "bad.net/b"),
        (4, "net/", "block", "net/", "bad.net/b"),
        (5, None, "allow", None, "alone.test"),
    ]


def test_handles_edge_case_rows(spark):
    url = "http://a.test/x"
    link = '<link rel="canonical" href="http://a.test/y">'
    pages = [
        (1, url, None),
        (1, url, None),
        (2, f"http://{'w.' * 100_000}a.test/", ""),
        (3, "http://c.test/", "<link <p>text" * 100_000 + link),
        (4, "http://tie.test/", None),
        (None, None, link),
    ]
    rules = [
        ("A.test", "/", "block"),
        ("tie.test", "/", "block"),
        ("tie.test", "/", "allow"),
    ]
    classified_df = classify_urls(
        make_df(spark, pages, PAGE_SCHEMA).withColumns(
            {"host": lit(1), "links": lit(2)}
        ),
        make_df(spark, [*rules, *rules, ("c.test", None, "allow")], RULE_SCHEMA),
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ]
    assert verdicts == ["block"] * 4 + ["allow"] * 2


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    assert classify_urls(
        make_df(spark, [], PAGE_SCHEMA), make_df(spark, [], RULE_SCHEMA)
    ).isEmpty()
    with pytest.raises(ValueError, match="1 rules"):
        classify_urls(
            make_df(spark, [], PAGE_SCHEMA),
            make_df(spark, [("a", "/", "maybe")], RULE_SCHEMA),
        )
