"""Test URL rule matching and verdict propagation between aliases. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from reelmill.llm import queries
from reelmill.llm.url_filter import classify_urls, create_rule_table
from tests.compare import get_physical_plan, rows_of
from tests.llm.rows import run_sql, connected_components, with_clashing_columns

pytestmark = pytest.mark.side_by_side


def reference_rule_match(url: str | None) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        (len(host_suffix + path_prefix), host_suffix + path_prefix, verdict)
        for verdict, host_suffix, path_prefix in queries.URL_RULES
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def test_applies_longest_matching_rule_to_edge_case_urls(strained):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "file:///es/",
            "http://example.org",
            "http://org?x=/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1#top",
            "http://example.org/ES/",
            "http://notexample.org/es/",
        ),
        *(
            "http://example.org/en/12?a=b",
            "http://example.org/en/2",
            "http://example.org:80/es/",
        ),
        *(
            "x://É.com/de/\n?q",
            "http://a.com/fr/?to=http://b.com/de/",
            "http://a.net/de/",
            "http://.com/de/",
        ),
        "http://" + "sub." * 5000 + "com/de/" + "x" * 50_000,
    ]
    rows = [(i, url, None) for i, url in enumerate(urls)] + [
        (None, urls[7], ""),
        (7, urls[7], "<link"),
    ]
    classified_df = classify_urls(
        pages(strained, rows), create_rule_table(strained, queries.URL_RULES)
    )
    actual = rows_of(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == sorted(
        ((i, *reference_rule_match(url)) for i, url, _ in rows),
        key=lambda row: (row[0] is not None, row),
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified_df))


def test_block_verdict_propagates_unless_an_alias_is_explicitly_allowed(spark):
    rows = [
        (1, "http://bad.test/a", None),
        (2, "http://mirror.test/a", '<LINK href="https://BAD.test/a#x" rel=canonical>'),
        (
            3,
            "http://mirror.test/old/b",
            "<meta content='0; URL=/x'><link rel='canonical' href=/a>",
        ),
        (
            4,
            "http://mirror.test/c",
            '<meta http-equiv="refresh" content="0; url=old/b">',
        ),
        (5, "https://mirror.test/c?utm_source=feed&ref=x", None),
        (6, "http://short.test/1", None),
        (7, "http://mirror.test/c?page=2", '<link rel="stylesheet" href="/c">'),
        (
            8,
            "http://spam.test/copy",
            '<link rel="canonical" href="//bad.test/only-linked?a=1&amp;b=2">',
        ),
        (10, "http://good.test/x", None),
        (
            11,
            "http://bad.test/stolen",
            '<link rel="canonical" href="http://good.test/x">',
        ),
        (
            12,
            "http://mirror.test/x",
            '<link rel="canonical" href="http://bad.test/stolen">',
        ),
        (13, "http://tie.test/", None),
    ]
    redirects = [
        ("http://short.test/1", "http://short.test/2"),
        ("http://short.test/2", rows[4][1]),
        (None, "x://y"),
    ]
    rules = [
        ("block", "bad.test", ""),
        ("allow", "good.test", "/"),
        ("block", None, "/"),
    ]
    rules += [("block", "tie.test", "/"), ("allow", "TIE.test", "/")]
    classified_df = classify_urls(
        pages(spark, rows),
        spark.createDataFrame(rules, "verdict string, host string, path string"),
        spark.createDataFrame(redirects, "url string, target_url string"),
    )
    assert rows_of(classified_df, "page_id", "verdict", "blocked_by_alias") == [
        (1, "block", False),
        *((page_id, "block", True) for page_id in (2, 3, 4, 5, 6)),
        (7, "allow", False),
        (8, "block", True),
        (10, "allow", False),
        (11, "block", False),
        (12, "allow", False),
        (13, "allow", False),
    ]


def test_verdict_propagation_matches_reference_on_random_graph(spark):
    rng = random.Random(0)
    hosts = rng.choices(["block", "allow", "other"], [2, 1, 10], k=400)
    urls = [f"http://{host}.test/{i}" for i, host in enumerate(hosts)]
    links = [(i, rng.randrange(400)) for i in rng.sample(range(400), 240)]
    canonical_tags = {
        i: f'<link rel="canonical" href="{urls[target]}">' for i, target in links[:120]
    }
    classified_df = classify_urls(
        pages(spark, [(i, url, canonical_tags.get(i)) for i, url in enumerate(urls)]),
        create_rule_table(
            spark, [(verdict, f"{verdict}.test", "/") for verdict in ("block", "allow")]
        ),
        spark.createDataFrame(
            [(urls[a], urls[b]) for a, b in links[120:]],
            "url string, target_url string",
        ),
    )
    component_ids = connected_components(range(400), links)

    def get_expected_verdict(page: int) -> str:
        alias_verdicts = {
            hosts[alias]
            for alias in component_ids
            if component_ids[alias] == component_ids[page]
        } - {"other"}
        return (
            hosts[page]
            if hosts[page] != "other"
            else "block" if alias_verdicts == {"block"} else "allow"
        )

    assert rows_of(classified_df, "page_id", "verdict") == [
        (page, get_expected_verdict(page)) for page in range(400)
    ]


def test_handles_empty_page_and_rule_tables(spark):
    assert (
        rows_of(
            classify_urls(pages(spark, []), create_rule_table(spark, queries.URL_RULES))
        )
        == []
    )
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.test/", None)]).drop("html"),
        create_rule_table(spark, []),
    )
    assert rows_of(classified_df, "rule", "verdict") == [(None, "allow")]


def test_sample_verdicts_match_reference(spark, sample_dir):
    sample_pages = run_sql(
        "SELECT page_id, url FROM pages ORDER BY page_id", sample_dir
    ).to_pylist()
    actual = rows_of(
        queries.url_verdicts(spark, sample_dir),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [
        (page["page_id"], *reference_rule_match(page["url"])) for page in sample_pages
    ]
