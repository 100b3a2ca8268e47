"""Tests for URL rules and trust/distrust propagation. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbstar.llm.queries import URL_RULES
from curbstar.llm.url_filter import (
    PropagationConfig,
    filter_urls,
    extract_host_links,
    rank_hosts,
)
from curbstar.sources.tables import create_small_df
from tests.comparing import rows
from tests.llm.samples import assert_clashing_columns_survive, with_clashing_columns


def pages(spark, data):
    page_rows = [(n, url, html) for n, (url, html) in enumerate(data)]
    return create_small_df(spark, page_rows, "page_id long, url string, html string")


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">more</a>' for host in hosts)


def test_rules_produce_expected_verdicts(spark):
    expected = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://org/fr/a://b.net/": ("org", "/fr/a://b.net/", "org/fr/", "allow"),
        "http://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "http://casino.example.org/en/": ("casino.example.org", "/en/", None, "block"),
        "http://roads.example.org/\n": ("roads.example.org", "/\n", None, "allow"),
        "http://example.net?q": ("example.net", "", None, "block"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = with_clashing_columns(pages(spark, [(url, None) for url in expected]))
    verdicts = filter_urls(df.union(df).withColumn("verdict", F.lit(0)), URL_RULES)
    actual = rows(verdicts, "page_id", "host", "path", "rule", "verdict")
    assert actual[::2] == actual[1::2] and [row[1:] for row in actual[::2]] == [
        *expected.values()
    ]
    assert_clashing_columns_survive(verdicts)


def test_only_external_links_without_nofollow_become_edges(spark):
    html = (
        "<A class=x HREF='//B.test/1'> <a href=http://c.test?q> <a href='/local'>"
        "<a href='http://d.test' rel='ugc nofollow'> <area href='http://e.test'>"
        f"{make_links_html('a.test', 'b.test')}{'<a <p>filler' * 100_000}{make_links_html('last.test')}"
    )
    df = pages(spark, [("http://a.test/", html), (None, html), ("http://b.test", "")])
    assert rows(extract_host_links(df)) == [
        ("a.test", f"{name}.test") for name in ("b", "c", "last")
    ]


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    links = {
        "casino.test": ["victim.test"],
        "farm.test": ["casino.test"],
        "feeder.test": ["farm.test"],
        "library.org": ["news.test"],
        "news.test": ["casino.test"],
        "victim.test": [],
    }
    df = pages(
        spark,
        [
            (f"http://{host}/fr/", make_links_html(*targets))
            for host, targets in links.items()
        ],
    )
    blocked = filter_urls(df, URL_RULES).filter("verdict = 'block'")
    assert rows(blocked, "host") == [("casino.test",), ("farm.test",), ("feeder.test",)]


def test_distrust_propagates_from_uncrawled_blocked_hosts(spark):
    links = {
        "farm.test": "casino.test",
        "shop.test": "ruled.net",
        "blog.test": "news.test",
    }
    df = pages(
        spark,
        [
            (f"http://{host}/", make_links_html(target))
            for host, target in links.items()
        ],
    )
    blocked = filter_urls(df, URL_RULES).filter("verdict = 'block'")
    assert rows(blocked, "host") == [("farm.test",), ("shop.test",)]


def test_seed_list_matches_subdomains_by_longest_suffix(spark):
    seed_rows = [
        ("BAD.test", "block"),
        ("bad.test", "allow"),
        ("help.bad.test", "allow"),
        ("", "block"),
        (None, "block"),
        ("test", None),
        ("test", "maybe"),
    ]
    expected = {
        "bad.test": "block",
        f"{'x.' * 50_000}bad.test": "block",
        "www.help.bad.test": "allow",
        "notbad.test": "allow",
        "farm.test": "block",
        "": "allow",
    }
    html_by_host = {"farm.test": make_links_html("unfetched.bad.test")}
    df = pages(
        spark, [(f"http://{host}/", html_by_host.get(host)) for host in expected]
    )
    verdicts = filter_urls(
        df, seeds=create_small_df(spark, seed_rows, "host string, verdict string")
    )
    assert dict(rows(verdicts, "host", "verdict")) == expected


def test_scores_match_exact_pagerank_on_graph_with_hub(spark, monkeypatch):
    monkeypatch.setattr("curbstar.llm.url_filter.LIST_HOSTS", 4)
    adjacency = np.random.default_rng(0).random((40, 40)) < 0.06
    adjacency[1:, 0], adjacency[np.diag_indices(40)] = True, False
    edges = [(f"h{a:02}", f"h{b:02}") for a, b in zip(*adjacency.nonzero())]
    seeds = [
        ("h05", "allow"),
        ("h09", "allow"),
        ("h09", "block"),
        (None, "block"),
        ("h01", None),
    ]
    ranked = rank_hosts(
        create_small_df(spark, edges, "source string, target string"),
        create_small_df(spark, seeds, "host string, verdict string"),
        PropagationConfig(damping=0.5),
    )
    rows_by_host = {row.host: row for row in ranked.collect()}
    for column, matrix, seed in ("trust", adjacency, 5), ("distrust", adjacency.T, 9):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(40) - 0.5 * transitions.T, np.eye(40)[seed])
        scores = [rows_by_host.get(f"h{n:02}", {column: 0})[column] for n in range(40)]
        assert scores == pytest.approx(expected, abs=3e-4)
    assert (rows_by_host["h05"].verdict, rows_by_host["h09"].verdict) == (
        "allow",
        "block",
    )


def test_handles_empty_input_without_rules(spark):
    assert filter_urls(pages(spark, [])).count() == 0
