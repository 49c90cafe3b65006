"""Tests for URL filter rules and trust propagation over the link graph. All hosts are fictional."""

import random

import numpy as np
import pytest

from tallyproof.llm import url_filter
from tallyproof.llm.corpus_jobs import URL_RULES
from tallyproof.llm.url_filter import ALLOW, BLOCK, UrlRule
from tests.llm.corpus import pages, results, with_conflicting_columns


def run_url_filter(pages_df, rules, blocked_words=()):
    seeds_df = url_filter.find_seed_hosts(pages_df, rules, blocked_words)
    host_scores_df = url_filter.propagate_trust(
        url_filter.build_host_graph(pages_df), seeds_df
    )
    return results(url_filter.filter_urls(pages_df, rules, host_scores_df), "page_id")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://a.org?next=http://b.com/de/": ("a.org", "", None, ALLOW),
        "http://Ä.com:80/de/\nx": ("Ä.com:80", "/de/\nx", None, ALLOW),
        "://com/de/" + "x" * 100_000: ("com", "/de/" + "x" * 100_000, "com/de/", BLOCK),
        "http://tie.net/": ("tie.net", "/", "tie.net/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        pages(spark, [(url, None) for url in expected] * 2),
        "host",
        "rule",
        "trust",
        "seed",
    )
    rows = run_url_filter(
        pages_df, [*URL_RULES, UrlRule(ALLOW, "tie.net"), UrlRule(BLOCK, "tie.net")]
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == [*expected.values()] * 2


def test_penalizes_links_to_blocked_hosts_but_not_links_from_them(spark):
    blocked_link = '<a href="http://Casino.test/x">win</a>'
    sites = {
        "casino.test": ('<a href="//victim.test">see</a>', BLOCK),
        "victim.test": ('<a href="/own">own</a>', ALLOW),
        "farm.test": ("<p>filler</p>" * 50_000 + blocked_link, BLOCK),
        "feeder.test": ("<A class=x HREF=https://farm.test/>farm</A>", BLOCK),
        "library.test": ("<a href='http://paper.test'>paper</a>", ALLOW),
        "paper.test": (blocked_link, ALLOW),
        "forum.test": (
            f'<!-- {blocked_link} --><script>"{blocked_link}"</script>'
            + blocked_link.replace("href", 'rel="ugc" href'),
            ALLOW,
        ),
    }
    pages_df = pages(
        spark, [(f"http://{host}/", html) for host, (html, _) in sites.items()]
    )
    rows = run_url_filter(pages_df, [UrlRule(ALLOW, "library.test")], ["casino"])
    assert [row["verdict"] for row in rows] == [
        verdict for _, verdict in sites.values()
    ]
    assert [row["distrust"] for row in rows] == pytest.approx(
        [1, 0, 0.425, 0.425 * 0.85, 0.425 * 0.85, 0.425, 0]
    )


def test_scores_match_exact_pagerank_solution(spark, large_scale_plans):
    rng = random.Random(10)
    weights = np.zeros((30, 30))
    for _ in range(120):
        weights[
            rng.randrange(25), rng.choice([0, rng.randrange(30), rng.randrange(30)])
        ] = rng.randint(1, 5)
    edges = [
        (str(source), str(target), weights[source, target].item())
        for source, target in np.argwhere(weights)
    ]
    links_df = spark.createDataFrame(
        [*edges, (None, "1", 1.0)], "source string, target string, weight double"
    )
    seeds_df = spark.createDataFrame(
        [("1", ALLOW), ("2", ALLOW), ("0", ALLOW), ("0", BLOCK)],
        "host string, seed string",
    )
    rows = url_filter.propagate_trust(links_df, seeds_df, damping=0.4).collect()
    for score_column, adjacency, seed_nodes in [
        ("trust", weights, [1, 2]),
        ("distrust", weights.T, [0]),
    ]:
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        exact_scores = np.linalg.solve(
            np.eye(30) - 0.4 * transition_matrix.T, np.isin(np.arange(30), seed_nodes)
        )
        scores = np.bincount(
            [int(row.host) for row in rows], [row[score_column] for row in rows], 30
        )
        assert scores == pytest.approx(exact_scores, abs=1e-3)


def test_empty_crawl_returns_no_rows(spark):
    assert run_url_filter(pages(spark, []), []) == []
