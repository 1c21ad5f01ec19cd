"""Tests for URL rules and trust propagation over the link graph. All hosts are synthetic."""

import random
import re

import numpy as np

from tests.llm import plain
from tests.support import assert_same_rows
from tomegraph.llm.queries import URL_RULES, url_verdicts
from tomegraph.llm.url_filter import (
    UrlRule,
    filter_urls,
    link_edges,
    mirror_edges,
    propagate_trust,
)


def _parts(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = plain.lower(host)
    matches = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matches, key=lambda rule: len(rule.host + rule.path), default=None),
    )


def test_rules_match_brute_force_and_override_link_scores(spark, corpus):
    rows = {row.page_id: row for row in url_verdicts(spark, corpus.folder).collect()}
    assert len(rows) == len(corpus.rows("pages"))
    for page in corpus.rows("pages"):
        (host, path, rule), row = _parts(page["url"]), rows[page["page_id"]]
        link_verdict = (
            "block" if row.distrust >= 0.05 and row.distrust > row.trust else "allow"
        )
        assert row[1:5] == (
            host,
            path,
            rule and rule.host + rule.path,
            rule.verdict if rule else link_verdict,
        )


def test_trust_scores_match_power_iteration_on_skewed_graph(spark, as_on_large_data):
    rng, n_hosts = random.Random(5), 30
    edges = [
        (0 if n % 3 == 0 else rng.randrange(n_hosts), rng.randrange(n_hosts))
        for n in range(70)
    ]
    adjacency = np.zeros((n_hosts, n_hosts))
    for src, dst in edges:
        adjacency[src, dst] = src != dst

    def compute_ranks(matrix, seeds):
        rank = restart = 0.15 * np.isin(np.arange(n_hosts), seeds)
        for _ in range(6):
            rank = restart + 0.85 * (rank / np.maximum(matrix.sum(axis=1), 1)) @ matrix
        return rank

    expected = zip(
        map(str, range(n_hosts)),
        compute_ranks(adjacency, [0, 1]),
        compute_ranks(adjacency.T, [1, 2]),
    )
    edges_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges] + [("0", None)], "src string, dst string"
    )
    seeds = [
        ("0", True),
        ("0", True),
        ("1", True),
        ("1", False),
        ("2", False),
        (None, True),
        ("3", None),
    ]
    result = propagate_trust(
        edges_df,
        spark.createDataFrame(seeds, "host string, is_trusted boolean"),
        iterations=6,
    )
    assert_same_rows(result, [row for row in expected if row[1] or row[2]])


def test_penalizes_links_to_blocked_hosts_but_not_links_from_them(spark):
    def make_page(url, *targets):
        anchors = "".join(f'<A HREF="//{target}/x">' for target in targets)
        return (
            url,
            f"<!-- <a href='http://casino.test/'> -->{anchors}<a href='/self'>",
            "old",
            "old",
        )

    pages = {
        make_page("http://casino.test/", "victim.test"): "block",
        make_page("http://feeder.test/", "Casino.test"): "block",
        make_page("http://www.feeder.test/"): "block",
        make_page("http://feeder.test/about/"): "allow",
        make_page("http://victim.test/"): "allow",
        make_page("http://library.test/", "press.test"): "allow",
        make_page("http://press.test/", "casino.test"): "allow",
        (None, None, "old", "old"): "allow",
    }
    df = spark.createDataFrame(
        list(pages) * 2, "url string, html string, Host string, standing string"
    ).coalesce(2)
    rules = [
        UrlRule("allow", "library.test"),
        UrlRule("allow", "feeder.test", "/about/"),
    ]
    result = filter_urls(
        df, link_edges(df).union(mirror_edges(df)), rules, iterations=5
    )
    assert result.columns == [
        "url",
        "html",
        "standing",
        "host",
        "path",
        "rule",
        "verdict",
        "trust",
        "distrust",
    ]
    assert_same_rows(
        result.select("url", "verdict"),
        [(row[0], verdict) for row, verdict in pages.items()] * 2,
    )


def test_verdicts_are_independent_of_blocked_host_in_degree(spark):
    sizes = (1, 3, 6, 100)
    spam_edges = [
        (f"feeder{n}.of{size}.test", f"casino.of{size}.test")
        for size in sizes
        for n in range(size)
    ]
    trusted_edges = [
        (f"press.of{size}.test", f"casino.of{size}.test") for size in sizes
    ]
    seed_edges = [(f"of{size}.library.test", f"press.of{size}.test") for size in sizes]
    edges = spark.createDataFrame(
        spam_edges + trusted_edges + seed_edges, "src string, dst string"
    ).coalesce(2)
    verdicts = {host: "block" for edge in spam_edges for host in edge}
    verdicts |= {host: "allow" for edge in seed_edges for host in edge}
    pages = spark.createDataFrame(
        [(f"http://{host}/",) for host in verdicts], "url string"
    ).coalesce(2)
    result = filter_urls(pages, edges, [UrlRule("allow", "library.test")], iterations=3)
    assert_same_rows(result.select("host", "verdict"), list(verdicts.items()))
