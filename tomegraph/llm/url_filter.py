"""Allow or block URLs using explicit rules, falling back to host reputation when no rule matches.

Trust is a personalised PageRank propagated from trusted hosts along outgoing links (Gyöngyi et al., 2004).
Distrust is propagated in reverse, from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from tomegraph.functions.columns import let
from tomegraph.functions.markup import anchor_tags, attribute_pattern
from tomegraph.llm.expressions import ascii_lower, nested_literal
from tomegraph.llm.frames import (
    column,
    skew_join_groups,
    materialize,
    materialize_groups,
    unique_column_name,
    expand_struct,
)
from tomegraph.operators.graph import (
    STEPS_PER_CHECKPOINT,
    aggregate_messages,
    partitioned_links,
)
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import checkpoint

# Hostname tokens that mark a host as a blocked seed.
BLOCKED_TERMS = (
    "adult",
    "ads",
    "bets",
    "betting",
    "casino",
    "phishing",
    "pills",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"
_LINKED_HOST = r"(?i)\A\s*+(?:https?:)?//([^/?#\s]*+)"
_MIRROR_PREFIX = r"\A(?:www\d*|m|mobile|amp|blog)\.(?=[^.]++\.)"
# Relative tolerance for treating trust and distrust as equal despite floating-point error.
_TIE_TOLERANCE = 1e-12


class UrlRule(NamedTuple):
    """An allow or block ``verdict`` for paths that start with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    edges: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    seeds: DataFrame | None = None,
    min_distrust: float = 0.05,
    iterations: int = 20,
    damping: float = 0.85,
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL by its longest matching rule, falling back to its host's reputation in ``edges``.

    A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust; see ``propagate_trust``.
    The penalty for linking to a blocked seed is independent of that seed's in-degree.
    ``seeds`` defaults to ``seed_hosts``. Adds these columns, replacing any of the same name: ``host``,
    ``path``, ``rule`` (null if none matches), ``verdict``, ``trust`` and ``distrust``.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. URL length is unlimited.
    Ties in rule length go to the earlier rule. Duplicate rows get identical results; empty input gives empty output.
    """
    seeds = seed_hosts(pages, rules, url_col=url_col) if seeds is None else seeds
    scores = propagate_trust(edges, seeds, iterations, damping, distrust_per_link=True)

    host_col = unique_column_name(pages, "url_host")
    scores_col = unique_column_name(pages, "standing")
    host_scores = scores.select(
        col("host").alias(host_col), struct("trust", "distrust").alias(scores_col)
    )
    joined = skew_join(
        pages.withColumn(host_col, url_host(column(url_col))),
        host_scores,
        host_col,
        "left",
    )

    def build_result(rule: Column) -> Column:
        trust, distrust = (
            coalesce(col(scores_col)[name], lit(0.0)) for name in ("trust", "distrust")
        )
        score_verdict = when(
            (distrust >= min_distrust) & (distrust > trust * (1 + _TIE_TOLERANCE)),
            "block",
        ).otherwise("allow")
        return struct(
            col(host_col).alias("host"),
            url_path(column(url_col)).alias("path"),
            concat(rule.host, rule.path).alias("rule"),
            coalesce(rule.verdict, score_verdict).alias("verdict"),
            trust.alias("trust"),
            distrust.alias("distrust"),
        )

    matched_rule = _first_matching_rule(col(host_col), url_path(column(url_col)), rules)
    return expand_struct(joined, let(matched_rule, build_result)).drop(
        host_col, scores_col
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    *,
    distrust_per_link: bool = False,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` that either score reaches over ``edges`` (``src``, ``dst``).

    ``seeds`` has ``host`` and ``is_trusted``. Each iteration adds ``1 - damping`` to a trusted seed's trust or a
    blocked seed's distrust, so scores do not depend on the number of hosts. With ``distrust_per_link``, a blocked
    seed's restart weight is scaled by its in-degree, so the distrust per incoming link is not diluted. Edges with
    null endpoints, self-loops and duplicates are ignored.
    """
    bidirectional_edges = edges.filter("src != dst").selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )
    distinct_edges = materialize(bidirectional_edges.distinct())
    degrees = materialize_groups(distinct_edges.rows.groupBy("src", "forward").count())
    edges_with_degree = skew_join_groups(
        distinct_edges.rows, degrees, ["src", "forward"]
    )
    weighted_edges = edges_with_degree.select(
        "src", "dst", "forward", lit(damping) / col("count"), lit(0.0)
    )
    restarts = seeds.select("host", "host", "is_trusted", lit(0.0), lit(1 - damping))
    restarts = (
        restarts.toDF("src", "dst", "forward", "passed", "given").dropna().distinct()
    )
    if distrust_per_link:
        restarts_with_degree = restarts.join(
            degrees.rows.filter("NOT forward"), ["src", "forward"], "left"
        )
        restarts = restarts_with_degree.selectExpr(
            "src", "dst", "forward", "passed", "given * nvl(count, 1) AS given"
        )
    transitions = materialize(restarts.union(weighted_edges))

    score_aggs = (
        expr("sum(if(forward, trust * passed + given, 0D)) AS trust"),
        expr("sum(if(forward, 0D, distrust * passed + given)) AS distrust"),
    )
    with partitioned_links(transitions.rows, transitions.n_rows) as links:
        scores = aggregate_messages(
            links.rows.filter("given > 0").selectExpr(
                "*", "0D AS trust", "0D AS distrust"
            ),
            *score_aggs,
        )
        for iteration_batch in batched(range(iterations), STEPS_PER_CHECKPOINT):
            for _ in iteration_batch:
                scores = aggregate_messages(links.send(scores), *score_aggs)
            scores = checkpoint(scores)
    distinct_edges.discard()
    degrees.discard()
    return scores.withColumnRenamed("vertex", "host")


def seed_hosts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_terms: Collection[str] = BLOCKED_TERMS,
    *,
    url_col: str = "url",
) -> DataFrame:
    """Return ``host`` and ``is_trusted`` for hosts with a blocked term or the same rule verdict on most pages."""
    urls = pages.select(
        url_host(column(url_col)).alias("host"), url_path(column(url_col)).alias("path")
    )
    verdicts = urls.select(
        "host",
        _first_matching_rule(col("host"), col("path"), rules).verdict.alias("verdict"),
    )
    hosts = verdicts.groupBy("host").agg(
        expr("2 * count_if(verdict = 'allow') > count(*) AS is_allowed"),
        expr("2 * count_if(verdict = 'block') > count(*) AS is_blocked"),
    )
    has_blocked_term = arrays_overlap(
        split("host", "[^a-z]+"), nested_literal(list(blocked_terms), "array<string>")
    )
    seeds = hosts.filter(has_blocked_term | col("is_allowed") | col("is_blocked"))
    return seeds.select(
        "host", (col("is_allowed") & ~has_blocked_term).alias("is_trusted")
    )


def link_edges(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Build edges from each page's host (``src``) to the hosts it links to (``dst``). Null HTML yields no edges."""

    def extract_target_host(tag: Column) -> Column:
        return ascii_lower(
            regexp_extract(
                regexp_extract(tag, attribute_pattern("href"), 1), _LINKED_HOST, 1
            )
        )

    target_hosts = transform(
        F.filter(anchor_tags(column(html_col)), lambda tag: tag.contains("//")),
        extract_target_host,
    )
    edges = pages.select(
        url_host(column(url_col)).alias("src"),
        explode(array_distinct(target_hosts)).alias("dst"),
    )
    return edges.filter("src != '' AND dst != ''")


def mirror_edges(pages: DataFrame, *, url_col: str = "url") -> DataFrame:
    """Build bidirectional edges between a site and its ``www.``, mobile and blog hosts so they share its reputation."""
    hosts = pages.select(url_host(column(url_col)).alias("host"))
    mirrors = hosts.withColumn(
        "site", regexp_replace("host", _MIRROR_PREFIX, "")
    ).filter("site != host")
    return mirrors.selectExpr("stack(2, host, site, site, host) AS (src, dst)")


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to a slash, query or fragment, lowercasing ASCII letters only."""
    return ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def _first_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'.")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_dicts = [rule._asdict() for rule in sorted_rules]
    rule_array = nested_literal(
        rule_dicts, "array<struct<verdict:string,host:string,path:string>>"
    )

    def matches_url(rule: Column) -> Column:
        return concat(lit("."), host).endswith(
            concat(lit("."), rule.host)
        ) & path.startswith(rule.path)

    return get(F.filter(rule_array, matches_url), 0)
