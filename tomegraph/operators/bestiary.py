"""Extract creature records from index, hub and creature pages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    coalesce,
    expr,
    lit,
    transform,
    when,
)

from tomegraph.functions import dom, markup, text
from tomegraph.functions.columns import holds, coalesce_array
from tomegraph.operators import connectivity
from tomegraph.operators.pages import (
    select_latest_pages,
    page_hrefs,
    drop_superseded_fetches,
)
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import MaterializedTable, save
from tomegraph.site_rules import DEFAULT_RULES, SiteRules


def classify_seed_link(href: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    """Return ``'seed'`` for a crawl seed, otherwise the rejection reason: ``'no_match'`` or ``'template'``."""
    is_excluded = _contains_any(href, rules.seed_exclusions)
    return (
        when(~href.rlike(rules.seed_pattern), "no_match")
        .when(is_excluded, "template")
        .otherwise("seed")
    )


def audit_seeds(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return the seed verdict and anchor count for each distinct href on each index page."""
    index_pages = page_hrefs(pages.filter(F.col("url").endswith(rules.index_ending)))
    href_counts = (
        index_pages.selectExpr("url AS index_url", "explode(hrefs) AS href")
        .groupBy("index_url", "href")
        .count()
    )
    return href_counts.select(
        "index_url",
        "href",
        classify_seed_link(F.col("href"), rules).alias("verdict"),
        F.col("count").alias("n_anchors"),
    )


def classify_hub_pages(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return ``url``, ``is_hub`` and ``children`` for every page. Only hubs have children."""
    return select_latest_pages(
        _with_hub_fields(_with_parsed_html(pages, rules, _hub_candidate_html(rules))),
        "is_hub",
        "children",
    )


def extract_names(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return ``url``, ``name`` and the name's ``origin``: the title paragraph, the text beside the level, or the URL."""
    return select_latest_pages(
        _with_name(_with_parsed_html(pages, rules)), "name", "origin"
    )


def extract_spell_references(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``url``, ``position``, ``href`` and ``spell`` for each anchor with a spell CSS class."""
    anchors = select_latest_pages(
        pages.withColumn("hrefs", _spell_hrefs(rules)), "hrefs"
    )
    references = anchors.selectExpr("url", "posexplode(hrefs) AS (position, href)")
    return references.withColumn("spell", text.slug_title("href"))


def with_creature_fields(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``is_hub``, ``children``, ``name``, ``origin``, ``spell_hrefs`` and ``spells`` to each row."""
    parsed_pages = _with_name(
        _with_hub_fields(_with_parsed_html(pages, rules))
    ).withColumn("spell_hrefs", _spell_hrefs(rules))
    return parsed_pages.withColumn(
        "spells", transform("spell_hrefs", lambda href: text.slug_title(href))
    )


def with_discovered_urls(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``discoveries``: the seed and child URLs that a crawler would enqueue from the page."""
    seeds = F.filter(
        coalesce_array("index_links"),
        lambda href: classify_seed_link(href, rules) == "seed",
    )
    return _with_navigation_fields(pages, rules).withColumn(
        "discoveries", array_union("children", seeds)
    )


def is_below_index(url: Column, rules: SiteRules = DEFAULT_RULES) -> Column:
    """Check whether a URL is under a bestiary path, excluding the index page itself."""
    return url.contains(rules.index_ending) & ~url.endswith(rules.index_ending)


def crawl_frontier(
    pages: DataFrame, max_depth: int | None = None, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return every reachable ``url`` with its minimum ``depth`` and its ``kind``: hub, creature or missing."""
    latest_pages, reachable = _crawl(
        _with_navigation_fields(pages, rules), rules, max_depth=max_depth
    )
    kind_expr = "CASE WHEN is_hub THEN 'hub' WHEN NOT is_hub THEN 'creature' ELSE 'missing' END AS kind"
    return reachable.join(latest_pages, "url", "left").selectExpr(
        "url", "depth", kind_expr
    )


def build_creatures(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES, with_hrefs: bool = False
) -> DataFrame:
    """Return ``name``, ``spells`` and ``link`` per reachable creature page, plus ``spell_hrefs`` if ``with_hrefs``.

    Only the latest version of each page is parsed, and only once; the graph traversal processes links only.
    """
    output_cols = ["name", "spells", *["spell_hrefs"] * with_hrefs]
    parsed_pages = _with_index_links(
        with_creature_fields(drop_superseded_fetches(pages), rules), rules
    )
    latest_pages, reachable = _crawl(parsed_pages, rules, *output_cols)
    return (
        latest_pages.filter("NOT is_hub")
        .join(reachable, "url")
        .selectExpr(*output_cols, "url AS link")
    )


def find_unreached_pages(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Find stored bestiary pages that the crawl cannot reach, with the reason: filtered, behind_hub or unlinked."""
    latest_pages, reachable = _crawl(_with_navigation_fields(pages, rules), rules)
    index_links = latest_pages.selectExpr(
        "explode(index_links) AS url", "true AS on_index"
    )
    hub_links = latest_pages.selectExpr("explode(children) AS url", "false AS on_index")
    linked_urls = (
        index_links.union(hub_links)
        .groupBy("url")
        .agg(bool_or("on_index").alias("on_index"))
    )
    reason_expr = "CASE WHEN on_index THEN 'filtered' WHEN NOT on_index THEN 'behind_hub' ELSE 'unlinked' END AS reason"
    unreachable = latest_pages.filter(is_below_index(F.col("url"))).join(
        reachable, "url", "left_anti"
    )
    return unreachable.join(linked_urls, "url", "left").selectExpr(
        "url", "is_hub", reason_expr
    )


def find_hub_cycles(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Find hubs that are part of a cycle, grouped by strongly connected component."""
    hubs = save(classify_hub_pages(pages, rules).filter("is_hub")).rows
    return connectivity.find_cyclic_components(_build_hub_edges(hubs).rows).toDF(
        "url", "group_id", "group_size"
    )


def _crawl(
    parsed_pages: DataFrame,
    rules: SiteRules,
    *extra_cols: str,
    max_depth: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the latest pages with their links and ``extra_cols``, and each reachable ``url`` with its ``depth``.

    The BFS traverses only hub-to-hub edges. The far more numerous non-hub children are added in a single step.
    """
    latest_pages = save(
        select_latest_pages(
            parsed_pages, "is_hub", "children", "index_links", *extra_cols
        )
    ).rows
    hubs = latest_pages.filter("is_hub").select("url", "children")
    seeds = latest_pages.selectExpr("explode(index_links) AS vertex").filter(
        classify_seed_link(F.col("vertex"), rules) == "seed"
    )
    hub_edges = _build_hub_edges(hubs)
    visited = connectivity.breadth_first_search(hub_edges, seeds, max_depth).toDF(
        "url", "depth"
    )
    children = hubs.join(visited, "url").selectExpr("explode(children)", "depth + 1")
    reachable = (
        visited.union(children).groupBy("url").agg(F.min("depth").alias("depth"))
    )
    return latest_pages, (
        reachable if max_depth is None else reachable.filter(f"depth <= {max_depth}")
    )


def _with_navigation_fields(pages: DataFrame, rules: SiteRules) -> DataFrame:
    return _with_index_links(
        _with_hub_fields(_with_parsed_html(pages, rules, _hub_candidate_html(rules))),
        rules,
    )


def _build_hub_edges(hubs: DataFrame) -> MaterializedTable:
    edges = hubs.selectExpr("url AS src", "explode(array_distinct(children)) AS dst")
    return save(skew_join(edges, hubs.selectExpr("url AS dst"), "dst", "left_semi"))


def _contains_any(col: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, map(col.contains, substrings), lit(False))


def _hub_candidate_html(rules: SiteRules) -> Column:
    """Null out the HTML of pages that cannot contain a hub marker, literal or entity-encoded, to skip parsing them."""
    return when(_contains_any(F.col("html"), [*rules.hub_texts, "&#"]), F.col("html"))


def _with_parsed_html(
    pages: DataFrame, rules: SiteRules, html: Column | str = "html"
) -> DataFrame:
    parsed_fields = dom.extract_bestiary_fields(
        html,
        rules.hub_texts,
        rules.child_classes,
        rules.name_classes,
        rules.level_classes,
    )
    return pages.withColumn("_parts", parsed_fields)


def _with_hub_fields(parsed_pages: DataFrame) -> DataFrame:
    children = coalesce_array(markup.hrefs(F.col("_parts.child_tags")))
    return parsed_pages.withColumns(
        {"is_hub": holds(F.col("_parts.is_hub")), "children": children}
    )


def _with_name(parsed_pages: DataFrame) -> DataFrame:
    name_from_page = text.strip(coalesce("_parts.title_text", "_parts.level_text"))
    name_from_url = text.slug_title(expr("left(url, length(url) - 1)"))
    origin = expr("""CASE WHEN _parts.title_text IS NOT NULL THEN 'title'
                WHEN _parts.level_text IS NOT NULL THEN 'level' ELSE 'url' END""")
    return parsed_pages.withColumns(
        {"name": coalesce(name_from_page, name_from_url), "origin": origin}
    )


def _with_index_links(pages: DataFrame, rules: SiteRules) -> DataFrame:
    is_index = F.col("url").endswith(rules.index_ending)
    return pages.withColumn(
        "index_links", when(is_index, markup.hrefs(markup.anchor_tags("html")))
    )


def _spell_hrefs(rules: SiteRules) -> Column:
    anchors = markup.anchor_tags("html")
    return markup.hrefs(
        F.filter(
            anchors,
            lambda tag: markup.attribute(tag, "class").isin(*rules.spell_classes),
        )
    )
