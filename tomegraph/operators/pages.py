"""Operators for fetch logs, fetched pages and the links between pages.

Every ``pages`` argument accepts either a corpus (``url``, ``html``; one row per URL) or a fetch log,
which also has ``fetched_at`` and ``fetch_id``. The page for a URL is its latest successful fetch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
)

from tomegraph.functions import dom, markup, urls
from tomegraph.functions.columns import coalesce_array
from tomegraph.operators.grouping import newest
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import save

_VERSION_COLUMNS = ("fetched_at", "fetch_id", "precedence")


def pool(*logs: DataFrame) -> DataFrame:
    """Union fetch logs, adding a ``precedence`` column so that later logs win ties."""
    return reduce(
        DataFrame.unionByName,
        (log.withColumn("precedence", lit(i)) for i, log in enumerate(logs)),
    )


def select_latest_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """Select ``url`` and ``columns`` from the latest successful fetch of each URL.

    Call this after extraction so that the extracted fields are shuffled instead of the HTML.
    """
    version_cols = _available_version_columns(pages)
    fetched = pages.filter("url IS NOT NULL AND html IS NOT NULL").select(
        "url", *dict.fromkeys([*columns, *version_cols])
    )
    return (newest(fetched, ["url"], version_cols) if version_cols else fetched).select(
        "url", *columns
    )


def drop_superseded_fetches(pages: DataFrame) -> DataFrame:
    """Drop failed and outdated fetches before expensive parsing. They are identified without shuffling the HTML."""
    if not _available_version_columns(pages):
        return pages
    fetched = pages.filter("html IS NOT NULL").withColumn(
        "_version", struct(*_available_version_columns(pages))
    )
    latest = fetched.groupBy("url").agg(F.max("_version").alias("_version"))
    return skew_join(fetched, latest, ["url", "_version"]).drop("_version")


def fetch_history(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest successful fetch and its counts of fetches, failures and distinct bodies.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    digests = fetches.selectExpr(
        "url",
        "fetch_id",
        "fetched_at",
        "unhex(sha2(html, 256)) AS digest",
        "bigint(length(html)) AS n_chars",
    ).distinct()
    history = digests.groupBy("url").agg(
        expr(
            "max(if(digest IS NULL, NULL, struct(fetched_at, fetch_id, n_chars))) AS page"
        ),
        expr("count(*) AS n_fetches"),
        expr("count_if(digest IS NULL) AS n_failed"),
        expr("count(DISTINCT digest) AS n_versions"),
    )
    return history.selectExpr(
        "url",
        "page.fetch_id AS current_fetch_id",
        "page.n_chars",
        "n_fetches",
        "n_failed",
        "n_versions",
    )


def page_hrefs(pages: DataFrame) -> DataFrame:
    """Return each page's ``url`` and the decoded ``hrefs`` of all its anchors, in document order."""
    return select_latest_pages(pages.withColumn("hrefs", _all_hrefs()), "hrefs")


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor with an href: ``url``, ``position``, original ``href`` and absolute ``target``."""
    links = transform(
        "hrefs",
        lambda href, position: struct(
            position.alias("position"),
            href.alias("href"),
            urls.resolve(col("url"), href).alias("target"),
        ),
    )
    return page_hrefs(pages).select("url", inline(links))


def with_has_page(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a ``has_page`` flag indicating whether each link's ``target`` has a stored page."""
    stored = (
        pages.filter("html IS NOT NULL")
        .selectExpr("url AS target", "true AS has_page")
        .distinct()
    )
    joined = skew_join(save(links).rows, stored, "target", "left")
    return joined.fillna({"has_page": False}).select(*links.columns, "has_page")


def find_broken_links(pages: DataFrame) -> DataFrame:
    """Return HTTP(S) targets with no stored page, with the reason (failed or unfetched) and referrer statistics."""
    fetches = pages.select(
        "url",
        isnotnull("html").alias("has_page"),
        _all_hrefs().alias("hrefs"),
        *_available_version_columns(pages),
    )
    targets = transform(
        coalesce_array("hrefs"), lambda href: urls.resolve(col("url"), href)
    )
    # Prepend each URL to its own targets so that one aggregation sees a target's inbound links and fetch status.
    references = newest(
        fetches, ["url"], ["has_page", *_available_version_columns(pages)]
    ).select(
        "url",
        "has_page",
        posexplode(array_prepend(targets, col("url"))).alias("place", "target"),
    )
    http_references = references.filter(
        "startswith(target, 'http://') OR startswith(target, 'https://')"
    )
    per_page = http_references.groupBy("url", "target", "has_page").agg(
        expr("count_if(place > 0) AS n_links")
    )
    totals = per_page.groupBy("target").agg(
        expr("bool_or(has_page) FILTER (WHERE url = target) AS is_stored"),
        expr("sum(n_links) AS n_links"),
        expr("count_if(n_links > 0) AS n_pages"),
        expr("min(url) FILTER (WHERE n_links > 0) AS first_referrer"),
    )
    return totals.filter("n_links > 0 AND is_stored IS NOT TRUE").selectExpr(
        "target",
        "if(is_stored IS NULL, 'unfetched', 'failed') AS reason",
        "n_links",
        "n_pages",
        "first_referrer",
    )


def extract_articles(pages: DataFrame, container_tag: str = "article") -> DataFrame:
    """Add plain-text ``title`` and ``paragraphs`` columns and ``hrefs`` to arbitrary pages, without deduplicating."""
    return (
        pages.withColumn("_text", dom.extract_article_text("html", container_tag))
        .withColumns(
            {
                "title": col("_text.title"),
                "hrefs": coalesce_array(_all_hrefs()),
                "paragraphs": coalesce_array("_text.paragraphs"),
            }
        )
        .drop("_text")
    )


def _all_hrefs() -> Column:
    return markup.hrefs(markup.anchor_tags("html"))


def _available_version_columns(pages: DataFrame) -> list[str]:
    return [name for name in _VERSION_COLUMNS if name in pages.columns]
