"""Extract nested spell records from listing pages and spell pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, struct, transform, when

from tomegraph.functions import dom, markup, spell_fields, urls
from tomegraph.operators.pages import select_latest_pages
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import save
from tomegraph.site_rules import DEFAULT_RULES, SiteRules
from tomegraph.sources.documents import SPELL_FIELDS

SITE_COLUMNS = ("url", "fetched_at", "fetch_id", "targets", *SPELL_FIELDS)

_MISSING_FIELD_CONDITIONS = {
    "n_no_title": "title IS NULL",
    "n_no_school": "school.value = ''",
    "n_bad_classes": "size(classes) = 0 OR array_contains(classes.class, '')",
    "n_bad_casting": "casting IS NULL OR array_contains(casting.type, '')",
    "n_bad_effects": "size(effects) = 0 OR array_contains(effects.type, '')",
    "n_no_description": "size(description) = 0",
}


def with_listed_targets(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``targets``: the absolute URLs of a listing page's items, in order, or null for other pages."""
    url = col("url")
    listing_html = when(url.endswith(rules.listing_ending), col("html"))
    hrefs = markup.hrefs(dom.listed_anchor_tags(listing_html, rules.listing_classes))
    return pages.withColumn(
        "targets", transform(hrefs, lambda href: urls.resolve(url, href))
    )


def extract_listing_links(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``listing_url``, ``position`` and ``target`` for each linked item on the listing pages."""
    listings = with_listed_targets(
        pages.filter(col("url").endswith(rules.listing_ending)), rules
    )
    return select_latest_pages(listings, "targets").selectExpr(
        "url AS listing_url", "posexplode(targets) AS (position, target)"
    )


def with_paragraphs(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Add ``title``, ``paragraphs`` and ``layout``, falling back to nested paragraphs if there are no direct ones."""
    return pages.withColumn(
        "_blocks", dom.extract_content_blocks("html", rules.content_classes)
    ).selectExpr(
        "*",
        "regexp_replace(_blocks.title, '<br ?/>', '<br>') AS title",
        """transform(
               if(size(_blocks.direct) > 0, _blocks.direct, concat(_blocks.nested, _blocks.wrapped)),
               paragraph -> replace(replace(paragraph, '<br/>', '<br>'), '<br />', '<br>')
           ) AS paragraphs""",
        """CASE WHEN size(_blocks.direct) > 0 THEN 'direct'
                WHEN size(_blocks.nested) + size(_blocks.wrapped) > 0 THEN 'fallback'
                ELSE 'none' END AS layout""",
    )


def extract_paragraphs(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return each page's ``url``, ``title``, ``paragraphs`` and ``layout``, keeping content as inner HTML."""
    return select_latest_pages(
        with_paragraphs(pages, rules), "title", "paragraphs", "layout"
    )


def with_spell_fields(
    contents: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Add the spell record fields parsed from ``paragraphs``."""
    paragraphs = col("paragraphs")
    return contents.withColumns(
        {
            "school": spell_fields.school(paragraphs),
            "classes": spell_fields.class_levels(paragraphs),
            "casting": spell_fields.casting(paragraphs),
            "effects": spell_fields.effects(paragraphs),
            "description": spell_fields.description(
                paragraphs, rules.description_marker
            ),
        }
    )


def extract_site(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return ``SITE_COLUMNS`` (fetch metadata, ``targets`` and spell fields) for every page, listed or not.

    Listings and contents are parsed in a single scan, and both sides of a self-join reuse the same shuffle.
    """
    if "fetch_id" not in pages.columns:
        pages = pages.selectExpr(
            "*", "cast(NULL AS timestamp_ntz) AS fetched_at", "bigint(NULL) AS fetch_id"
        )
    parsed = with_paragraphs(with_listed_targets(pages, rules), rules)
    contents = select_latest_pages(
        parsed, "fetched_at", "fetch_id", "targets", "title", "paragraphs"
    )
    return with_spell_fields(contents, rules).select(*SITE_COLUMNS)


def filter_listed_records(site: DataFrame) -> DataFrame:
    """Return the spell records whose URL appears in the ``targets`` of any page."""
    listed_urls = site.selectExpr(
        "explode(targets) AS url", "true AS is_listed"
    ).distinct()
    # Force a sort-merge join: Spark underestimates the size of an exploded table and would broadcast it.
    flagged = site.join(listed_urls.hint("merge"), "url", "left").fillna(
        {"is_listed": False}
    )
    return flagged.filter("is_listed").select("url", *SPELL_FIELDS)


def build_spells(pages: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Build one nested spell record for each stored page linked from a listing page."""
    return filter_listed_records(extract_site(pages, rules))


def count_extraction_gaps(
    pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Count the spells on each listing page that have no stored page or a field that failed to extract."""
    check_exprs = (
        f"{condition} AS {name}"
        for name, condition in _MISSING_FIELD_CONDITIONS.items()
    )
    site = save(
        extract_site(pages, rules).selectExpr("url", "targets", *check_exprs)
    ).rows
    listing_links = site.selectExpr(
        "url AS listing_url", "explode(array_distinct(targets)) AS target"
    )
    flags = site.selectExpr(
        "url AS target", "true AS has_page", *_MISSING_FIELD_CONDITIONS
    )
    counts = [count_if(name).alias(name) for name in _MISSING_FIELD_CONDITIONS]
    return (
        skew_join(listing_links, flags, "target", "left")
        .groupBy("listing_url")
        .agg(
            expr("count(*) AS n_listed"),
            expr("count_if(has_page IS NULL) AS n_missing"),
            *counts,
        )
    )


def compare_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two spell collections into ``url``, ``change`` and ``record``, using the new record where it exists."""
    record = struct(*SPELL_FIELDS)
    before = old.select("url", record.alias("old"))
    after = new.select("url", record.alias("new"))
    return before.join(after, "url", "full").selectExpr(
        "url",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                WHEN old = new THEN 'unchanged' ELSE 'updated' END AS change""",
        "coalesce(new, old) AS record",
    )
