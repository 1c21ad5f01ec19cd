"""Queries that run the spell and creature extractors together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomegraph.jobs import sites
from tomegraph.operators.pages import select_latest_pages
from tomegraph.scratch import new_scratch_path
from tomegraph.site_rules import SiteRules
from tomegraph.sources.page_files import write_saved_site
from tomegraph.sources.tables import read_table, table_path

# Rules that also match the categories, templates and legacy CSS class names that the default rules skip.
LENIENT_RULES = SiteRules(
    content_classes=("article-content", "article-content-old"),
    seed_pattern="monster-listings/[A-Za-z-]+/[a-z]",
    seed_exclusions=(),
    hub_texts=("Subpages", "Subpages:"),
    child_classes=("page new parent", "page new"),
    name_classes=("title", "title big"),
    spell_classes=("spell", "spell rare"),
)

_FETCH_LOGS = ("spell_pages", "bestiary_pages")


def saved_site_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both sites as directories of HTML files and extract spell and creature records from them."""
    site_dirs = [new_scratch_path(spark, name) for name in _FETCH_LOGS]
    for name, site_dir in zip(_FETCH_LOGS, site_dirs):
        write_saved_site(
            select_latest_pages(read_table(spark, data_dir, name), "html"), site_dir
        )
    output_paths = new_scratch_path(spark, "collection"), new_scratch_path(
        spark, "creatures"
    )
    return sites.extract_saved_sites(spark, *site_dirs, *output_paths).rows


def site_rules_trial(
    spark: SparkSession, data_dir: str, rules: SiteRules = LENIENT_RULES
) -> DataFrame:
    """Report which records more lenient site rules would insert, delete, update or leave unchanged."""
    return sites.try_site_rules(
        spark, *(table_path(data_dir, name) for name in _FETCH_LOGS), rules
    ).rows


def spell_compendium_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the compendium and return each spell with the creatures whose pages link to it."""
    log_paths = (table_path(data_dir, name) for name in _FETCH_LOGS)
    compendium = sites.export_compendium(
        spark, *log_paths, new_scratch_path(spark, "compendium")
    ).rows
    return compendium.select("url", "title", "casters", "n_casters")
