"""Queries that crawl the stored bestiary and audit that crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomegraph.jobs.bestiary import bestiary_to_graph, export_creatures
from tomegraph.operators import bestiary
from tomegraph.plans import inputs
from tomegraph.scratch import new_scratch_path
from tomegraph.sources.tables import read_table, table_path


def bestiary_seed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which index page links are crawl seeds and why the others are rejected."""
    return bestiary.audit_seeds(read_table(spark, data_dir, "bestiary_pages"))


def bestiary_hub_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify hub pages and list each hub's child links."""
    return bestiary.classify_hub_pages(_read_bestiary_pages(spark, data_dir))


def creature_page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's creature name and where on the page it was found."""
    return bestiary.extract_names(_read_bestiary_pages(spark, data_dir))


def creature_spell_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the spells that each page links to, taking each name from the URL's last path segment."""
    return bestiary.extract_spell_references(_read_bestiary_pages(spark, data_dir))


def crawl_frontier_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL that the crawl reaches from the index pages, with its crawl depth."""
    return bestiary.crawl_frontier(_read_bestiary_pages(spark, data_dir))


def unreached_creature_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored pages that the crawl silently misses, with the reason for each."""
    return bestiary.find_unreached_pages(_read_bestiary_pages(spark, data_dir))


def hub_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hubs on a cycle of child links, which would make a naive crawl loop forever."""
    return bestiary.find_hub_cycles(_read_bestiary_pages(spark, data_dir))


def creature_crawl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawled creature records as JSON arrays and read them back."""
    return export_creatures(
        spark,
        table_path(data_dir, "bestiary_pages"),
        new_scratch_path(spark, "creatures"),
    ).rows


def bestiary_to_spell_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl, index inversion and GEXF export as one job, and return the graph's coloured edges."""
    return bestiary_to_graph(
        spark,
        table_path(data_dir, "bestiary_pages"),
        new_scratch_path(spark, "bestiary"),
    ).rows


def _read_bestiary_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_for_parsing(spark, data_dir, "bestiary_pages")
