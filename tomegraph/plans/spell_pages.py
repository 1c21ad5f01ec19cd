"""Queries that extract spells from stored listing and spell pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tomegraph.functions import spell_fields
from tomegraph.jobs.collection import (
    load_collection,
    refresh_collection,
    replace_collection,
)
from tomegraph.jobs.search import pages_to_search
from tomegraph.operators import spells
from tomegraph.operators.pages import with_has_page
from tomegraph.plans import inputs
from tomegraph.scratch import new_scratch_path
from tomegraph.sources.tables import read_table, table_path


def spell_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract spell links from each listing page and flag whether the target page is stored."""
    links = spells.extract_listing_links(
        inputs.read_for_parsing(spark, data_dir, "spell_pages")
    )
    return with_has_page(links, read_table(spark, data_dir, "spell_pages"))


def spell_page_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title, content paragraphs and detected layout."""
    return spells.extract_paragraphs(
        inputs.read_for_parsing(spark, data_dir, "spell_pages")
    )


def spell_page_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's description: the paragraphs after the description marker, if present."""
    paragraphs = col("paragraphs")
    return spell_page_paragraphs(spark, data_dir).select(
        "url",
        (spell_fields.marker_position(paragraphs) > 0).alias("has_marker"),
        spell_fields.description(paragraphs).alias("description"),
    )


def spell_page_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's school with its label, link and speciality."""
    school = spell_fields.school(col("paragraphs")).alias("school")
    return (
        spell_page_paragraphs(spark, data_dir)
        .select("url", school)
        .select("url", "school.*")
    )


def spell_page_class_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the caster classes and levels for each page's spell."""
    return _explode_field_entries(spark, data_dir, spell_fields.class_levels)


def spell_page_casting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's casting entries as labelled scalars or lists."""
    return _explode_field_entries(spark, data_dir, spell_fields.casting)


def spell_page_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's effect entries, such as range and duration, with their links."""
    return _explode_field_entries(spark, data_dir, spell_fields.effects)


def spell_extraction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and incompletely extracted spells per listing page."""
    return spells.count_extraction_gaps(
        inputs.read_for_parsing(spark, data_dir, "spell_pages")
    )


def spell_collection_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the nested spell collection and return the stored rows."""
    return load_collection(
        spark,
        table_path(data_dir, "spell_pages"),
        new_scratch_path(spark, "collection"),
    ).rows


def spell_collection_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = inputs.REFRESH_CUTOFF
) -> DataFrame:
    """Load pages fetched before ``cutoff``, refresh with the rest, and report inserts, updates and deletes."""
    initial, incremental = inputs.split_at_cutoff(
        inputs.read_for_parsing(spark, data_dir, "spell_pages"), "fetched_at", cutoff
    )
    collection_path = new_scratch_path(spark, "collection")
    state_path = new_scratch_path(spark, "state")
    replace_collection(initial, collection_path, state_path)
    return refresh_collection(incremental, collection_path, state_path).rows


def spell_pages_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract spells from the raw pages and return those matched by any built-in search."""
    return pages_to_search(
        spark, table_path(data_dir, "spell_pages"), new_scratch_path(spark, "documents")
    ).rows


def _explode_field_entries(
    spark: SparkSession, data_dir: str, field: Callable[[Column], Column]
) -> DataFrame:
    entries = posexplode(field(col("paragraphs"))).alias("position", "entry")
    return (
        spell_page_paragraphs(spark, data_dir)
        .select("url", entries)
        .select("url", "position", "entry.*")
    )
