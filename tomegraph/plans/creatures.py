"""Queries that relate creatures to the spell collection and to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomegraph.jobs import models
from tomegraph.operators import cooccurrence, linking, search, similarity
from tomegraph.operators.repertoires import Repertoires, distinct_creature_spells
from tomegraph.plans import inputs
from tomegraph.scratch import new_scratch_path, save


def searched_spell_casters(
    spark: SparkSession, data_dir: str, page_size: int = 0
) -> DataFrame:
    """Find the creatures that can cast each spell matched by the low-level, verbal-only search."""
    matched_spells = search.search_documents(
        inputs.spells(spark, data_dir, *search.SEARCH_FIELDS)
    )
    return linking.find_casters(
        matched_spells, inputs.creatures(spark, data_dir), page_size
    )


def unresolved_spell_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells that are referenced by creatures but missing from the collection."""
    return linking.find_unresolved_references(
        inputs.creatures(spark, data_dir), inputs.spells(spark, data_dir, "title")
    )


def spell_reference_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unresolved spell references to titles at an edit distance of one."""
    return linking.repair_references(
        inputs.creatures(spark, data_dir), inputs.spells(spark, data_dir, "title")
    )


def creature_school_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each creature's spells by school."""
    return linking.school_profiles(
        inputs.creatures(spark, data_dir),
        inputs.spells(spark, data_dir, "title", "school"),
    )


def creature_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creatures into eight clusters by spell school and write the cluster profiles."""
    docs = inputs.read_for_parsing(spark, data_dir, "spell_docs")
    return models.find_archetypes(
        inputs.creatures(spark, data_dir), docs, new_scratch_path(spark, "archetypes")
    ).rows


def spell_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for spells cast by the same creatures."""
    return cooccurrence.spell_cooccurrence(_load_repertoires(spark, data_dir))


def similar_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of creatures whose spell sets have a high Jaccard similarity."""
    return similarity.similar_creatures(_load_repertoires(spark, data_dir))


def spell_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict one of a creature's spells from its other spells."""
    return cooccurrence.association_rules(_load_repertoires(spark, data_dir))


def creature_spell_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommended spells per creature, along with the spell held out for evaluation."""
    return models.suggest_spells(inputs.creatures(spark, data_dir)).rows


def _load_repertoires(spark: SparkSession, data_dir: str) -> Repertoires:
    return Repertoires.of(
        save(distinct_creature_spells(inputs.creatures(spark, data_dir))).rows
    )
