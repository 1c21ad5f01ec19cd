"""Queries that search, load and summarise the spell documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomegraph.jobs import collection, models
from tomegraph.jobs import search as search_jobs
from tomegraph.operators import catalogue, search
from tomegraph.plans import inputs
from tomegraph.scratch import new_scratch_path, save
from tomegraph.sources.documents import parse_documents
from tomegraph.sources.json_files import parse_json_column
from tomegraph.sources.tables import table_path


def spell_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find verbal-only wizard or sorcerer spells up to level 4."""
    return search_jobs.search_documents(
        spark, table_path(data_dir, "spell_docs"), new_scratch_path(spark, "titles")
    ).rows


def spell_search_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find verbal-only sorcerer spells of levels 0 to 4 using the SQL view ``spells``."""
    return search_jobs.search_sql(spark, table_path(data_dir, "spell_docs")).rows


def spell_search_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find verbal-only sorcerer spells up to level 4, matching class and component case-insensitively."""
    return search_jobs.search_ignore_case(
        spark, table_path(data_dir, "spell_docs")
    ).rows


def spell_search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the titles from the wizard-or-sorcerer search into ordered chunks of a single line."""
    matches = search.search_documents(
        inputs.spells(spark, data_dir, *search.SEARCH_FIELDS)
    )
    return search.join_titles(save(matches.select("doc_id", "title")))


def spell_search_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents matched by some, but not all, of the three built-in searches."""
    flagged = search.with_search_flags(
        inputs.spells(spark, data_dir, *search.SEARCH_FIELDS)
    )
    flags = flagged.select("doc_id", "title", *search.SEARCH_FLAGS)
    return flags.filter(
        "int(by_documents) + int(by_sql) + int(by_ignore_case) IN (1, 2)"
    )


def spell_search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents passing each filter of each built-in search, to show where the searches diverge."""
    return search.search_funnel(inputs.spells(spark, data_dir, "classes", "casting"))


def spell_search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facet counts by class, maximum level and component for a search form."""
    return search.search_facets(inputs.spells(spark, data_dir, "classes", "casting"))


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and titles matched by each saved search."""
    documents_path = table_path(data_dir, "spell_docs")
    searches_path = table_path(data_dir, "saved_searches")
    return search_jobs.run_saved_searches(
        spark, documents_path, searches_path, new_scratch_path(spark, "matches")
    ).rows


def spell_tags_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document to its title, class-level tags and components."""
    return search.spell_tags(
        inputs.spells(spark, data_dir, *search.SEARCH_FIELDS)
    ).drop("stored_at")


def spell_documents_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid documents into a typed nested table and quarantine the rest."""
    output_path = new_scratch_path(spark, "spells")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return collection.load_typed_documents(
        spark, table_path(data_dir, "spell_docs"), output_path, quarantine_path
    ).rows


def spell_documents_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid documents with a schema inferred from all of them, to expose undeclared fields."""
    valid_docs = parse_documents(
        inputs.read_for_parsing(spark, data_dir, "spell_docs"), "title"
    ).filter("is_object")
    return parse_json_column(valid_docs.select("doc_id", "doc"), "doc")


def spell_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each JSON type at every field path in the collection."""
    return catalogue.profile_schema(
        inputs.read_for_parsing(spark, data_dir, "spell_docs")
    )


def spell_collection_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the documents in batches and return the latest document for each title."""
    docs = inputs.read_for_parsing(spark, data_dir, "spell_docs")
    return collection.upsert_documents(
        docs, new_scratch_path(spark, "titles"), new_scratch_path(spark, "quarantine")
    ).rows


def class_spell_lists(
    spark: SparkSession, data_dir: str, page_size: int = 0
) -> DataFrame:
    """Aggregate spell titles into a delimited string per class and level."""
    return catalogue.class_spell_lists(
        inputs.spells(spark, data_dir, "title", "classes"), page_size
    )


def description_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from description words to documents."""
    return catalogue.build_word_index(inputs.spells(spark, data_dir, "description"))


def description_word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word index in bounded blocks, for posting lists too large for one row."""
    return catalogue.build_word_postings(inputs.spells(spark, data_dir, "description"))


def spell_school_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's school from its description, including documents with no extracted school."""
    return models.classify_schools(
        inputs.read_for_parsing(spark, data_dir, "spell_docs")
    ).rows
