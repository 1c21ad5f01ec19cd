"""Jobs that search the spell collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from tomegraph.jobs.collection import (
    collection_table,
    documents_table,
    read_collection,
    titles_table,
    typed_table,
)
from tomegraph.jobs.corpus import scan_pages
from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators import search
from tomegraph.operators.spells import build_spells
from tomegraph.scratch import MaterializedTable, save
from tomegraph.site_rules import DEFAULT_RULES, SiteRules
from tomegraph.sources.documents import (
    parse_valid_documents,
    scan_documents,
    to_documents,
)
from tomegraph.sources.filesystem import renumber_part_files, publishing
from tomegraph.sources.tables import SCHEMAS


def scan_spells(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id`` and the searchable fields from JSON documents or any spell table written by the jobs.

    Records extracted from pages use their URL as ``doc_id``. Any other stored table is rejected.
    """
    fields = search.SEARCH_FIELDS
    if (typed := typed_table(spark, path)).is_stored():
        return typed.read().select("doc_id", *fields)
    if (documents := documents_table(spark, path)).is_stored():
        return parse_valid_documents(
            documents.read(), "url", *fields
        ).withColumnRenamed("url", "doc_id")
    if (titles := titles_table(spark, path)).is_stored():
        return parse_valid_documents(titles.read().select("doc_id", "doc"), *fields)
    if collection_table(spark, path).exists():
        return read_collection(spark, path).selectExpr("url AS doc_id", *fields)
    return parse_valid_documents(
        scan_documents(spark, path, in_file_order=False).select("doc_id", "doc"),
        *fields,
    )


def write_titles(
    matches: MaterializedTable,
    path: str,
    titles_per_chunk: int = search.TITLES_PER_PIECE,
) -> None:
    """Write delimited titles to a new directory as part files that form one line when concatenated in name order."""
    spark = matches.rows.sparkSession
    last_chunk = (matches.n_rows - 1) // titles_per_chunk
    chunks = search.join_titles(matches, titles_per_chunk)
    with publishing(spark, path) as staging:
        if last_chunk > 0:
            chunks.filter(f"piece < {last_chunk}").write.partitionBy("piece").text(
                staging, lineSep=search.TITLE_SEPARATOR
            )
        chunks.filter(f"piece = {last_chunk}").write.partitionBy("piece").mode(
            "append"
        ).text(staging)
        renumber_part_files(spark, staging, ".txt")


def search_documents(
    spark: SparkSession,
    collection: str,
    output: str,
    classes: Sequence[str] = search.CLASSES,
    max_level: int = search.MAX_LEVEL,
    component: str = search.COMPONENT,
) -> JobResult:
    """Find single-component spells of the given classes and write their concatenated titles to a new directory."""
    matches = _materialize_matches(
        search.search_documents(
            scan_spells(spark, collection), classes, max_level, component
        )
    )
    write_titles(matches, output)
    return finish_job(
        "search_documents", matches.rows, n_matches=matches.n_rows, output=output
    )


def search_sql(
    spark: SparkSession,
    collection: str,
    spell_class: str = search.CLASS,
    levels: Sequence[int] = search.LEVELS,
    component: str = search.COMPONENT,
) -> JobResult:
    """Register the simplified spells as the ``spells`` view and query it with Spark SQL."""
    matches = _materialize_matches(
        search.search_sql(
            scan_spells(spark, collection), spell_class, levels, component
        )
    )
    return finish_job("search_sql", matches.rows, n_matches=matches.n_rows)


def search_ignore_case(
    spark: SparkSession,
    collection: str,
    spell_class: str = search.CLASS,
    max_level: int = search.MAX_LEVEL,
    component: str = search.COMPONENT,
) -> JobResult:
    """Find spells by class and second casting value, matching both case-insensitively."""
    matches = _materialize_matches(
        search.search_ignore_case(
            scan_spells(spark, collection), spell_class, max_level, component
        )
    )
    return finish_job("search_ignore_case", matches.rows, n_matches=matches.n_rows)


def run_saved_searches(
    spark: SparkSession, collection: str, searches: str, output: str
) -> JobResult:
    """Run the searches in a Parquet table in one pass, write the matches, and return counts per search."""
    searches_df = spark.read.schema(SCHEMAS["saved_searches"]).parquet(searches)
    matches = search.match_searches(
        scan_spells(spark, collection), search.index_searches(searches_df)
    )
    with publishing(spark, output) as staging:
        matches.write.parquet(staging)
    output_df = spark.read.schema(matches.schema).parquet(output)
    return finish_job(
        "run_saved_searches",
        search.summarise_matches(searches_df, output_df),
        output=output,
    )


def pages_to_search(
    spark: SparkSession, pages: str, documents: str, rules: SiteRules = DEFAULT_RULES
) -> JobResult:
    """Extract spells, store them as JSON documents, and run the three built-in searches on the stored table."""
    table = documents_table(spark, documents)
    table.replace(to_documents(build_spells(scan_pages(spark, pages), rules)))
    flagged = search.with_search_flags(
        parse_valid_documents(table.read(), "url", *search.SEARCH_FIELDS)
    )
    matches = save(
        flagged.select("url", "title", *search.SEARCH_FLAGS).filter(
            " OR ".join(search.SEARCH_FLAGS)
        ),
        **{f"n_{flag}": count_if(flag) for flag in search.SEARCH_FLAGS},
    )
    return finish_job("pages_to_search", matches.rows, **matches.totals)


def _materialize_matches(matches: DataFrame) -> MaterializedTable:
    return save(matches.select("doc_id", "title"))
