"""Input table readers shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomegraph.sources.documents import parse_valid_documents
from tomegraph.sources.edge_lists import parse_edges
from tomegraph.sources.index_files import index_entries
from tomegraph.sources.tables import read_table, spread

# The refresh queries treat rows before this timestamp as already processed, and the rest as new.
REFRESH_CUTOFF = "2025-03-22 00:00:00"


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of HTML or JSON, partitioned across the available cores for parsing."""
    return spread(read_table(spark, data_dir, name))


def spells(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the valid spell documents, parsing ``fields`` into typed columns."""
    return parse_valid_documents(
        read_for_parsing(spark, data_dir, "spell_docs"), *fields
    )


def creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the creature records."""
    return read_table(spark, data_dir, "creatures")


def published_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of the published index."""
    return index_entries(read_for_parsing(spark, data_dir, "index_lines"))


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edge list, skipping lines that do not contain an edge."""
    return parse_edges(read_table(spark, data_dir, "edge_lines"))


def split_at_cutoff(
    rows: DataFrame, time_column: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those before ``cutoff`` and those at or after it."""
    is_before_cutoff = f"{time_column} < TIMESTAMP_NTZ '{cutoff}'"
    return rows.filter(is_before_cutoff), rows.filter(f"NOT {is_before_cutoff}")
