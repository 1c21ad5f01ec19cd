"""Schemas and readers for the input tables produced by the crawlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FETCH_SCHEMA = "fetch_id bigint, url string, html string, fetched_at timestamp_ntz"

SCHEMAS = {
    "spell_pages": _FETCH_SCHEMA,
    "bestiary_pages": _FETCH_SCHEMA,
    "pages": "page_id bigint, url string, html string",
    "spell_docs": "doc_id bigint, doc string, stored_at timestamp_ntz",
    "creatures": "record_id bigint, name string, spells array<string>, link string, scraped_at timestamp_ntz",
    "index_lines": "line_id bigint, line string",
    "edge_lines": "line_id bigint, site string, line string, seen_at timestamp_ntz",
    "saved_searches": "search_id bigint, classes array<string>, max_level int, component string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan if needed so that parsing uses all cores.

    Only small inputs with few files are shuffled. Their partition count can overstate parallelism, since a
    single row group may span all splits.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_parallel = (
        df.rdd.getNumPartitions() > 2 * n_cores or 2 * len(df.inputFiles()) > n_cores
    )
    return df if is_parallel else df.repartition(n_cores)
