"""File I/O for creature records and the published spell-to-creatures index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact

from tomegraph.functions.columns import coalesce_array
from tomegraph.functions.json_values import STRING, list_of, parse_json_objects
from tomegraph.operators.grouping import PAGE_COLUMNS
from tomegraph.sources.json_files import (
    is_parquet,
    read_written_json,
    scan_json,
    scan_raw_json,
    write_json_lines,
)
from tomegraph.sources.tables import SCHEMAS, spread

CREATURE_SCHEMA = "name string, spells array<string>, link string"

# Field names in the published index. Downstream consumers depend on these.
SPELL_FIELD = "Sort"
CREATURES_FIELD = "Liste des créatures"


def scan_creatures(
    spark: SparkSession, path: str, layout: str | None = None
) -> DataFrame:
    """Read creature records from JSON Lines, JSON array or Parquet files."""
    if layout is None and is_parquet(spark, path):
        return spark.read.schema(CREATURE_SCHEMA).parquet(path)
    return scan_json(spark, path, CREATURE_SCHEMA, layout)


def scan_index_lines(
    spark: SparkSession, path: str, layout: str | None = None
) -> DataFrame:
    """Read an index from JSON Lines, JSON array or Parquet files as ``line_id`` and raw ``line``."""
    if layout is None and is_parquet(spark, path):
        return spread(spark.read.schema(SCHEMAS["index_lines"]).parquet(path))
    return scan_raw_json(spark, path, layout).toDF("line_id", "line")


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_object``, ``spell`` and ``creatures`` to each line. Values of the wrong type become null."""
    parsed_df = parse_json_objects(
        lines, "line", {SPELL_FIELD: STRING, CREATURES_FIELD: list_of(STRING)}
    )
    return parsed_df.withColumnsRenamed(
        {SPELL_FIELD: "spell", CREATURES_FIELD: "creatures"}
    )


def index_entries(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``spell`` and ``creatures`` (with nulls removed) for lines with a non-null spell."""
    entries_df = parse_index_lines(lines).filter("spell IS NOT NULL")
    return entries_df.select(
        "line_id",
        "spell",
        coalesce_array(array_compact("creatures")).alias("creatures"),
    )


def write_index(index: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``spell``, ``creatures`` and any pagination columns to a new directory as JSON Lines."""
    page_cols = [name for name in PAGE_COLUMNS if name in index.columns]
    entries_df = index.select("spell", "creatures", *page_cols).toDF(
        SPELL_FIELD, CREATURES_FIELD, *page_cols
    )
    write_json_lines(entries_df, path, single_file)


def read_index(spark: SparkSession, path: str, is_paged: bool = False) -> DataFrame:
    """Read ``spell`` and ``creatures`` from ``write_index`` output, plus pagination columns if ``is_paged``."""
    page_cols = PAGE_COLUMNS if is_paged else ()
    schema = ", ".join(
        [
            f"`{SPELL_FIELD}` string",
            f"`{CREATURES_FIELD}` array<string>",
            *(f"{name} int" for name in page_cols),
        ]
    )
    return read_written_json(spark, path, schema, "lines").toDF(
        "spell", "creatures", *page_cols
    )
