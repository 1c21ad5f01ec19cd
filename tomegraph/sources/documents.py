"""Convert spell documents between schemaless JSON and typed nested rows.

In JSON a casting value is a string or a list. In a row these are two fields, ``value`` and ``items``,
of which at most one is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, to_json, transform

from tomegraph.functions.json_values import (
    INT,
    STRING,
    list_of,
    object_of,
    parse_json_objects,
    string_object_of,
)
from tomegraph.sources.json_files import is_parquet, scan_raw_json
from tomegraph.sources.tables import SCHEMAS, spread

SPELL_TYPES = {
    "title": "string",
    "school": "struct<type:string,value:string,link:string,speciality:string>",
    "classes": "array<struct<class:string,level:int>>",
    "casting": "array<struct<type:string,value:string,items:array<string>>>",
    "effects": "array<struct<type:string,value:string,link:string>>",
    "description": "array<string>",
}
SPELL_FIELDS = tuple(SPELL_TYPES)
SPELL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SPELL_TYPES.items()
)

_FIELD_READERS = {
    "url": STRING,
    "title": STRING,
    "school": string_object_of("type", "value", "link", "speciality"),
    "classes": list_of(object_of({"class": STRING, "level": INT})),
    "casting": list_of(
        object_of(
            {"type": STRING, "value": STRING, "items": list_of(STRING)},
            {"items": "value"},
        )
    ),
    "effects": list_of(string_object_of("type", "value", "link")),
    "description": list_of(STRING),
}


def scan_documents(
    spark: SparkSession,
    path: str,
    layout: str | None = None,
    in_file_order: bool = True,
) -> DataFrame:
    """Read ``doc_id`` and raw ``doc`` from a Parquet export, or from JSON files with IDs from ``scan_raw_json``."""
    if layout is None and is_parquet(spark, path):
        return spread(spark.read.schema(SCHEMAS["spell_docs"]).parquet(path))
    return scan_raw_json(spark, path, layout, in_file_order).toDF("doc_id", "doc")


def parse_documents(docs: DataFrame, *fields: str) -> DataFrame:
    """Add ``is_object`` and the typed ``fields`` (all by default). Values of the wrong type become null."""
    return parse_json_objects(
        docs, "doc", {name: _FIELD_READERS[name] for name in fields or SPELL_FIELDS}
    )


def parse_valid_documents(docs: DataFrame, *fields: str) -> DataFrame:
    """Return the documents that are JSON objects, with typed ``fields`` in place of ``doc``."""
    return parse_documents(docs, *fields).filter("is_object").drop("doc", "is_object")


def find_invalid_documents(docs: DataFrame) -> DataFrame:
    """Return exactly the rows that ``parse_valid_documents`` filters out."""
    return (
        parse_json_objects(docs, "doc", {}).filter("NOT is_object").select(docs.columns)
    )


def to_documents(spells: DataFrame) -> DataFrame:
    """Serialize typed spells to JSON in column ``doc``, writing null levels as empty strings."""

    def encode_class_entry(entry: Column) -> Column:
        level = coalesce(entry["level"].cast("variant"), lit("").cast("variant"))
        return entry.withField("level", level)

    def encode_casting_entry(entry: Column) -> Column:
        value = coalesce(entry["items"].cast("variant"), entry["value"].cast("variant"))
        return entry.withField("value", value).dropFields("items")

    encoded_columns = {
        "classes": transform("classes", encode_class_entry),
        "casting": transform("casting", encode_casting_entry),
    }
    return spells.withColumns(encoded_columns).select(to_json(struct("*")).alias("doc"))
