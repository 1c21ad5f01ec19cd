"""Export a coloured directed graph as GEXF for viewers, or as tables when it is too large for one document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    when,
)

from tomegraph.sources.filesystem import renumber_part_files, publishing

# Templates for a GEXF 1.2 document.
_GEXF_HEADER = """<?xml version="1.0" encoding="UTF-8"?>
<gexf xmlns="http://www.gexf.net/1.2draft" xmlns:viz="http://www.gexf.net/1.2draft/viz" version="1.2">
<graph defaultedgetype="directed" mode="static">
<nodes>"""
_GEXF_SECTION_SEPARATOR = "</nodes>\n<edges>"
_GEXF_FOOTER = "</edges>\n</graph>\n</gexf>"
_NODE_TEMPLATE = (
    '<node id="%s" label="%s"><viz:color r="%s" g="%s" b="%s" a="%s"/>%s</node>'
)
_POSITION_TEMPLATE = '<viz:position x="%s" y="%s" z="0.0"/>'
_EDGE_TEMPLATE = '<edge id="%s" source="%s" target="%s"/>'

_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def write_gexf(vertices: DataFrame, edges: DataFrame, path: str) -> None:
    """Write a GEXF document to a new directory as part files to be concatenated in filename order.

    ``vertices`` requires ``id`` and ``color``, with optional ``x`` and ``y``; ``edges`` requires ``src`` and ``dst``.
    Order within a section does not matter, so all part files are written in parallel without a sort.
    """
    spark = vertices.sparkSession
    position_xml = (
        format_string(_POSITION_TEMPLATE, "x", "y")
        if "x" in vertices.columns
        else lit("")
    )
    color_cols = [f"color.{channel}" for channel in "rgba"]
    node_xml = format_string(
        _NODE_TEMPLATE, _node_id("id"), _escape_xml("id"), *color_cols, position_xml
    )
    edge_xml = format_string(
        _EDGE_TEMPLATE, monotonically_increasing_id(), _node_id("src"), _node_id("dst")
    )
    single_row_df = spark.range(1, numPartitions=1)
    sections = [
        single_row_df.select(lit(_GEXF_HEADER)),
        vertices.select(node_xml),
        single_row_df.select(lit(_GEXF_SECTION_SEPARATOR)),
        edges.select(edge_xml),
        single_row_df.select(lit(_GEXF_FOOTER)),
    ]
    with publishing(spark, path) as staging_dir:
        reduce(DataFrame.union, sections).toDF("value").write.text(staging_dir)
        renumber_part_files(spark, staging_dir, ".txt")


def write_graph_tables(
    vertices: DataFrame, edges: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Atomically write the ``nodes`` and ``edges`` tables to a new directory as Parquet or CSV."""
    with publishing(vertices.sparkSession, path) as staging_dir:
        vertices.select("id", "kind", "color.*").write.save(
            f"{staging_dir}/nodes", file_format, **_FORMAT_OPTIONS[file_format]
        )
        edges.select("src", "dst").write.save(
            f"{staging_dir}/edges", file_format, **_FORMAT_OPTIONS[file_format]
        )


def read_graph_tables(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Read the node and edge tables written by ``write_graph_tables``."""

    def load_table(table_name: str, schema: str) -> DataFrame:
        return spark.read.load(
            f"{path}/{table_name}", file_format, schema, **_FORMAT_OPTIONS[file_format]
        ).fillna("")

    return load_table(
        "nodes", "id string, kind string, r int, g int, b int, a int"
    ), load_table("edges", "src string, dst string")


def _escape_xml(col_name: str) -> Column:
    escaped = regexp_replace(col_name, _INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")
    for character, entity in _XML_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def _node_id(col_name: str) -> Column:
    """Build an XML-escaped node ID, appending a hash to avoid collisions if it has invalid XML characters."""
    return concat_ws(
        "#",
        _escape_xml(col_name),
        when(col(col_name).rlike(_INVALID_XML_CHARS), sha2(col_name, 256)),
    )
