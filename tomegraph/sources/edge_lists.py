"""Line-delimited text I/O for edge lists and rank lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from tomegraph.sources.filesystem import renumber_part_files, publishing
from tomegraph.sources.json_files import is_parquet
from tomegraph.sources.tables import SCHEMAS

RANK_SEPARATOR = "->"


def scan_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``site`` and ``line`` from Parquet or text files. ``site`` is null for text files."""
    if is_parquet(spark, path):
        return (
            spark.read.schema(SCHEMAS["edge_lines"])
            .parquet(path)
            .select("line_id", "site", "line")
        )
    lines = spark.read.text(path)
    return lines.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "string(NULL) AS site",
        "value AS line",
    )


def write_edge_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` to text files in a new directory. Nulls become empty lines and line breaks become spaces."""
    with publishing(lines.sparkSession, path) as staging:
        lines.select(
            regexp_replace(coalesce("line", lit("")), r"[\r\n]", " ")
        ).write.text(staging)


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` on ASCII whitespace and add ``src``, ``dst`` (null where missing) and ``n_tokens``."""
    # Exploding a single-element array prevents downstream filters from re-evaluating the regex.
    tokens = explode(array(regexp_extract_all("line", lit(r"\S++"), 0)))
    return (
        lines.withColumn("_tokens", tokens)
        .selectExpr(
            "*",
            "get(_tokens, 0) AS src",
            "get(_tokens, 1) AS dst",
            "nvl(array_size(_tokens), 0) AS n_tokens",
        )
        .drop("_tokens")
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``src`` and ``dst``, dropping lines with fewer than two tokens. Duplicates are kept."""
    return tokenize_lines(lines).filter("n_tokens >= 2").drop("line", "n_tokens")


def write_rank_lines(ranks: DataFrame, path: str) -> None:
    """Write ``id->rank`` lines to a new directory, sorted by descending rank across files in name order."""
    sorted_ranks = ranks.orderBy(desc("rank"), "id")
    with publishing(ranks.sparkSession, path) as staging:
        sorted_ranks.select(
            concat_ws(RANK_SEPARATOR, "id", col("rank").cast("string"))
        ).write.text(staging)
        renumber_part_files(ranks.sparkSession, staging, ".txt")
