"""Reports and indexes over the whole spell collection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, expr, lower, shiftright

from tomegraph.functions.json_values import decode_object
from tomegraph.functions.text import words
from tomegraph.operators.grouping import collect_sorted_lists
from tomegraph.operators.search import TITLE_SEPARATOR

_BLOCK_SIZE_BITS = 16


def profile_schema(docs: DataFrame) -> DataFrame:
    """Count values and documents for each field ``path`` and ``json_type`` in the raw documents.

    Documents can be nested to any depth, which Spark expressions cannot traverse in a single pass. Each task
    therefore traverses its documents in Python and emits partial counts per batch for Spark to aggregate.
    """

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            int: "number",
            float: "number",
            bool: "boolean",
        }

        def extract_path_types(raw_json: bytes | None) -> list[tuple[str, str]]:
            nodes = [("$", decode_object(raw_json or b""))]
            if nodes[0][1] is None:
                return [("$", "invalid")]
            for path, value in nodes:
                if type(value) is dict:
                    nodes.extend(
                        (f"{path}.{key}", child) for key, child in value.items()
                    )
                elif type(value) is list:
                    nodes.extend((f"{path}[]", child) for child in value)
            return [
                (path, type_names.get(type(value), "null")) for path, value in nodes
            ]

        for batch in batches:
            value_counts, doc_counts = Counter(), Counter()
            for path_types in map(extract_path_types, batch["doc"].to_pylist()):
                value_counts.update(path_types)
                doc_counts.update(set(path_types))
            yield pa.RecordBatch.from_pydict(
                {
                    "path": pa.array(
                        [path.encode(errors="replace") for path, _ in value_counts],
                        pa.string(),
                    ),
                    "json_type": pa.array(
                        [json_type for _, json_type in value_counts], pa.string()
                    ),
                    "n_values": pa.array(value_counts.values(), pa.int64()),
                    "n_docs": pa.array(
                        [doc_counts[key] for key in value_counts], pa.int64()
                    ),
                }
            )

    binary_docs = docs.select(col("doc").cast("binary"))
    partial_counts = binary_docs.mapInArrow(
        count_paths, "path string, json_type string, n_values long, n_docs long"
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_docs").alias("n_docs")
    )


def class_spell_lists(spells: DataFrame, page_size: int = 0) -> DataFrame:
    """Return the distinct titles, as a delimited string, and their count for each lowercased class and level."""
    entries = spells.filter("title != ''").selectExpr("title", "inline(classes)")
    distinct_entries = (
        entries.filter("class != '' AND level IS NOT NULL")
        .withColumn("class", lower("class"))
        .distinct()
    )
    title_lists = collect_sorted_lists(
        distinct_entries,
        ["class", "level"],
        "title",
        "list",
        "n_titles",
        page_size=page_size,
    )
    return title_lists.withColumn("titles", array_join("list", TITLE_SEPARATOR)).drop(
        "list"
    )


def explode_description_words(spells: DataFrame) -> DataFrame:
    """Tokenize ``description`` into one row per ``word`` occurrence and drop the original column."""
    paragraphs = spells.withColumn("description", explode("description"))
    return paragraphs.withColumn("word", explode(words("description"))).drop(
        "description"
    )


def build_word_postings(spells: DataFrame) -> DataFrame:
    """Build posting lists (sorted ``doc_ids`` and ``n_occurrences``) per ``word`` and ``block`` of consecutive IDs.

    Block size is bounded, so prefer this format for storage when a word can appear in most documents.
    """
    tokens = explode_description_words(spells.select("doc_id", "description"))
    return tokens.groupBy(
        "word", shiftright("doc_id", _BLOCK_SIZE_BITS).alias("block")
    ).agg(
        expr("sort_array(collect_set(doc_id)) AS doc_ids"),
        expr("count(*) AS n_occurrences"),
    )


def build_word_index(spells: DataFrame) -> DataFrame:
    """Build an inverted index with one row per word. The final aggregation only concatenates presorted blocks."""
    return (
        build_word_postings(spells)
        .groupBy("word")
        .agg(
            expr("flatten(sort_array(collect_list(doc_ids))) AS doc_ids"),
            expr("sum(size(doc_ids)) AS n_documents"),
            expr("sum(n_occurrences) AS n_occurrences"),
        )
    )
