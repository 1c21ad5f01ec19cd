"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the schema of
``documents``. The data directory also provides the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tomegraph.llm.decontamination import drop_contaminated
from tomegraph.llm.frames import materialize
from tomegraph.llm.near_duplicates import drop_near_duplicates
from tomegraph.llm.packing import best_fit_decreasing, chunk_documents
from tomegraph.llm.repeats import deduplicate_substrings
from tomegraph.llm.tables import read_corpus_table, tokenizer_file, fit_toxicity_model
from tomegraph.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``docs`` and the confirmed toxic labels.

    Other rows pass through unchanged, including extra columns. Null and empty texts are non-toxic, duplicate
    rows get the same prediction, and nothing is dropped if no document is labeled toxic.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles.

    Null or blank texts and null ids are kept, duplicate ids are reduced to one row, and extra columns are preserved.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, and drop documents that become empty.

    Null or empty input texts and null ids are kept, duplicate ids are reduced to one row, and extra columns
    are preserved. ``n_chars`` is recomputed.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark 13-grams.

    Other rows pass through unchanged, including extra columns. Null and empty texts are uncontaminated, and
    duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a 1024-token sequence.

    All rows are packed, including duplicates. A null or empty text yields only the EOS token. Extra columns are ignored.
    """
    return best_fit_decreasing(chunk_documents(docs, tokenizer_file())).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in shared storage. Empty input yields no rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = materialize(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
