"""Corpus table schemas and helpers shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_or, col, crc32

from tomegraph.llm.toxicity import ToxicityModel, train_toxicity
from tomegraph.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_file(directory: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ``doc_id`` values held out for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the training split. Labels of 0 are used only to estimate the class prior; null labels are ignored.

    A document with multiple labels counts once, as toxic if any of its labels is toxic.
    """
    train_labels = (
        labels.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(bool_or(col("toxic") == 1).alias("is_toxic"))
    )
    prior = train_labels.agg(avg(col("is_toxic").cast("int"))).first()[0] or 0.0
    return train_toxicity(
        docs.filter(~is_held_out()), train_labels.filter("is_toxic"), prior
    )
