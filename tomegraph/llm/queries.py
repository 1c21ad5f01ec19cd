"""Queries that run each corpus operator on a full table in a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    crc32,
    expr,
    length,
    sha2,
    sort_array,
    xxhash64,
)

from tomegraph.llm.decontamination import find_contamination
from tomegraph.llm.frames import text_bytes
from tomegraph.llm.license_rules import RULES
from tomegraph.llm.licenses import scan_licenses
from tomegraph.llm.near_duplicates import find_near_duplicates
from tomegraph.llm.packing import best_fit_decreasing, chunk_documents
from tomegraph.llm.quality import apply_quality_rules
from tomegraph.llm.repeats import remove_repeats
from tomegraph.llm.sharding import assign_shards
from tomegraph.llm.tables import (
    is_held_out,
    read_corpus_table,
    tokenizer_file,
    fit_toxicity_model,
)
from tomegraph.llm.url_filter import UrlRule, filter_urls, link_edges, mirror_edges
from tomegraph.sources.tables import spread

# License phrases that are reported wherever they occur, even inside a longer statement.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions and the word positions of base phrase matches."""
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    scanned = scan_licenses(_read_documents(spark, data_dir))
    base_matches = F.filter("detections", lambda match: match.rule.isin(base_rule_ids))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).cast("long").alias("first_word"),
        array_max(base_matches.start).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join(sort_array(array_union(base_matches.label, "licenses")), ",").alias(
            "labels"
        ),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the trust and distrust propagated to its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    edges = link_edges(pages).union(mirror_edges(pages))
    return filter_urls(pages.select("page_id", "url"), edges, URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal size. Identical texts are adjacent."""
    encoded_text = text_bytes("text")
    size = (length(encoded_text).cast("long") + 1).alias("size")
    records = _read_documents(spark, data_dir).select(
        "doc_id", "text", size, xxhash64(encoded_text).alias("content")
    )
    sharded = assign_shards(records, ["content", "doc_id"], "size", n_shards=8)
    return sharded.select(
        "doc_id", size, crc32(encoded_text).alias("text_crc32"), "shard", "slot"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which items they match."""
    contamination = find_contamination(
        spread(_read_documents(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document by deduplicating 100-byte substrings, keeping first occurrences."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed 1024-token sequences, with a checksum of its token ids."""
    chunks = chunk_documents(spread(_read_documents(spark, data_dir)), tokenizer_file())
    return best_fit_decreasing(chunks).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = spread(docs).select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(_read_documents(spark, data_dir), shingle_words=4)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
