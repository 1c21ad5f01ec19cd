"""Streaming jobs that process creature records and spell documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tomegraph.operators.grouping import collect_sorted_lists
from tomegraph.operators.index import creature_pairs
from tomegraph.operators.search import SEARCH_FIELDS, index_searches, match_searches
from tomegraph.sources.documents import parse_valid_documents
from tomegraph.sources.stored_table import StoredTable
from tomegraph.streaming.sink import start_merge_stream


def maintain_spell_index(
    records: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert spell-creature pairs from incoming creature records into the stored index."""
    pairs_df = creature_pairs(records, "scraped_at AS first_seen")
    return start_merge_stream(
        pairs_df,
        path,
        _get_spell_creature_table(records.sparkSession, path).upsert,
        interval,
    )


def read_spell_index(spark: SparkSession, path: str, page_size: int = 0) -> DataFrame:
    """Read each ``spell`` with its ``creatures``, ``n_creatures`` and ``first_seen``, optionally paginated."""
    pairs_df = _get_spell_creature_table(spark, path).read()
    first_seen = F.min("first_seen").alias("first_seen")
    return collect_sorted_lists(
        pairs_df,
        ["spell"],
        "creature",
        "creatures",
        "n_creatures",
        first_seen,
        page_size=page_size,
    )


def emit_search_alerts(
    docs: DataFrame, searches: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append an alert for each match between an incoming document and the saved searches as of stream start."""
    search_index = index_searches(searches)
    alerts_table = _get_alerts_table(docs.sparkSession, path)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.upsert(match_searches(batch_df, search_index), batch_id)

    return start_merge_stream(
        parse_valid_documents(docs, *SEARCH_FIELDS), path, merge_batch, interval
    )


def read_search_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``search_id``, ``doc_id`` and ``title`` for every match recorded so far."""
    return _get_alerts_table(spark, path).read()


def _get_spell_creature_table(spark: SparkSession, path: str) -> StoredTable:
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("spell", "creature").agg(
            F.min("first_seen").alias("first_seen")
        )

    return StoredTable(
        spark,
        f"{path}/pairs",
        "spell string, creature string, first_seen timestamp_ntz",
        merge,
    )


def _get_alerts_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, f"{path}/alerts", "search_id bigint, doc_id bigint, title string"
    )
