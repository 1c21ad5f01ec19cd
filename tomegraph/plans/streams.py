"""Queries that replay a full table as a stream and return the contents of the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomegraph.scratch import new_scratch_path
from tomegraph.sources.tables import read_table
from tomegraph.streaming import bestiary, links, spells
from tomegraph.streaming.replay import replay_table


def stream_spell_index(
    spark: SparkSession, data_dir: str, page_size: int = 0
) -> DataFrame:
    """Maintain the spell-to-creatures index from a stream of creature records."""
    path = new_scratch_path(spark, "index")
    spells.maintain_spell_index(
        replay_table(spark, data_dir, "creatures"), path
    ).awaitTermination()
    return spells.read_spell_index(spark, path, page_size)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming spell documents against the saved searches."""
    path = new_scratch_path(spark, "alerts")
    searches = read_table(spark, data_dir, "saved_searches")
    spells.emit_search_alerts(
        replay_table(spark, data_dir, "spell_docs"), searches, path
    ).awaitTermination()
    return spells.read_search_alerts(spark, path)


def stream_creature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the creature records as bestiary pages are fetched and refetched."""
    path = new_scratch_path(spark, "creatures")
    bestiary.maintain_creature_records(
        replay_table(spark, data_dir, "bestiary_pages"), path
    ).awaitTermination()
    return bestiary.read_creature_records(spark, path)


def stream_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the crawl frontier: URLs linked from incoming pages that have no stored page yet."""
    path = new_scratch_path(spark, "frontier")
    bestiary.maintain_crawl_frontier(
        replay_table(spark, data_dir, "bestiary_pages"), path
    ).awaitTermination()
    return bestiary.read_crawl_frontier(spark, path)


def stream_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of link graph edges, tracking first-seen and last-seen timestamps."""
    path = new_scratch_path(spark, "edges")
    links.maintain_distinct_edges(
        replay_table(spark, data_dir, "edge_lines"), path
    ).awaitTermination()
    return links.read_distinct_edges(spark, path)


def stream_daily_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound links and distinct sources per page and day from a stream of edge lines."""
    path = new_scratch_path(spark, "inlinks")
    links.maintain_daily_inlinks(
        replay_table(spark, data_dir, "edge_lines"), path
    ).awaitTermination()
    return links.read_daily_inlinks(spark, path)
