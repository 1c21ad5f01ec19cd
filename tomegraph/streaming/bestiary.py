"""Streaming jobs that process bestiary fetches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from tomegraph.operators import bestiary
from tomegraph.operators.grouping import newest
from tomegraph.sources.stored_table import StoredTable
from tomegraph.streaming.sink import start_merge_stream


def maintain_creature_records(
    fetches: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each creature page's record from its latest successful fetch.

    A page that becomes a hub is kept as a tombstone, so a late-arriving older fetch cannot restore its record.
    """
    pages_df = fetches.filter(isnotnull("html") & bestiary.is_below_index(col("url")))
    records_df = bestiary.with_creature_fields(pages_df).selectExpr(
        "url AS link", "fetched_at", "fetch_id", "is_hub", "name", "spells"
    )
    return start_merge_stream(
        records_df,
        path,
        _get_records_table(fetches.sparkSession, path).upsert,
        interval,
    )


def read_creature_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``link``, ``fetch_id``, ``name`` and ``spells`` for every creature page."""
    return (
        _get_records_table(spark, path)
        .read()
        .filter("NOT is_hub")
        .select("link", "fetch_id", "name", "spells")
    )


def maintain_crawl_frontier(
    fetches: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Update the crawl frontier with the URLs discovered in incoming pages and the status of each fetch."""
    urls_df = bestiary.with_discovered_urls(fetches).selectExpr(
        "posexplode(array_prepend(discoveries, url)) AS (place, url)",
        "fetched_at",
        "fetch_id",
        "html IS NULL AS has_failed",
    )
    updates_df = urls_df.selectExpr(
        "url",
        "if(has_failed, fetch_id, NULL) AS failed_fetch_id",
        "if(place > 0, fetched_at, NULL) AS first_seen",
        "place = 0 AND NOT has_failed AS is_fetched",
    )
    return start_merge_stream(
        updates_df,
        path,
        _get_frontier_table(fetches.sparkSession, path).upsert,
        interval,
    )


def read_crawl_frontier(spark: SparkSession, path: str) -> DataFrame:
    """Read each discovered ``url`` with no successful fetch, along with its first-seen time and failure count."""
    urls_df = (
        _get_frontier_table(spark, path)
        .read()
        .groupBy("url")
        .agg(*_build_url_aggregations(), count("failed_fetch_id").alias("n_failed"))
    )
    return urls_df.filter("first_seen IS NOT NULL AND NOT is_fetched").drop(
        "is_fetched"
    )


def _get_records_table(spark: SparkSession, path: str) -> StoredTable:
    schema = "link string, fetched_at timestamp_ntz, fetch_id bigint, is_hub boolean, name string, spells array<string>"
    merge = partial(newest, keys=["link"], order=["fetched_at", "fetch_id"])
    return StoredTable(spark, f"{path}/records", schema, merge)


def _get_frontier_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the frontier table, keyed by ``url`` and ``failed_fetch_id`` to deduplicate redelivered failures."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("url", "failed_fetch_id").agg(*_build_url_aggregations())

    schema = "url string, failed_fetch_id bigint, first_seen timestamp_ntz, is_fetched boolean"
    return StoredTable(spark, f"{path}/urls", schema, merge)


def _build_url_aggregations() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        bool_or("is_fetched").alias("is_fetched"),
    ]
