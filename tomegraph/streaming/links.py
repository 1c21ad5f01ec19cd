"""Streaming jobs that process edge list lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tomegraph.sources.edge_lists import parse_edges
from tomegraph.sources.stored_table import StoredTable
from tomegraph.streaming.sink import start_merge_stream


def maintain_distinct_edges(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each distinct edge with its first-seen and last-seen timestamps and line count."""
    edges_df = parse_edges(lines).selectExpr(
        "src", "dst", "seen_at AS first_seen", "seen_at AS last_seen", "1L AS n_lines"
    )
    return start_merge_stream(
        edges_df, path, _get_edges_table(lines.sparkSession, path).upsert, interval
    )


def read_distinct_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src``, ``dst``, ``first_seen``, ``last_seen`` and ``n_lines`` for every edge."""
    return _get_edges_table(spark, path).read()


def maintain_daily_inlinks(
    lines: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of lines and distinct sources for each target.

    Each batch is first appended to a ledger table that flags sources not yet seen for their day and target.
    Only the batch's day partitions are read. Counts are derived from the ledger, so they stay correct after
    a restart.
    """
    key_cols = ["day", "target", "src"]
    schema = "day date, target string, src string, n_lines bigint, is_new boolean, batch_id bigint"
    ledger_table = StoredTable(
        lines.sparkSession, f"{path}/ledger", schema, partition_by=("day",)
    )
    counts_table = _get_daily_counts_table(lines.sparkSession, path)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_filter = col("day").isin(
            [
                day
                for (day,) in batch_df.selectExpr("date(seen_at)").distinct().collect()
            ]
        )
        existing_df = (
            ledger_table.read("is_new")
            .filter(partition_filter)
            .select(*key_cols, "is_new")
        )
        link_counts_df = (
            parse_edges(batch_df)
            .selectExpr("date(seen_at) AS day", "dst AS target", "src")
            .groupBy(key_cols)
            .count()
        )
        entries_df = link_counts_df.join(existing_df, key_cols, "left").selectExpr(
            *key_cols,
            "count AS n_lines",
            "is_new IS NULL AS is_new",
            f"{batch_id}L AS batch_id",
        )
        ledger_table.upsert(entries_df, batch_id)
        committed_df = ledger_table.read(f"batch_id = {batch_id}").filter(
            partition_filter
        )
        counts_table.upsert(
            committed_df.selectExpr(
                "day", "target", "n_lines", "bigint(is_new) AS n_sources"
            ),
            batch_id,
        )

    return start_merge_stream(
        lines.select("line", "seen_at"), path, merge_batch, interval
    )


def read_daily_inlinks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``n_lines`` and ``n_sources`` for each ``day`` and ``target``."""
    return _get_daily_counts_table(spark, path).read()


def _get_edges_table(spark: SparkSession, path: str) -> StoredTable:
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("src", "dst").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_lines").alias("n_lines"),
        )

    schema = "src string, dst string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_lines bigint"
    return StoredTable(spark, f"{path}/edges", schema, merge)


def _get_daily_counts_table(spark: SparkSession, path: str) -> StoredTable:
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "target").agg(
            *(F.sum(name).alias(name) for name in ("n_lines", "n_sources"))
        )

    return StoredTable(
        spark,
        f"{path}/counts",
        "day date, target string, n_lines bigint, n_sources bigint",
        merge,
    )
