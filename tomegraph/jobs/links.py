"""Jobs that validate a crawler's edge list and run PageRank on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array

from tomegraph.functions.columns import coalesce_array
from tomegraph.jobs.index import line_quarantine_table
from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators import link_stats
from tomegraph.operators.graph import encode_graph
from tomegraph.operators.pagerank import (
    DAMPING,
    ITERATIONS,
    converged_pagerank,
    named,
    pagerank,
    rank_flow,
    trace_of,
)
from tomegraph.scratch import save
from tomegraph.sources import filesystem
from tomegraph.sources.edge_lists import (
    parse_edges,
    scan_edge_lines,
    tokenize_lines,
    write_rank_lines,
)
from tomegraph.sources.stored_table import StoredTable

_RANK_SCHEMA = "id string, rank double"


def rank_edge_list(
    spark: SparkSession,
    edge_list: str,
    output: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> JobResult:
    """Rank an edge list's source vertices and write ``id->rank`` lines, highest first, to a new directory."""
    filesystem.require_absent(spark, output)
    graph = encode_graph(parse_edges(scan_edge_lines(spark, edge_list)))
    ranks = save(pagerank(graph, iterations, damping).select("id", "rank"))
    write_rank_lines(ranks.rows, output)
    return finish_job(
        "rank_edge_list",
        ranks.rows,
        n_ranked=ranks.n_rows,
        n_edges=graph.edges.n_rows,
        output=output,
    )


def settle_ranks(
    spark: SparkSession,
    edge_list: str,
    tolerance: float = 1e-3,
    damping: float = DAMPING,
) -> JobResult:
    """Run PageRank on an edge list until every source vertex converges to within a relative tolerance."""
    graph = encode_graph(parse_edges(scan_edge_lines(spark, edge_list)))
    ranks, iterations, residual, error = converged_pagerank(graph, tolerance, damping)
    return finish_job(
        "settle_ranks",
        ranks,
        iterations=iterations,
        remaining_change=residual,
        error_bound=error,
    )


def edges_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of distinct edges."""
    return StoredTable(spark, path, "src string, dst string")


def validate_edge_list(
    spark: SparkSession, edge_lines: str, edges: str, quarantine: str
) -> JobResult:
    """Store deduplicated edges, quarantine lines without an edge, and return data quality metrics per site."""
    tokenized = tokenize_lines(scan_edge_lines(spark, edge_lines))
    deduped = save(link_stats.deduplicate_edges(tokenized))
    edges_table(spark, edges).replace(deduped.rows.select("src", "dst"))
    line_quarantine_table(spark, quarantine).replace(
        tokenized.filter("n_tokens < 2").select("line_id", "line")
    )
    return finish_job(
        "validate_edge_list",
        link_stats.summarise_line_quality(tokenized, deduped.rows),
        n_edges=deduped.n_rows,
    )


def ranks_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table holding the current rank of each source vertex."""
    return StoredTable(spark, path, _RANK_SCHEMA)


def store_ranks(
    lines: DataFrame, ranks: str, iterations: int = ITERATIONS, damping: float = DAMPING
) -> JobResult:
    """Run PageRank from scratch on the edge lines and overwrite the stored ranks."""
    table = ranks_table(lines.sparkSession, ranks)
    table.replace(
        pagerank(encode_graph(parse_edges(lines)), iterations, damping).select(
            "id", "rank"
        )
    )
    return finish_job("store_ranks", table.read(), ranks=ranks)


def trace_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of top-ranked source vertices after each iteration."""
    return StoredTable(spark, path, f"iteration int, {_RANK_SCHEMA}")


def rank_edge_files(
    spark: SparkSession,
    edge_list: str,
    output: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    top: int = 10,
) -> JobResult:
    """Validate an edge list, run PageRank and record a per-iteration trace in a single job.

    Overwrites the ``edges``, ``quarantine``, ``trace`` and ``ranks`` tables under ``output``. ``ranks`` is written
    last and can be used to warm-start ``refresh_ranks``. Returns each source vertex's rank and the iterations
    after which it was among the ``top`` highest-ranked vertices.
    """
    tokenized = tokenize_lines(scan_edge_lines(spark, edge_list))
    edges = edges_table(spark, f"{output}/edges")
    quarantine = line_quarantine_table(spark, f"{output}/quarantine")
    trace = trace_table(spark, f"{output}/trace")
    ranks = ranks_table(spark, f"{output}/ranks")
    edges.replace(tokenized.filter("n_tokens >= 2").select("src", "dst").distinct())
    quarantine.replace(tokenized.filter("n_tokens < 2").select("line_id", "line"))

    graph = encode_graph(edges.read())
    with rank_flow(graph, damping) as flow:
        history = flow.history(iterations)
    trace.replace(trace_of(graph, history, top))
    ranks.replace(
        named(graph, history.filter(col("iteration") == iterations)).select(
            "id", "rank"
        )
    )

    top_df = (
        trace.read()
        .groupBy("id")
        .agg(sort_array(collect_list("iteration")).alias("top_iterations"))
    )
    result_df = (
        ranks.read()
        .join(top_df, "id", "left")
        .withColumn("top_iterations", coalesce_array("top_iterations"))
    )
    return finish_job(
        "rank_edge_files",
        result_df,
        n_edges=graph.edges.n_rows,
        n_quarantined=quarantine.read().count(),
    )


def refresh_ranks(
    lines: DataFrame,
    ranks: str,
    progress: str,
    iterations: int = 5,
    damping: float = DAMPING,
) -> JobResult:
    """Warm-start PageRank on all edge lines from the stored ranks, initialising new source vertices to 1.

    ``progress`` is a checkpoint directory specific to this refresh. It holds the initial ranks and each completed
    iteration, so an interrupted run resumes when retried with the same arguments. Stored ranks are overwritten last.
    """
    spark = lines.sparkSession
    table = ranks_table(spark, ranks)

    def checkpoint(name: str, df: DataFrame) -> DataFrame:
        checkpoint_path = f"{progress}/{name}"
        if not filesystem.exists(spark, checkpoint_path):
            with filesystem.publishing(spark, checkpoint_path) as staging:
                df.write.parquet(staging)
        return spark.read.schema(df.schema).parquet(checkpoint_path)

    old_ranks = checkpoint("start", table.read()).toDF("id", "old_rank")
    graph = encode_graph(parse_edges(lines))
    sources = graph.senders.join(old_ranks, "id", "left")
    with rank_flow(graph, damping) as flow:
        latest = sources.selectExpr("vertex", "nvl(old_rank, 1D) AS rank")
        for iteration in range(1, iterations + 1):
            latest = checkpoint(f"iteration_{iteration}", flow.step(latest))
    refreshed = checkpoint(
        "result",
        named(graph, latest)
        .join(old_ranks, "id", "left")
        .select("id", "old_rank", "rank"),
    )
    table.replace(refreshed.select("id", "rank"))
    return finish_job("refresh_ranks", refreshed, iterations=iterations, ranks=ranks)
