"""Queries that validate, summarise and rank the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tomegraph.jobs import links
from tomegraph.operators import connectivity, link_stats, pagerank
from tomegraph.operators.graph import Graph, encode_graph
from tomegraph.plans import inputs
from tomegraph.scratch import new_scratch_path
from tomegraph.sources.edge_lists import parse_edges, write_edge_lines
from tomegraph.sources.tables import read_table, spread, table_path


def edge_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and duplicate lines per site, write the valid edges and quarantine the malformed lines."""
    edges_path = new_scratch_path(spark, "edges")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return links.validate_edge_list(
        spark, table_path(data_dir, "edge_lines"), edges_path, quarantine_path
    ).rows


def link_adjacency_lists(
    spark: SparkSession, data_dir: str, page_size: int = 0
) -> DataFrame:
    """Build each page's adjacency list of distinct link targets."""
    return link_stats.adjacency_lists(inputs.edges(spark, data_dir), page_size)


def link_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree and out-degree, and classify it as a sink, entry or inner vertex."""
    return link_stats.vertex_degrees(inputs.edges(spark, data_dir))


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component that each page belongs to."""
    components = connectivity.connected_components(inputs.edges(spark, data_dir))
    return components.selectExpr("id", "component", "size AS component_size")


def link_rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sink components: groups of pages that link only to each other and so accumulate rank."""
    return connectivity.find_sink_components(inputs.edges(spark, data_dir)).toDF(
        "id", "trap_id", "trap_size"
    )


def approx_top_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters that receive at least 0.1% of all links, with estimated counts."""
    return link_stats.heavy_hitter_targets(inputs.edges(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure graph skew with approximate quantiles of in-degree and out-degree."""
    return link_stats.degree_quantiles(inputs.edges(spark, data_dir))


def approx_link_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages reachable within three hops of each page."""
    return link_stats.approximate_reach(_load_graph(spark, data_dir))


def pagerank_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source vertex's PageRank after twenty iterations, and write the ranks as text."""
    return links.rank_edge_list(
        spark, table_path(data_dir, "edge_lines"), new_scratch_path(spark, "ranks")
    ).rows


def pagerank_top_pages(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` pages of the whole graph, ordered by PageRank."""
    ranks = pagerank.pagerank(_load_graph(spark, data_dir)).select(
        lit(0).alias("everything"), "id", "rank"
    )
    return pagerank.leaders(ranks, "everything", n).select("position", "id", "rank")


def edge_files_to_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the edges through text files and return each source's stored rank and iterations in the top ten."""
    lines_path = new_scratch_path(spark, "lines")
    write_edge_lines(
        spread(read_table(spark, data_dir, "edge_lines").select("line")), lines_path
    )
    return links.rank_edge_files(
        spark, lines_path, new_scratch_path(spark, "ranking")
    ).rows.toDF("id", "rank", "top_rounds")


def pagerank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked pages after each iteration."""
    return pagerank.pagerank_trace(_load_graph(spark, data_dir))


def pagerank_iteration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total rank, rank lost to sinks and rank delta for each iteration."""
    return pagerank.pagerank_audit(_load_graph(spark, data_dir))


def pagerank_top_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's ten highest-ranked pages, with their share of the host's total rank."""
    return pagerank.top_per_host(pagerank.pagerank(_load_graph(spark, data_dir)))


def pagerank_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the in-link that contributes the most rank to each page."""
    graph = _load_graph(spark, data_dir)
    return pagerank.top_contributors(graph, pagerank.pagerank(graph))


def pagerank_with_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for all pages, including those without out-links, normalised to sum to one."""
    return pagerank.pagerank_with_sinks(_load_graph(spark, data_dir))


def pagerank_from_main_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalised PageRank, seeded from the site with the most edge list lines."""
    lines = read_table(spark, data_dir, "edge_lines")
    seeds = parse_edges(
        lines.filter(col("site") == link_stats.top_site_by_lines(lines))
    ).selectExpr("src AS id")
    return pagerank.personalised_pagerank(_load_graph(spark, data_dir), seeds)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate PageRank until each source vertex's rank is within 0.1% of its converged value."""
    return links.settle_ranks(spark, table_path(data_dir, "edge_lines")).rows


def pagerank_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = inputs.REFRESH_CUTOFF
) -> DataFrame:
    """Return the ranks stored for links before ``cutoff`` and the result of five warm-start iterations on all links."""
    lines = read_table(spark, data_dir, "edge_lines")
    ranks_path = new_scratch_path(spark, "ranks")
    initial_lines, _ = inputs.split_at_cutoff(lines, "seen_at", cutoff)
    links.store_ranks(initial_lines, ranks_path)
    return links.refresh_ranks(
        lines, ranks_path, new_scratch_path(spark, "progress")
    ).rows


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return encode_graph(inputs.edges(spark, data_dir))
