"""Export and community detection jobs for the spell-to-creature graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators import communities
from tomegraph.operators.index import (
    build_bipartite_graph,
    creature_pairs,
    with_endpoint_kinds,
)
from tomegraph.scratch import save
from tomegraph.sources.filesystem import require_absent
from tomegraph.sources.graph_files import (
    read_graph_tables,
    write_gexf,
    write_graph_tables,
)
from tomegraph.sources.index_files import index_entries, scan_index_lines


def scan_index_graph(
    spark: SparkSession, index: str, layout: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a published index and return the vertices and edges of its graph."""
    return build_bipartite_graph(
        index_entries(scan_index_lines(spark, index, layout)), "line_id"
    )


def export_gexf(
    spark: SparkSession,
    index: str,
    output: str,
    positions: bool = False,
    layout: str | None = None,
) -> JobResult:
    """Write an index's graph as GEXF part files to a new directory, with coordinates if ``positions`` is set.

    The result contains the nodes with their colours and degrees.
    """
    require_absent(spark, output)
    vertices, edges = scan_index_graph(spark, index, layout)
    saved_vertices = save(vertices, n_edges=expr("nvl(sum(in_degree), 0)"))
    write_gexf(
        (
            communities.layout(saved_vertices.rows, edges)
            if positions
            else saved_vertices.rows
        ),
        edges,
        output,
    )
    nodes = saved_vertices.rows.select("id", "color.*", "out_degree", "in_degree")
    return finish_job(
        "export_gexf",
        nodes,
        n_nodes=saved_vertices.n_rows,
        **saved_vertices.totals,
        output=output,
    )


def export_graph_tables(
    spark: SparkSession,
    index: str,
    output: str,
    file_format: str = "parquet",
    layout: str | None = None,
) -> JobResult:
    """Write an index's node and edge tables to a new directory as Parquet or CSV. The result contains the edges."""
    require_absent(spark, output)
    write_graph_tables(*scan_index_graph(spark, index, layout), output, file_format)
    nodes, edges = read_graph_tables(spark, output, file_format)
    return finish_job(
        "export_graph_tables", with_endpoint_kinds(edges, nodes), output=output
    )


def find_communities(
    creatures: DataFrame, tolerance: float = communities.TOLERANCE
) -> JobResult:
    """Detect communities of spells and creatures, and report the iteration count and convergence status."""
    result = communities.detect_communities(
        creature_pairs(creatures).toDF("src", "dst"), tolerance
    )
    metrics = {
        "sweeps": result.sweeps,
        "n_moved": result.n_moved,
        "has_settled": result.has_settled,
    }
    return finish_job("find_communities", result.members, **metrics)
