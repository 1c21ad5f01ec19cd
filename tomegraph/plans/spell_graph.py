"""Queries that export and analyse the graph of spells and creatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomegraph.jobs.graph import (
    export_gexf,
    export_graph_tables,
    find_communities,
    scan_index_graph,
)
from tomegraph.operators import communities, connectivity, pagerank
from tomegraph.operators.graph import encode_graph
from tomegraph.operators.index import creature_pairs
from tomegraph.plans import inputs
from tomegraph.scratch import new_scratch_path
from tomegraph.sources.tables import table_path


def spell_graph_gexf_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published index's graph to GEXF and return its nodes with colours and degrees."""
    return export_gexf(
        spark, table_path(data_dir, "index_lines"), new_scratch_path(spark, "gexf")
    ).rows


def spell_graph_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published index's graph to node and edge tables and return its edges with endpoint kinds."""
    return export_graph_tables(
        spark, table_path(data_dir, "index_lines"), new_scratch_path(spark, "graph")
    ).rows


def spell_graph_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out spells and creatures in the unit square, clustered by community."""
    vertices, edges = scan_index_graph(spark, table_path(data_dir, "index_lines"))
    return communities.layout(vertices.select("id", "kind"), edges)


def spell_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's connected component, with the component's spell and creature counts."""
    components = connectivity.connected_components(_load_edges(spark, data_dir))
    return components.selectExpr(
        "id", "component", "n_sources AS n_spells", "n_targets AS n_creatures"
    )


def spell_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each spell and creature over undirected edges."""
    graph = encode_graph(_load_edges(spark, data_dir), undirected=True)
    kind_expr = "CASE WHEN NOT is_target THEN 'spell' WHEN NOT is_source THEN 'creature' ELSE 'both' END AS kind"
    ranks = pagerank.with_out_degree(graph, pagerank.pagerank(graph))
    return ranks.selectExpr("id", kind_expr, "out_degree AS degree", "rank")


def spell_graph_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute the k-core, in which every spell and creature has at least ``k`` neighbours."""
    return connectivity.k_core(_load_edges(spark, data_dir), k)


def spell_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each spell and creature to a community."""
    return find_communities(inputs.creatures(spark, data_dir)).rows


def spell_graph_community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each community's size, edges, highest-degree member and modularity contribution."""
    return communities.summarise_communities(
        _load_edges(spark, data_dir), spell_graph_communities(spark, data_dir)
    )


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return creature_pairs(inputs.creatures(spark, data_dir)).toDF("src", "dst")
