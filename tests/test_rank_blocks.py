"""Tests for source-blocked PageRank, which gives the same ranks as the row-based version with less shuffling."""

import random
from collections import defaultdict

import pytest

from tests import plain_graphs as plain
from tomegraph.operators import rank_blocks
from tomegraph.operators.graph import encode_graph


def _graph_and_targets(spark, pairs):
    edges = [(f"{src:05}", f"{dst:05}") for src, dst in pairs]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return (
        encode_graph(
            spark.createDataFrame(edges, "src string, dst string").coalesce(2)
        ),
        adjacency,
    )


def test_split_block_and_block_without_inflow_match_reference_ranks(spark, monkeypatch):
    monkeypatch.setattr(rank_blocks, "partitions_for", lambda spark, n_rows: 5)
    monkeypatch.setattr(rank_blocks, "_TARGETS_PER_TILE", 3)
    hub_edges = [(0, dst) for dst in [*range(35), *range(100, 300)]]
    graph, adjacency = _graph_and_targets(
        spark, hub_edges + [(src, src * 7 % 35) for src in range(50)]
    )
    with rank_blocks.block_flow(graph, 0.85) as flow:
        inflow = flow.advance(flow.start(), 4)
    assert inflow.select("to_part").distinct().count() > 5
    expected = plain.pagerank(adjacency, 5, start=dict.fromkeys(adjacency, 0.0))
    assert dict(
        flow.ranks(inflow).join(graph.senders, "vertex").select("id", "rank").collect()
    ) == pytest.approx(expected, rel=1e-12)
