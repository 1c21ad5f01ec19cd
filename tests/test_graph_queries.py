"""Test graph queries with no SQL equivalent against reference algorithms or their accuracy guarantees."""

import math
import random
from collections import Counter
from statistics import mean

import pytest

from tests import plain_graphs as plain
from tests.odd_tables import day
from tests.support import assert_same_rows, parametrize_queries
from tomegraph.plans import links, spell_graph, spell_graph_sql


@pytest.fixture
def targets(tables):
    return plain.adjacency(plain.parse_edges(tables.rows("edge_lines")))


@pytest.fixture
def pairs(tables):
    return plain.spell_pairs(tables.rows("creatures"))


@pytest.fixture
def neighbours(pairs):
    return plain.adjacency(
        [(spell, name) for spell, name in pairs if spell != name], undirected=True
    )


@parametrize_queries(links.link_components)
def test_link_components(result, tables):
    components = plain.strongly_connected_components(
        plain.adjacency(plain.parse_edges(tables.rows("edge_lines")), undirected=True)
    )
    assert_same_rows(result, plain.component_rows(components))


@parametrize_queries(links.link_rank_traps)
def test_spider_traps(result, targets):
    assert_same_rows(result, plain.component_rows(plain.spider_traps(targets)))


@parametrize_queries(links.pagerank_with_sinks)
def test_pagerank_with_sinks(result, targets):
    ranks = dict.fromkeys(targets, 1 / len(targets))
    for _ in range(20):
        contributions = plain.sum_rank_contributions(targets, ranks)
        sink_mass = sum(rank for vertex, rank in ranks.items() if not targets[vertex])
        ranks = {
            vertex: (0.15 + 0.85 * sink_mass) / len(targets)
            + 0.85 * contributions[vertex]
            for vertex in ranks
        }
    expected = [
        (vertex, not targets[vertex], rank * len(ranks))
        for vertex, rank in ranks.items()
    ]
    assert_same_rows(
        result.selectExpr("id", "is_sink", f"rank * {len(ranks)}"), expected
    )


@parametrize_queries(links.pagerank_refresh)
def test_pagerank_refresh(result, tables, targets):
    earlier_rows = [
        row for row in tables.rows("edge_lines") if row["seen_at"] < day(22)
    ]
    old_ranks = plain.pagerank(plain.adjacency(plain.parse_edges(earlier_rows)), 20)
    expected = [
        (vertex, old_ranks.get(vertex), rank)
        for vertex, rank in plain.pagerank(targets, 5, old_ranks).items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(links.pagerank_converged)
def test_converged_pagerank_within_tolerance(result, targets):
    ranks = dict(result.collect())
    assert ranks == pytest.approx(plain.pagerank(targets, 150), rel=1e-3)


@parametrize_queries(links.approx_top_link_targets)
def test_heavy_hitter_targets(result, tables):
    counts = Counter(dst for _, dst in plain.parse_edges(tables.rows("edge_lines")))
    total = counts.total()
    rows = result.collect()
    assert {row.target for row in rows} >= {
        target for target, count in counts.items() if count >= 0.001 * total
    }
    for row in rows:
        assert row.total_lines == total
        assert counts[row.target] >= 0.0005 * total
        assert abs(row.estimate - counts[row.target]) <= 0.00025 * total


@parametrize_queries(links.approx_degree_quantiles)
def test_degree_quantiles(result, targets):
    in_degrees = Counter(dst for dsts in targets.values() for dst in dsts)
    degrees = {
        "in": [in_degrees[vertex] for vertex in targets],
        "out": list(map(len, targets.values())),
    }
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == [
        (direction, per_mille)
        for direction in degrees
        for per_mille in (500, 900, 990, 999)
    ]
    for direction, per_mille, degree, n_vertices in rows:
        assert n_vertices == len(targets) and degree in degrees[direction]
        assert (
            mean(value < degree for value in degrees[direction])
            <= per_mille / 1000 + 0.0005
        )
        assert (
            mean(value <= degree for value in degrees[direction])
            >= per_mille / 1000 - 0.0005
        )


@parametrize_queries(links.approx_link_reach)
def test_approx_reach_within_tolerance(result, targets):
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (src, len(dsts)) for src, dsts in targets.items() if dsts
    )
    exact_reach = [len(plain.reachable(targets, row.id, depth=3)) for row in rows]
    assert (
        mean(
            abs(row.reach - reach) <= max(2, 0.2 * reach)
            for row, reach in zip(rows, exact_reach)
        )
        >= 0.99
    )


@parametrize_queries(spell_graph.spell_graph_components)
def test_spell_graph_components(result, pairs):
    spells, creature_names = map(set, zip(*pairs))
    expected = []
    for component in plain.strongly_connected_components(
        plain.adjacency(pairs, undirected=True)
    ):
        summary = (
            min(component),
            len(component & spells),
            len(component & creature_names),
        )
        expected += [(vertex, *summary) for vertex in component]
    assert_same_rows(result, expected)


@parametrize_queries(spell_graph.spell_graph_core)
def test_spell_graph_k_core(result, neighbours):
    assert_same_rows(result, plain.core(neighbours, 5))


@parametrize_queries(spell_graph.spell_graph_communities)
def test_community_detection_and_summary(spark, result, tables, neighbours):
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (vertex, len(adjacent)) for vertex, adjacent in neighbours.items()
    )
    community_ids = {row.id: row.community for row in rows}
    component_ids = {
        vertex: component_id
        for vertex, component_id, _ in plain.component_rows(
            plain.strongly_connected_components(neighbours)
        )
    }
    for vertex, label in community_ids.items():
        assert (
            label <= vertex
            and community_ids[label] == label
            and component_ids[label] == component_ids[vertex]
        )
    modularity = plain.modularity(neighbours, community_ids)
    assert len(neighbours) < 1000 or modularity >= 0.55

    summary = spell_graph.spell_graph_community_summary(spark, tables.folder).collect()
    assert {row.community: row.n_vertices for row in summary} == Counter(
        community_ids.values()
    )
    assert sum(row.modularity for row in summary) == pytest.approx(modularity)
    assert sum(2 * row.n_inner_edges + row.n_outward_edges for row in summary) == sum(
        row.degree for row in rows
    )
    centres = {row.community: row.centre for row in summary}
    assert all(row.degree <= len(neighbours[centres[row.community]]) for row in rows)


@parametrize_queries(spell_graph.spell_graph_layout)
def test_layout_separates_vertices_and_keeps_edges_short(result, tables):
    rows = result.collect()
    positions = {row.id: (row.x, row.y) for row in rows}
    _, nodes = tables.sql(spell_graph_sql.SPELL_GRAPH_GEXF_EXPORT)
    assert sorted(row.id for row in rows) == sorted(node[0] for node in nodes)
    assert len(set(positions.values())) == len(positions)
    assert all(
        0 < coordinate < 1 for position in positions.values() for coordinate in position
    )

    edges = [row[:2] for row in tables.sql(spell_graph_sql.SPELL_GRAPH_TABLES)[1]]
    rng = random.Random(1)
    points = sorted(positions.values())
    baseline_distance = mean(math.dist(*rng.sample(points, 2)) for _ in range(2000))
    assert (
        len(positions) < 500
        or mean(math.dist(positions[src], positions[dst]) for src, dst in edges)
        < 0.6 * baseline_distance
    )
