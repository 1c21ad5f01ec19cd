"""Pure Python reference implementations of standard graph algorithms, used to validate the Spark jobs."""

import re
from collections import Counter, defaultdict


def parse_edges(rows):
    tokenized_lines = (re.findall(r"\S+", row["line"] or "", re.ASCII) for row in rows)
    return [(tokens[0], tokens[1]) for tokens in tokenized_lines if len(tokens) > 1]


def spell_pairs(creatures):
    return {
        (spell, row["name"])
        for row in creatures
        for spell in row["spells"] or []
        if spell and row["name"]
    }


def adjacency(edges, undirected=False):
    """Map each vertex to its set of out-neighbours, including vertices with no outgoing edges."""
    graph = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        graph[src].add(dst)
        if undirected:
            graph[dst].add(src)
    return graph


def sum_rank_contributions(graph, ranks):
    contributions = defaultdict(float)
    for src, rank in ranks.items():
        for dst in graph[src]:
            contributions[dst] += rank / len(graph[src])
    return contributions


def pagerank(graph, iterations, start=None):
    ranks = {
        vertex: (start or {}).get(vertex, 1.0) for vertex in graph if graph[vertex]
    }
    for _ in range(iterations):
        contributions = sum_rank_contributions(graph, ranks)
        ranks = {vertex: 0.15 + 0.85 * contributions[vertex] for vertex in ranks}
    return ranks


def reachable(graph, start, depth=None, avoiding=()):
    visited, frontier = {start}, {start}
    while frontier and depth != 0:
        frontier = {
            dst
            for src in frontier
            for dst in graph[src]
            if dst not in visited and dst not in avoiding
        }
        visited |= frontier
        depth = depth and depth - 1
    return visited


def strongly_connected_components(graph):
    """Find SCCs with Kosaraju's algorithm. On an undirected graph these are the connected components."""
    postorder = []
    visited = set()
    stack = [(None, iter(graph))]
    while stack:
        next_vertex = next(
            (vertex for vertex in stack[-1][1] if vertex not in visited), None
        )
        if next_vertex is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_vertex)
            stack.append((next_vertex, iter(graph[next_vertex])))
    reversed_graph = adjacency([(dst, src) for src in graph for dst in graph[src]])
    components, assigned = [], set()
    for vertex in reversed(postorder[:-1]):
        if vertex not in assigned:
            components.append(reachable(reversed_graph, vertex, avoiding=assigned))
            assigned |= components[-1]
    return components


def cyclic_components(graph):
    return [
        scc
        for scc in strongly_connected_components(graph)
        if any(graph[vertex] & scc for vertex in scc)
    ]


def spider_traps(graph):
    return [
        scc
        for scc in cyclic_components(graph)
        if all(graph[vertex] <= scc for vertex in scc)
    ]


def component_rows(components):
    labeled = [(component, min(component)) for component in components]
    return [
        (vertex, component_id, len(component))
        for component, component_id in labeled
        for vertex in component
    ]


def core(graph, k):
    members = set(graph)
    while low_degree := {
        vertex for vertex in members if len(graph[vertex] & members) < k
    }:
        members -= low_degree
    return [
        (vertex, len(graph[vertex]), len(graph[vertex] & members)) for vertex in members
    ]


def modularity(graph, membership):
    volumes, internal_degree = Counter(), 0
    for src, neighbours in graph.items():
        volumes[membership[src]] += len(neighbours)
        internal_degree += sum(membership[dst] == membership[src] for dst in neighbours)
    total_degree = volumes.total()
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )
