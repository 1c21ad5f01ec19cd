"""Graph connectivity: breadth-first search, components, cycles and k-cores, with no limit on path length."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    struct,
)

from tomegraph.operators.graph import (
    STEPS_PER_CHECKPOINT,
    PartitionedLinks,
    aggregate_messages,
    encode_graph,
    out_degrees,
    partitioned_links,
    with_self_loops,
)
from tomegraph.operators.skew import lookup_join, skew_join
from tomegraph.scratch import MaterializedTable, checkpoint_with_totals, save
from tomegraph.session import broadcast_limit

# Most graphs converge within this many blocks of steps; pointer jumping only pays off on longer paths.
_BLOCKS_BEFORE_POINTER_JUMPING = 3
_MAX_UNMERGED_LEVELS = 16
_LEVELS_PER_EXPANSION = 6
_DRAINING_STEPS = 3


def breadth_first_search(
    edges: MaterializedTable, seeds: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Return each ``vertex`` reachable from ``seeds`` via ``edges`` (``src``, ``dst``), with its minimum ``depth``.

    Each level joins only the frontier to the edges and keeps the unvisited vertices. If the edges fit within
    the broadcast threshold, several levels are expanded before the result is materialized.
    """
    can_broadcast = edges.n_bytes <= broadcast_limit(seeds.sparkSession)
    frontier = save(seeds.selectExpr("vertex", "0 AS depth").distinct())
    levels, depth = [frontier], 0

    def get_visited() -> DataFrame:
        return reduce(DataFrame.union, (level.rows for level in levels))

    while frontier.n_rows and (max_depth is None or depth < max_depth):
        if can_broadcast:
            n_levels = (
                _LEVELS_PER_EXPANSION
                if max_depth is None
                else min(_LEVELS_PER_EXPANSION, max_depth - depth)
            )
            targets = _expand_frontier(broadcast(edges.rows), frontier.rows, n_levels)
        else:
            frontier_edges = skew_join(
                edges.rows, frontier.renamed("src", "depth"), "src"
            )
            n_levels = 1
            targets = frontier_edges.selectExpr("dst AS vertex", "depth + 1 AS depth")
        # A single aggregation both deduplicates high-in-degree targets and identifies already visited vertices.
        min_depths = (
            targets.union(get_visited())
            .groupBy("vertex")
            .agg(F.min("depth").alias("depth"))
        )
        is_frontier = col("depth") == depth + n_levels
        discovered = save(
            min_depths.filter(col("depth") > depth), n_outermost=count_if(is_frontier)
        )
        frontier = replace(
            discovered,
            rows=discovered.rows.filter(is_frontier),
            n_rows=discovered.totals["n_outermost"],
        )
        depth += n_levels
        if len(levels) == _MAX_UNMERGED_LEVELS:
            merged = save(get_visited())
            for level in levels:
                level.discard()
            levels = [merged]
        levels.append(discovered)
    return get_visited()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its weakly connected ``component``, identified by its minimum id.

    ``size``, ``n_sources`` and ``n_targets`` count the component's vertices.
    """
    graph = encode_graph(edges, undirected=True)
    labels = _component_labels(graph.edges, graph.vertices.rows)
    count_aggs = count_if("is_source").alias("n_sources"), count_if("is_target").alias(
        "n_targets"
    )
    components = with_group_stats(
        graph.vertices.rows.join(labels, "vertex"), *count_aggs
    )
    return components.selectExpr(
        "id", "group AS component", "size", "n_sources", "n_targets"
    )


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``group`` and ``size`` for vertices on a cycle, grouped by strongly connected component."""
    graph = encode_graph(edges)
    members = graph.vertices.rows.join(
        _strongly_connected_components(graph.edges.rows, graph.edges.n_rows), "vertex"
    )
    return with_group_stats(members).select("id", "group", "size")


def find_sink_components(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``group`` and ``size`` for cyclic strongly connected components with no outgoing edges.

    A vertex's root is the minimum vertex reachable from it. The members of a sink component share one root,
    are all reachable from that root, and have no edge to a vertex with a different root.
    """
    graph = encode_graph(edges)
    # A vertex that reaches a sink vertex cannot qualify. A shallow reverse BFS from those prunes most of a web graph.
    sinks = graph.vertices.rows.filter("is_sink")
    pruned = breadth_first_search(
        replace(graph.edges, rows=_reverse_edges(graph.edges.rows)),
        sinks,
        _DRAINING_STEPS,
    )
    remaining = save(
        skew_join(
            graph.edges.rows, pruned.selectExpr("vertex AS src"), "src", "left_anti"
        )
    )

    roots = _min_ancestor_labels(_reverse_edges(remaining.rows), remaining.n_rows)
    labelled_edges = save(_with_endpoint_labels(remaining.rows, roots)).rows
    min_ancestors = _min_ancestor_labels(
        labelled_edges.filter("src_label = dst_label"), remaining.n_rows
    )
    exit_flags = labelled_edges.groupBy("src", "src_label").agg(
        expr("bool_or(src_label != dst_label)")
    )
    members = exit_flags.toDF("vertex", "label", "has_exit").join(
        min_ancestors, ["vertex", "label"]
    )
    components = with_group_stats(
        members.join(graph.vertices.rows, "vertex"),
        bool_or("has_exit").alias("is_open"),
    )
    return components.filter("NOT is_open").select("id", "group", "size")


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return ``id``, ``degree`` and ``core_degree`` for the maximal subgraph whose degrees are all at least ``k``.

    Direction and self-loops are ignored.
    """
    graph = encode_graph(edges.filter("src != dst"), undirected=True)
    degrees = out_degrees(graph.edges.rows)
    core_degree = F.count("*").alias("core_degree")
    with partitioned_links(graph.edges.rows, graph.edges.n_rows, degrees) as links:

        def prune_low_degree(core: DataFrame) -> DataFrame:
            return aggregate_messages(
                links.send(core.select("vertex")), core_degree
            ).filter(f"core_degree >= {k}")

        core = degrees.rows.filter(f"count >= {k}").selectExpr("src AS vertex")
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                core = prune_low_degree(core)
            core, totals_before = checkpoint_with_totals(core, size=F.count("*"))
            core, totals_after = checkpoint_with_totals(
                prune_low_degree(core), size=F.count("*")
            )
            if totals_before == totals_after:
                break
    members = core.join(degrees.rows.toDF("vertex", "degree"), "vertex").join(
        graph.vertices.rows, "vertex"
    )
    return members.select("id", "degree", "core_degree")


def with_group_stats(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-``label`` statistics to each member: the minimum ``id`` (as ``group``), ``size`` and ``aggregates``."""
    stats = members.groupBy("label").agg(
        F.min("id").alias("group"), F.count("*").alias("size"), *aggregates
    )
    return skew_join(members, stats, "label")


def _expand_frontier(edges: DataFrame, frontier: DataFrame, n_levels: int) -> DataFrame:
    """Return ``vertex`` and ``depth`` for vertices within ``n_levels`` hops of the frontier. May contain duplicates."""
    reached = frontier.withColumn("is_new", lit(True))
    for level in range(n_levels):
        if level:
            reached = reached.groupBy("vertex").agg(
                F.min("depth").alias("depth"), bool_and("is_new").alias("is_new")
            )
        joined = reached.join(edges, expr("if(is_new, vertex, NULL) = src"), "left")
        endpoints = joined.selectExpr(
            "stack(2, vertex, depth, false, dst, depth + 1, true)"
        )
        reached = endpoints.toDF("vertex", "depth", "is_new").filter(
            "vertex IS NOT NULL"
        )
    return reached.drop("is_new")


def _propagate_min_labels(
    links: PartitionedLinks, state: DataFrame
) -> tuple[DataFrame, bool]:
    """Propagate the minimum ``label`` for one block of steps; return the new state and whether it converged."""
    min_label = expr("min(label) AS label")
    changed = expr("min(label) < max(if(vertex = dst, label, NULL)) AS changed")
    for _ in range(STEPS_PER_CHECKPOINT):
        state = aggregate_messages(
            links.send(state).filter("changed OR vertex = dst"), min_label, changed
        )
    state, totals = checkpoint_with_totals(state, n_changed=count_if("changed"))
    return state, not totals["n_changed"]


def _initial_labels(links: PartitionedLinks) -> DataFrame:
    return links.rows.filter("vertex = dst").selectExpr(
        "vertex", "vertex AS label", "true AS changed"
    )


def _component_labels(edges: MaterializedTable, vertices: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its component's ``label``. Every edge must be present in both directions.

    After a block of steps, vertices with the same label are contracted and the much smaller graph is solved
    recursively. Because encoded ids are randomly ordered, even a path graph shrinks severalfold.
    """
    with partitioned_links(
        with_self_loops(edges.rows, vertices), edges.n_rows
    ) as links:
        labels, has_converged = _propagate_min_labels(links, _initial_labels(links))
    if has_converged:
        return labels.drop("changed")
    cross_edges = _with_endpoint_labels(edges.rows.filter("src < dst"), labels).filter(
        "src_label != dst_label"
    )
    contracted = save(
        cross_edges.selectExpr(
            "stack(2, src_label, dst_label, dst_label, src_label) AS (src, dst)"
        ).distinct()
    )
    if not contracted.n_rows:
        return labels.drop("changed")
    roots = _component_labels(contracted, _source_vertices(contracted.rows)).toDF(
        "label", "root"
    )
    contracted.discard()
    return skew_join(labels, roots, "label", "left").selectExpr(
        "vertex", "nvl(root, label) AS label"
    )


def _min_ancestor_labels(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return each ``vertex`` with a ``label`` equal to the minimum of itself and its ancestors.

    Long paths use pointer jumping, where a vertex takes its label's label. Because encoded ids are randomly
    ordered, a simple path or cycle of n vertices then converges in O(log n) blocks of steps. A path with many
    side branches can still need one step per edge.
    """
    vertices = edges.selectExpr("explode(array(src, dst)) AS vertex").distinct()
    with partitioned_links(with_self_loops(edges, vertices), n_edges) as links:
        state, temp_tables = _initial_labels(links), []
        for block in count(1):
            state, has_converged = _propagate_min_labels(links, state)
            while temp_tables:
                temp_tables.pop().discard()
            if has_converged:
                return state.drop("changed")
            if block >= _BLOCKS_BEFORE_POINTER_JUMPING:
                temp_tables.append(
                    save(state.selectExpr("vertex AS label", "label AS next"))
                )
                jumps = skew_join(state, temp_tables[0], "label")
                temp_tables.append(
                    save(
                        jumps.selectExpr(
                            "vertex",
                            "next AS label",
                            "changed OR next < label AS changed",
                        )
                    )
                )
                state = temp_tables[1].rows


def _strongly_connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return each ``vertex`` on a cycle with the ``label`` of its strongly connected component.

    Each pass finds the minimum ancestor and minimum descendant of every vertex. Where the two are equal,
    the component is resolved. Of the remaining edges, only those whose endpoints match on both values can
    lie on a cycle, so the next pass is restricted to them.
    """
    components = edges.selectExpr("src AS vertex", "src AS label").limit(0)
    # Process both directions in one loop by offsetting the reversed graph to negative ids, preserving their order.
    offset = lit(-(2**63))
    while n_edges:
        combined_edges = edges.union(
            edges.select(col("dst") + offset, col("src") + offset)
        )
        by_vertex = _min_ancestor_labels(combined_edges, 2 * n_edges).groupBy(
            expr(f"vertex & {2**63 - 1} AS vertex")
        )
        labels = by_vertex.agg(
            struct(
                F.max("label").alias("up"), (F.min("label") - offset).alias("down")
            ).alias("label")
        )
        same_label_edges = _with_endpoint_labels(edges, labels).filter(
            "src_label = dst_label"
        )
        candidates = save(
            same_label_edges.selectExpr(
                "src",
                "dst",
                "src_label.up AS label",
                "src_label.up = src_label.down AS is_known",
            ),
            n_open=expr("count_if(NOT is_known)"),
        )
        components = components.union(
            candidates.rows.filter("is_known").select("src", "label")
        )
        edges = candidates.rows.filter("NOT is_known").select("src", "dst")
        n_edges = candidates.totals["n_open"]
    return components.distinct()


def _source_vertices(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src AS vertex").distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, which are null for vertices missing from ``labels``."""
    return lookup_join(edges, save(labels.select("vertex", "label")), "src", "dst")
