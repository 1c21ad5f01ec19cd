"""Community detection and community-based layout for bipartite graphs."""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tomegraph.operators.connectivity import with_group_stats
from tomegraph.operators.graph import (
    Graph,
    aggregate_messages,
    encode_graph,
    out_degrees,
    partitioned_links,
)
from tomegraph.operators.ordering import number_rows
from tomegraph.operators.skew import lookup_join, skew_join
from tomegraph.scratch import checkpoint_with_totals, save

TOLERANCE = 0.005

_FULL_VOTE_WEIGHT = 8
_CELL_ATTRACTION = 0.4


class Communities(NamedTuple):
    """Label propagation result: membership, iteration count, labels changed in the last iteration, convergence flag."""

    members: DataFrame
    sweeps: int
    n_moved: int
    has_settled: bool


def detect_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> Communities:
    """Compute each vertex's ``id``, ``degree`` and ``community`` (minimum id), ignoring direction and self-loops.

    Uses label propagation: each iteration updates the targets, then the sources, to the label with the highest
    total weight among their neighbours. Alternating prevents labels from oscillating between the two sides.
    Edge weights are discounted by the probability that the endpoints would be linked at random, so that a
    high-degree vertex cannot merge the graph into one community. Integer weights keep the result deterministic.

    Converges when the fraction of vertices that change label in an iteration is at most ``tolerance``. If a
    labelling repeats, which can happen on non-bipartite graphs, iteration stops with ``has_settled`` false.
    """
    graph = encode_graph(edges.filter("src != dst"), undirected=True)
    result = _propagate_labels(graph, tolerance)
    members = with_group_stats(graph.vertices.rows.join(result.members, "vertex"))
    return result._replace(
        members=members.selectExpr("id", "degree", "group AS community")
    )


def summarise_communities(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return each community's size, internal and external edge counts, highest-degree member and modularity term."""
    members = save(
        membership.select("id", "degree", "community"), degree=F.sum("degree")
    )
    pairs = (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b")
        .distinct()
    )
    inner_edges = lookup_join(pairs, members, "a", "b").filter(
        "a_community = b_community"
    )
    inner_edge_counts = inner_edges.groupBy(
        col("a_community").alias("community")
    ).count()
    stats = members.rows.groupBy("community").agg(
        expr("count(*) AS n_vertices"),
        expr("sum(degree) AS volume"),
        expr("min(struct(-degree, id)).id AS centre"),
    )
    total_degree = members.totals["degree"] or 1
    return (
        stats.join(inner_edge_counts, "community", "left")
        .fillna({"count": 0})
        .selectExpr(
            "community",
            "n_vertices",
            "count AS n_inner_edges",
            "volume - 2 * count AS n_outward_edges",
            "centre",
            f"2 * count / {total_degree} - pow(volume / {total_degree}, 2) AS modularity",
        )
    )


def layout(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``community`` and a position ``x``, ``y`` in the unit square to ``vertices`` (``id``, ...).

    Vertices are sorted by community and placed along a Hilbert curve, so that each community occupies a
    compact region (Muelder and Ma, "Rapid graph layout using space filling curves", 2008). Each vertex is then
    offset towards its neighbours within its own cell, so positions stay unique. The cost is one sort;
    nothing is computed between pairs of unconnected vertices.
    """
    members = vertices.join(
        detect_communities(edges).members.withColumnRenamed("degree", "_degree"),
        "id",
        "left",
    )
    members = save(members.withColumn("community", coalesce("community", "id")))
    levels = max(1, math.ceil(math.log(max(members.n_rows, 1), 4)))
    ordered = number_rows(
        members.rows.orderBy(col("_degree").isNull(), "community", xxhash64("id"), "id")
    ).rows
    index = expr(
        f"cast(position AS decimal(19)) * {4**levels} DIV {max(members.n_rows, 1)}"
    )
    cells = save(
        ordered.select(
            *vertices.columns, "community", _hilbert_cell(index, levels).alias("cell")
        )
    ).rows

    neighbours = edges.selectExpr("stack(2, src, dst, dst, src) AS (id, other)")
    centroids = (
        skew_join(neighbours, cells.selectExpr("id AS other", "cell"), "other")
        .groupBy("id")
        .agg(
            expr("sum(cell.x) / count(*) AS towards_x"),
            expr("sum(cell.y) / count(*) AS towards_y"),
        )
    )
    coordinates = (
        f"(cell.{axis} + 0.5D + nvl({_CELL_ATTRACTION}D * tanh(towards_{axis} - cell.{axis}), 0D)) / {2**levels} AS {axis}"
        for axis in "xy"
    )
    return cells.join(centroids, "id", "left").selectExpr(
        *vertices.columns, "community", *coordinates
    )


def _propagate_labels(graph: Graph, tolerance: float) -> Communities:
    degrees = out_degrees(graph.edges.rows)
    with_degrees = graph.vertices.rows.join(
        degrees.rows.toDF("vertex", "degree"), "vertex"
    )
    vertices = save(with_degrees.select("vertex", "degree", "is_source"))
    triplets = lookup_join(graph.edges.rows, vertices, "src", "dst")
    edge_probability = f"double(src_degree) * dst_degree / {graph.edges.n_rows or 1}"
    weight_expr = (
        f"int(ceil({_FULL_VOTE_WEIGHT} * greatest(1 - {edge_probability}, 0))) AS vote"
    )
    weighted_edges = triplets.selectExpr("src", "dst", "dst_is_source", weight_expr)
    # A zero-weight self-loop preserves a vertex's label while the other side is being updated.
    self_loops = vertices.rows.selectExpr("vertex", "vertex", "is_source", "0")
    vote_aggs = F.sum("vote").alias("votes"), expr(
        "max(if(vertex = dst, before, NULL)) AS before"
    )
    label_aggs = expr("max_by(label, struct(votes, label)) AS label"), F.max(
        "before"
    ).alias("before")
    metric_aggs = {
        "n_moved": expr("count_if(label != before)"),
        "digest": expr("bit_xor(xxhash64(vertex, label))"),
    }
    with partitioned_links(
        weighted_edges.union(self_loops), graph.edges.n_rows, degrees
    ) as links:
        labels, seen_digests = (
            vertices.rows.selectExpr("vertex", "vertex AS label"),
            set(),
        )
        for iteration in count(1):
            labels = labels.withColumn("before", col("label"))
            for side_filter in ("NOT dst_is_source", "dst_is_source"):
                messages = links.send(labels).filter(f"{side_filter} OR vertex = dst")
                labels = aggregate_messages(
                    messages.groupBy("dst", "label").agg(*vote_aggs), *label_aggs
                )
            labels, metrics = checkpoint_with_totals(labels, **metric_aggs)
            has_converged = metrics["n_moved"] <= tolerance * vertices.n_rows
            if has_converged or metrics["digest"] in seen_digests:
                members = labels.join(
                    vertices.rows.select("vertex", "degree"), "vertex"
                )
                return Communities(
                    members, iteration, metrics["n_moved"], has_converged
                )
            seen_digests.add(metrics["digest"])


def _hilbert_cell(index: Column, levels: int) -> Column:
    """Return the ``struct<x, y>`` cell at ``index`` on the Hilbert curve over a square of side ``2**levels``."""

    def apply_level(cell: Column, side: Column) -> Column:
        def make_cell(x: Column, y: Column) -> Column:
            return struct(
                x.alias("x"), y.alias("y"), shiftright(cell["rest"], 2).alias("rest")
            )

        x = cell["x"]
        y = cell["y"]
        quadrant = cell["rest"] % 4
        return (
            when(quadrant == 0, make_cell(y, x))
            .when(quadrant == 1, make_cell(x, y + side))
            .when(quadrant == 2, make_cell(x + side, y + side))
            .otherwise(make_cell(2 * side - 1 - y, side - 1 - x))
        )

    origin = struct(expr("0L AS x"), expr("0L AS y"), index.alias("rest"))
    return aggregate(
        lit([2**level for level in range(levels)]), origin, apply_level
    ).dropFields("rest")
