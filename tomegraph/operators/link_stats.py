"""Data quality checks and exact and approximate statistics for edge lists."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    min_by,
    spark_partition_id,
)

from tomegraph.operators.graph import (
    Graph,
    aggregate_messages,
    partitioned_links,
    with_self_loops,
)
from tomegraph.operators.grouping import collect_sorted_lists
from tomegraph.scratch import checkpoint

_SKETCH_GROUPS = 64


def deduplicate_edges(tokenized: DataFrame) -> DataFrame:
    """Return the distinct edges, each with the ``site`` of its first occurrence."""
    return (
        tokenized.filter("n_tokens >= 2")
        .groupBy("src", "dst")
        .agg(min_by("site", "line_id").alias("site"))
    )


def summarise_line_quality(
    tokenized: DataFrame, distinct_edges: DataFrame
) -> DataFrame:
    """Count the blank, single-token, first-occurrence, duplicate, self-loop and extra-token lines per site."""
    site = expr("nvl(site, '') AS site")
    counts = tokenized.groupBy(site).agg(
        expr("count(*) AS n_lines"),
        expr("count_if(n_tokens = 0) AS n_blank"),
        expr("count_if(n_tokens = 1) AS n_one_token"),
        expr("count_if(src = dst) AS n_self_loops"),
        expr("count_if(n_tokens > 2) AS n_extra_tokens"),
    )
    distinct_counts = distinct_edges.groupBy(site).agg(count("*").alias("n_first"))
    return (
        counts.join(distinct_counts, "site", "left")
        .fillna({"n_first": 0})
        .selectExpr(
            "site",
            "n_lines",
            "n_blank",
            "n_one_token",
            "n_first",
            "n_lines - n_blank - n_one_token - n_first AS n_repeats",
            "n_self_loops",
            "n_extra_tokens",
        )
    )


def top_site_by_lines(lines: DataFrame) -> str | None:
    """Return the site with the most lines, breaking ties by ascending site name."""
    top_row = (
        lines.filter("site IS NOT NULL")
        .groupBy("site")
        .count()
        .orderBy(desc("count"), "site")
        .first()
    )
    return top_row.site if top_row else None


def adjacency_lists(edges: DataFrame, page_size: int = 0) -> DataFrame:
    """Return the sorted distinct ``targets`` and ``out_degree`` per ``src``, paginated if ``page_size`` is set."""
    distinct_edges = edges.select("src", "dst").distinct()
    return collect_sorted_lists(
        distinct_edges, ["src"], "dst", "targets", "out_degree", page_size=page_size
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Compute ``in_degree``, ``out_degree``, ``has_self_loop`` and ``role`` per ``id`` from the distinct edges."""
    distinct_edges = edges.select("src", "dst").distinct()
    endpoints = distinct_edges.selectExpr(
        "posexplode(array(src, dst)) AS (side, id)", "src = dst AS is_loop"
    )
    degrees = endpoints.groupBy("id").agg(
        expr("count_if(side = 1) AS in_degree"),
        expr("count_if(side = 0) AS out_degree"),
        expr("bool_or(is_loop) AS has_self_loop"),
    )
    role = "CASE WHEN out_degree = 0 THEN 'sink' WHEN in_degree = 0 THEN 'entry' ELSE 'inner' END AS role"
    return degrees.selectExpr("*", role)


def degree_quantiles(
    edges: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
    relative_error: float = 1e-4,
) -> DataFrame:
    """Approximate in-degree and out-degree quantiles without a sort, to within ``relative_error`` in rank."""
    fractions = ", ".join(f"{value / 1000}D" for value in per_mille)
    in_degrees, out_degrees = (
        f"percentile_approx({column}, array({fractions}), {math.ceil(1 / relative_error)})"
        for column in ("in_degree", "out_degree")
    )
    summary = vertex_degrees(edges).selectExpr(
        f"map('in', {in_degrees}, 'out', {out_degrees}) AS quantiles",
        "count(*) AS n_vertices",
    )
    return (
        summary.selectExpr("explode(quantiles) AS (direction, degrees)", "n_vertices")
        .selectExpr("direction", "posexplode(degrees) AS (index, degree)", "n_vertices")
        .select(
            "direction",
            lit(list(per_mille))[col("index")].alias("per_mille"),
            "degree",
            "n_vertices",
        )
    )


def heavy_hitter_targets(edges: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find targets that receive at least ``min_share`` of the links, using fixed-size frequent-items sketches.

    The result includes every such target and none below half that share. The error of each ``estimate`` is at
    most a quarter of that share. Per-task sketches are merged in two stages, so no edges are shuffled.
    """
    # A sketch that tracks k items has a count error of at most 2.7 / k of the rows.
    capacity = math.ceil(11 / min_share)
    sketches = edges.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        expr(f"approx_top_k_accumulate(dst, {capacity}) AS sketch"),
        count("*").alias("n_lines"),
    )
    merged = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {math.ceil(2 / min_share)}) AS items"
        ),
        F.sum("n_lines").alias("total_lines"),
    )
    candidates = merged.selectExpr("inline(items) AS (target, estimate)", "total_lines")
    return candidates.filter(f"estimate >= {0.75 * min_share}D * total_lines")


def approximate_reach(
    graph: Graph, depth: int = 3, precision_bits: int = 9
) -> DataFrame:
    """Return each source's ``id``, ``out_degree`` and estimated number of vertices within ``depth`` hops.

    HyperLogLog sketches are propagated along reversed edges (Boldi, Rosa and Vigna, "HyperANF", 2011), so a
    high-degree page costs no more than any other. The standard error is about ``1.04 / 2**(precision_bits / 2)``.
    """
    if depth < 1:
        raise ValueError("The depth must be at least 1.")
    edges = with_self_loops(graph.edges.rows, graph.vertices.rows)
    union_agg = hll_union_agg("sketch").alias("sketch")
    with partitioned_links(
        edges.selectExpr("dst AS src", "src AS dst"), graph.edges.n_rows
    ) as links:
        sketches = aggregate_messages(
            links.rows, hll_sketch_agg("vertex", precision_bits).alias("sketch")
        )
        for _ in range(depth - 1):
            sketches = aggregate_messages(links.send(sketches), union_agg)
        estimates = checkpoint(
            sketches.selectExpr("vertex", "hll_sketch_estimate(sketch) AS estimate")
        )
    degrees = graph.edges.rows.groupBy("src").count().toDF("vertex", "out_degree")
    sources = estimates.join(degrees, "vertex").join(graph.vertices.rows, "vertex")
    return sources.selectExpr(
        "id", "out_degree", "greatest(estimate, out_degree) AS reach"
    )
