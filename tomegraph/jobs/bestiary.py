"""Jobs that process stored bestiary pages."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tomegraph.jobs.corpus import scan_pages
from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators.bestiary import build_creatures
from tomegraph.operators.index import (
    build_bipartite_graph,
    build_inverted_index,
    with_endpoint_kinds,
)
from tomegraph.site_rules import DEFAULT_RULES, SiteRules
from tomegraph.sources import filesystem
from tomegraph.sources.graph_files import write_gexf
from tomegraph.sources.index_files import CREATURE_SCHEMA, read_index, write_index
from tomegraph.sources.json_files import (
    to_json_strings,
    read_written_json,
    write_json_arrays,
)


def export_creatures(
    spark: SparkSession, pages: str, output: str, rules: SiteRules = DEFAULT_RULES
) -> JobResult:
    """Crawl the stored bestiary and write its creature records as JSON arrays to a new directory."""
    filesystem.require_absent(spark, output)
    n_records = write_json_arrays(
        to_json_strings(build_creatures(scan_pages(spark, pages), rules)), output
    )
    exported_df = read_written_json(spark, output, CREATURE_SCHEMA, "array")
    return finish_job(
        "export_creatures", exported_df, n_records=n_records, output=output
    )


def bestiary_to_graph(
    spark: SparkSession,
    pages: str,
    output: str,
    page_size: int = 0,
    rules: SiteRules = DEFAULT_RULES,
) -> JobResult:
    """Run the crawl, index and export stages, writing ``creatures``, ``index`` and ``graph`` under ``output``.

    Each stage's directory is published only on completion, so a restart skips stages whose output exists.
    The inverted index has one line per spell, or one per numbered page if ``page_size`` is set. The result
    contains the graph's edges with their endpoint colours.
    """
    creatures_path, index_path, graph_path = (
        f"{output}/{stage}" for stage in ("creatures", "index", "graph")
    )
    pending_paths = [
        path
        for path in (creatures_path, index_path, graph_path)
        if not filesystem.exists(spark, path)
    ]
    if creatures_path in pending_paths:
        export_creatures(spark, pages, creatures_path, rules)
    if index_path in pending_paths:
        creatures_df = read_written_json(
            spark, creatures_path, CREATURE_SCHEMA, "array"
        )
        write_index(build_inverted_index(creatures_df, page_size), index_path)
    vertices, edges = build_bipartite_graph(read_index(spark, index_path), "spell")
    if graph_path in pending_paths:
        write_gexf(vertices, edges, graph_path)

    coloured_edges = with_endpoint_kinds(edges, vertices).selectExpr(
        "src AS spell",
        "dst AS creature",
        "if(src_kind = 'spell', 'green', 'red') AS spell_color",
        "if(dst_kind = 'spell', 'green', 'red') AS creature_color",
    )
    return finish_job("bestiary_to_graph", coloured_edges, written=pending_paths)
