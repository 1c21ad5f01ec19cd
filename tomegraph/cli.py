"""Command-line interface. Each subcommand maps to a job function and derives its arguments from the signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tomegraph import scratch
from tomegraph.jobs import (
    bestiary,
    collection,
    corpus,
    graph,
    index,
    links,
    models,
    search,
    sites,
)
from tomegraph.jobs.outcome import JobResult
from tomegraph.plans.catalog import all_queries
from tomegraph.session import build_session
from tomegraph.site_rules import SiteRules
from tomegraph.sources.edge_lists import scan_edge_lines
from tomegraph.sources.filesystem import publishing
from tomegraph.streaming import bestiary as bestiary_streams
from tomegraph.streaming import links as link_streams
from tomegraph.streaming import spells as spell_streams


def run_query(spark: SparkSession, name: str, data_dir: str) -> JobResult:
    """Run a predefined query on a directory of input tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(queries)}"
        )
    return JobResult(queries[name](spark, data_dir), {"query": name})


# Maps each streaming command to the functions that start the query and read its stored output.
_STREAMS = {
    "stream-index": (
        spell_streams.maintain_spell_index,
        spell_streams.read_spell_index,
    ),
    "stream-alerts": (
        spell_streams.emit_search_alerts,
        spell_streams.read_search_alerts,
    ),
    "stream-creatures": (
        bestiary_streams.maintain_creature_records,
        bestiary_streams.read_creature_records,
    ),
    "stream-frontier": (
        bestiary_streams.maintain_crawl_frontier,
        bestiary_streams.read_crawl_frontier,
    ),
    "stream-edges": (
        link_streams.maintain_distinct_edges,
        link_streams.read_distinct_edges,
    ),
    "stream-inlinks": (
        link_streams.maintain_daily_inlinks,
        link_streams.read_daily_inlinks,
    ),
}

COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "snapshot-corpus": corpus.snapshot_corpus,
    "ingest-pages": corpus.ingest_page_files,
    "ingest-site": corpus.ingest_saved_site,
    "extract-sites": sites.extract_saved_sites,
    "try-rules": sites.try_site_rules,
    "export-compendium": sites.export_compendium,
    "load-collection": collection.load_collection,
    "refresh-collection": collection.refresh_collection,
    "load-documents": collection.load_typed_documents,
    "upsert-documents": collection.upsert_documents,
    "search": search.search_documents,
    "search-sql": search.search_sql,
    "search-ignore-case": search.search_ignore_case,
    "saved-searches": search.run_saved_searches,
    "pages-to-search": search.pages_to_search,
    "export-creatures": bestiary.export_creatures,
    "bestiary-to-graph": bestiary.bestiary_to_graph,
    "build-index": index.build_index,
    "index-to-arrays": index.convert_index_to_arrays,
    "merge-index": index.merge_index,
    "refresh-index": index.refresh_index,
    "export-gexf": graph.export_gexf,
    "export-graph-tables": graph.export_graph_tables,
    "find-communities": graph.find_communities,
    "rank-edge-files": links.rank_edge_files,
    "validate-edges": links.validate_edge_list,
    "pagerank": links.rank_edge_list,
    "settle-ranks": links.settle_ranks,
    "store-ranks": links.store_ranks,
    "refresh-ranks": links.refresh_ranks,
    "classify-schools": models.classify_schools,
    "suggest-spells": models.suggest_spells,
    "find-archetypes": models.find_archetypes,
    **{name: start for name, (start, _) in _STREAMS.items()},
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, defaulting to ``sys.argv[1:]``."""
    parser = argparse.ArgumentParser(
        prog="tomegraph",
        description="Extraction, search, index and graph jobs on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print the first N result rows",
        )
        subparser.add_argument(
            "--save-rows",
            metavar="PATH",
            help="write the result rows to a new Parquet folder",
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and print its report as one line of JSON."""
    job = COMMANDS[args.command]
    job_args = []
    for parameter in inspect.signature(job).parameters.values():
        value = spark if parameter.name == "spark" else getattr(args, parameter.name)
        if parameter.name == "lines" and args.command not in _STREAMS:
            value = scan_edge_lines(spark, value)
        elif parameter.annotation == "DataFrame":
            df = spark.read.parquet(value)
            is_streaming_input = args.command in _STREAMS and not job_args
            value = (
                spark.readStream.schema(df.schema).parquet(value)
                if is_streaming_input
                else df
            )
        job_args.append(value)

    result = job(*job_args)
    if args.command in _STREAMS:
        result.awaitTermination()
        _, read_output = _STREAMS[args.command]
        result = JobResult(read_output(spark, args.path), {"stored": args.path})
    if args.save_rows:
        with publishing(spark, args.save_rows) as staging_dir:
            result.rows.write.parquet(staging_dir)
    if args.show:
        result.rows.show(args.show, truncate=80)
    print(json.dumps(result.report, ensure_ascii=False))


def main() -> None:
    """Parse the command line and run the command in a dedicated Spark session."""
    args = parse_arguments()
    spark = build_session()
    try:
        run(spark, args)
    except FileExistsError as exc:
        raise SystemExit(str(exc)) from None
    finally:
        scratch.release(spark)
        spark.stop()


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "spark":
        return
    if parameter.annotation == "SiteRules":
        name = parameter.name if default is parameter.empty else option
        parser.add_argument(
            name,
            type=SiteRules.from_file,
            default=default,
            help="a JSON file of site rules",
        )
    elif default is parameter.empty:
        parser.add_argument(
            parameter.name,
            help="an input table" if parameter.annotation == "DataFrame" else None,
        )
    elif default is False:
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            option,
            nargs="+",
            type=type(default[0]),
            default=default,
            help="default: %(default)s",
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            option, type=arg_type, default=default, help="default: %(default)s"
        )
