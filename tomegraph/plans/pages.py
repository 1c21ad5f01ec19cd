"""Queries over stored pages of any kind and the links between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tomegraph.jobs.corpus import ingest_page_files, snapshot_corpus
from tomegraph.operators import pagerank, pages
from tomegraph.operators.graph import encode_graph
from tomegraph.plans import inputs
from tomegraph.scratch import new_scratch_path
from tomegraph.sources.page_files import write_page_files
from tomegraph.sources.tables import read_table, spread, table_path

_FETCH_LOGS = ("spell_pages", "bestiary_pages")


def page_corpus_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the current pages as one corpus per fetch log, and return each URL's fetch history per log."""

    def snapshot_log(name: str) -> DataFrame:
        history = snapshot_corpus(
            spark, table_path(data_dir, name), new_scratch_path(spark, "corpus")
        ).rows
        return history.select(lit(name).alias("corpus"), "*")

    return reduce(DataFrame.union, map(snapshot_log, _FETCH_LOGS))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from the stored pages, as both the raw href and an absolute URL."""
    return pages.extract_links(_read_combined_fetch_logs(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets that have no stored page, with their link counts and referrers."""
    return pages.find_broken_links(_read_combined_fetch_logs(spark, data_dir))


def site_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for the stored pages from the links in their HTML."""
    graph = encode_graph(
        page_links(spark, data_dir).selectExpr("url AS src", "target AS dst")
    )
    return pagerank.with_out_degree(graph, pagerank.pagerank(graph)).selectExpr(
        "id AS url", "out_degree", "rank"
    )


def web_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, links and article paragraphs from arbitrary, possibly malformed web pages."""
    articles = pages.extract_articles(inputs.read_for_parsing(spark, data_dir, "pages"))
    return articles.select("page_id", "title", "hrefs", "paragraphs")


def page_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as individual HTML files and ingest them back into a table."""
    html_dir = new_scratch_path(spark, "html")
    write_page_files(inputs.read_for_parsing(spark, data_dir, "pages"), html_dir)
    return ingest_page_files(
        spark, html_dir, new_scratch_path(spark, "pages")
    ).rows.drop("url")


def _read_combined_fetch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        pages.pool(*(read_table(spark, data_dir, name) for name in _FETCH_LOGS))
    )
