"""Jobs that ingest and snapshot pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators.pages import select_latest_pages, fetch_history
from tomegraph.session import temporary_settings
from tomegraph.sources.filesystem import publishing
from tomegraph.sources.page_files import scan_page_files, scan_saved_site
from tomegraph.sources.stored_table import StoredTable
from tomegraph.sources.tables import spread

# Spark's default file open cost of 4 MB would limit each partition to a few dozen pages.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 64 * 1024}


def corpus_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the corpus table, which holds the current page for each URL."""
    return StoredTable(spark, path, "url string, html string")


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from a stored corpus, or from a Parquet table of pages or fetches."""
    corpus = corpus_table(spark, path)
    return spread(corpus.read() if corpus.exists() else spark.read.parquet(path))


def snapshot_corpus(spark: SparkSession, fetches: str, corpus: str) -> JobResult:
    """Overwrite the corpus with the latest pages from a fetch log. The result contains each URL's fetch history."""
    fetch_log_df = spark.read.parquet(fetches)
    corpus_table(spark, corpus).replace(select_latest_pages(fetch_log_df, "html"))
    return finish_job("snapshot_corpus", fetch_history(fetch_log_df), corpus=corpus)


def ingest_page_files(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Ingest a directory of saved HTML files into a new Parquet table, one row per file."""
    return finish_job(
        "ingest_page_files",
        _write_and_read_back(scan_page_files(spark, folder), output),
        output=output,
    )


def ingest_saved_site(
    spark: SparkSession, folder: str, output: str, base_url: str | None = None
) -> JobResult:
    """Ingest a saved site into a new Parquet table of pages with their original URLs, ready for extraction.

    URLs come from the directory's manifest, or are derived from ``base_url`` and the file paths.
    """
    return finish_job(
        "ingest_saved_site",
        _write_and_read_back(scan_saved_site(spark, folder, base_url), output),
        output=output,
    )


def _write_and_read_back(pages: DataFrame, output: str) -> DataFrame:
    spark = pages.sparkSession
    with publishing(spark, output) as staging_path, temporary_settings(
        spark, _SMALL_FILE_SETTINGS
    ):
        pages.write.parquet(staging_path)
    return spark.read.schema(pages.schema).parquet(output)
