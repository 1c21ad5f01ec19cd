"""Read and write pages as individual HTML files, as saved by a browser or mirroring tool."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)

from tomegraph.scratch import save
from tomegraph.sources import filesystem

MANIFEST = "manifest.jsonl"

# File and directory names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


def write_page_files(pages: DataFrame, path: str) -> int:
    """Write each non-empty ``html`` to ``<page_id>.html`` under a new directory and return the file count."""
    with filesystem.publishing(pages.sparkSession, path) as staging_dir:
        return _write_html_files(
            pages.filter("html != ''").selectExpr("string(page_id) AS name", "html"),
            staging_dir,
        ).count()


def write_saved_site(pages: DataFrame, path: str) -> None:
    """Write one HTML file per distinct ``url`` under a new directory, with a manifest mapping files to URLs."""
    with filesystem.publishing(pages.sparkSession, path) as staging_dir:
        files_df = _write_html_files(
            pages.selectExpr("sha2(url, 256) AS name", "url", "html"), staging_dir
        )
        files_df.select("file", "url").write.json(f"{staging_dir}/{MANIFEST}")


def scan_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each HTML file as ``url``, ``page_id`` (null for non-numeric filenames), ``html`` and ``n_bytes``."""
    return _read_html_files(spark, path).select(
        col("path").alias("url"),
        regexp_extract("path", r"([^/]*)\.html\z", 1)
        .try_cast("bigint")
        .alias("page_id"),
        col("content").cast("string").alias("html"),
        col("length").alias("n_bytes"),
    )


def scan_saved_site(
    spark: SparkSession, path: str, base_url: str | None = None
) -> DataFrame:
    """Read the source ``url`` and full ``html`` of each HTML file under a directory, including empty files.

    With ``base_url``, the directory is treated as a site mirror: each URL is the base plus the file's relative
    path, without any trailing ``index.html``. Otherwise ``manifest.jsonl`` maps each relative ``file`` to its
    ``url``, and unlisted files are ignored.

    Empty files are listed on the executors. If Arrow cannot open the filesystem, this falls back to fetching
    Spark's file listing on the driver.
    """
    files_df = _read_html_files(spark, path)
    root = filesystem.qualify_path(spark, path).rstrip("/")
    contents_df = files_df.select(
        substr("path", lit(len(root) + 2)).alias("file"), col("content").cast("string")
    )
    # Spark lists empty files but does not read them.
    if _arrow_can_open(root):
        empty_files_df = _list_empty_html_files(spark, root)
    else:
        input_files = pa.table(
            {
                "file": pa.array(
                    filesystem.relative_input_files(files_df, path), pa.string()
                )
            }
        )
        empty_files_df = spark.createDataFrame(input_files).join(
            contents_df.select("file"), "file", "left_anti"
        )
    pages_df = contents_df.union(empty_files_df.withColumn("content", lit(""))).toDF(
        "file", "html"
    )
    if base_url is not None:
        relative_path = regexp_replace("file", r"(?<![^/])index\.html\z", "")
        return pages_df.select(
            concat(lit(f"{base_url.rstrip('/')}/"), relative_path).alias("url"), "html"
        )
    manifest_df = spark.read.json(
        f"{path}/{MANIFEST}", schema="file string, url string", mode="FAILFAST"
    )
    return pages_df.join(manifest_df, "file").select("url", "html")


def _read_html_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.html")
        .load(path)
    )


def _list_empty_html_files(spark: SparkSession, path: str) -> DataFrame:
    """List the relative path (``file``) of each empty HTML file, using a parallel breadth-first traversal."""
    uri = _to_arrow_uri(path)
    hidden_pattern = _HIDDEN_FILE_PATTERN
    schema = pa.schema({"file": pa.string(), "is_folder": pa.bool_()})

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for parent in (name for batch in batches for name in batch["file"].to_pylist()):
            listing = fs.get_file_info(FileSelector(f"{root}/{parent}"))
            entries = [
                entry
                for entry in listing
                if not hidden_pattern.fullmatch(entry.base_name)
            ]
            names = [
                f"{entry.base_name}/"
                for entry in entries
                if entry.type == FileType.Directory
            ]
            names += [
                entry.base_name for entry in entries if entry.is_file and not entry.size
            ]
            if relative_paths := [
                parent + name for name in names if name.endswith(("/", ".html"))
            ]:
                yield pa.record_batch(
                    [relative_paths, [name.endswith("/") for name in relative_paths]],
                    schema=schema,
                )

    dirs_df = spark.range(1, numPartitions=1).selectExpr("'' AS file")
    n_dirs = 1
    empty_files_df = dirs_df.limit(0)
    while n_dirs:
        repartitioned_df = dirs_df.repartition(
            min(n_dirs, spark.sparkContext.defaultParallelism)
        )
        listing_df = repartitioned_df.mapInArrow(
            list_directories, "file string, is_folder boolean"
        )
        saved_listing = save(listing_df, n_folders=count_if("is_folder"))
        dirs_df = saved_listing.rows.filter("is_folder").select("file")
        n_dirs = saved_listing.totals["n_folders"]
        empty_files_df = empty_files_df.union(
            saved_listing.rows.filter("NOT is_folder").select("file")
        )
    return empty_files_df


def _to_arrow_uri(path: str) -> str:
    return quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")


def _arrow_can_open(path: str) -> bool:
    try:
        fs, root = FileSystem.from_uri(_to_arrow_uri(path))
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _write_html_files(pages: DataFrame, staging_dir: str) -> DataFrame:
    """Lazily write each page to ``<name>.html``, returning rows with the relative ``file`` in place of ``html``.

    Spark's writers cannot set filenames, so each task writes directly to its partition's subdirectory. Files
    are written to a temporary path and renamed once complete, which makes retried or aborted tasks safe.
    """
    filesystem.make_folder(pages.sparkSession, staging_dir)
    uri = _to_arrow_uri(staging_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        partition_dir = f"{TaskContext.get().partitionId():06d}"
        temp_path = f"{root}/{partition_dir}/.{uuid.uuid4().hex}"
        fs.create_dir(f"{root}/{partition_dir}")
        for batch in batches:
            files = [f"{partition_dir}/{name}.html" for name in batch["name"]]
            for file, html in zip(files, batch["html"]):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(html.as_buffer())
                fs.move(temp_path, f"{root}/{file}")
            yield batch.drop_columns("html").append_column(
                "file", pa.array(files, pa.string())
            )

    return pages.mapInArrow(
        write_files, pages.drop("html").schema.add("file", "string")
    )
