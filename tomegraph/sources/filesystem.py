"""File and directory operations on any Spark path, using the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

# Captures the partition value (if any), task number and per-task file counter from a Spark part file path.
_PART_FILE_PATTERN = re.compile(r"(?:=(\d+))?/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*\Z")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that it resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly under ``folder`` that match a glob pattern; empty if ``folder`` does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return [status.getPath().getName() for status in statuses]


def relative_input_files(df: DataFrame, folder: str) -> list[str]:
    """Return the input files of ``df``, a scan of ``folder``, relative to that directory."""
    fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, folder)
    root = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    return [unquote(urlsplit(uri).path)[len(root) + 1 :] for uri in df.inputFiles()]


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory this process named and created. Never pass an externally supplied path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten.")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` if the block succeeds.

    ``path`` is therefore either absent or complete, so a restarted job can safely reuse it.
    """
    require_absent(spark, path)
    fs, target = _get_filesystem_and_path(spark, qualify_path(spark, path))
    staging = f"{target.getParent().toString().rstrip('/')}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging
        require_absent(spark, path)
        if not fs.rename(_get_filesystem_and_path(spark, staging)[1], target):
            raise OSError(f"Could not move the finished output to {path}.")
    except BaseException:
        remove_owned_folder(spark, staging)
        raise


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def file_name(part_number: int, suffix: str) -> str:
    """Return a zero-padded part file name that sorts lexicographically by ``part_number``."""
    return f"part-{part_number:012d}{suffix}"


def renumber_part_files(spark: SparkSession, staging: str, suffix: str) -> int:
    """Rename the part files in a ``publishing`` staging directory to fixed-width names and return the file count.

    Spark's own counters can exceed their zero padding, after which name order no longer matches row order.
    Files in numeric partition directories are ordered by partition value and moved to the top level.
    """
    fs, staging_path = _get_filesystem_and_path(spark, staging)
    file_iter = fs.listFiles(staging_path, True)
    part_files = []
    while file_iter.hasNext():
        file = file_iter.next().getPath()
        if match := _PART_FILE_PATTERN.search(file.toString()):
            part_files.append(([int(number or 0) for number in match.groups()], file))
    for number, (_, file) in enumerate(sorted(part_files, key=lambda entry: entry[0])):
        if not fs.rename(file, staging_path.suffix(f"/{file_name(number, suffix)}")):
            raise OSError(f"Could not rename {file.toString()}.")
    for partition_dir in list_names(spark, staging, "*=*"):
        remove_owned_folder(spark, f"{staging}/{partition_dir}")
    return len(part_files)
