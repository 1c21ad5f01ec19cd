"""SparkSession creation and configuration helpers."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tomegraph.hotKeyRows"

# A Python worker holds a whole Arrow batch and its results in memory; by default that is up to 10,000 pages.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

RECOMMENDED_SETTINGS = {
    # Let Spark clean up unreferenced checkpoints left by iterative algorithms.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DEFAULT_HOT_KEY_ROWS = 100_000
_MIN_ROWS_PER_TASK = 40_000
_MAX_ROWS_PER_TASK = 4_000_000
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tomegraph").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings to the actions inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", threshold).groups()
    return int(number) * _BYTE_UNITS[unit]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for ``n_rows`` narrow rows, balancing parallelism against task size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    return max(2, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
