"""Scratch storage for intermediate results that survive executor loss.

All data is stored under the shared directory set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tomegraph.sources import filesystem

_RUN_FOLDER = f"tomegraph-{uuid.uuid4().hex}"
_FIELD_BYTES = 16


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any]
    folder: str

    def discard(self) -> None:
        """Delete the table's files. Call only when nothing will read them again."""
        filesystem.remove_owned_folder(self.rows.sparkSession, self.folder)

    def renamed(self, *names: str) -> MaterializedTable:
        """Return the same table with its columns renamed."""
        return replace(self, rows=self.rows.toDF(*names))


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tomegraph-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex[:12]}"


def release(spark: SparkSession) -> None:
    """Delete this process's ``new_scratch_path`` directories, invalidating any DataFrames that read them."""
    filesystem.remove_owned_folder(spark, f"{get_scratch_root(spark)}/{_RUN_FOLDER}")


def save(rows: DataFrame, **aggregates: Column) -> MaterializedTable:
    """Materialize ``rows`` as Parquet for reuse, computing its size and any ``aggregates`` in the same pass.

    Unlike a checkpoint, the output is columnar and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    observed_df, observation = _observe_totals(
        rows, n_rows=expr("count(*)"), n_bytes=_total_bytes(rows.schema), **aggregates
    )
    observed_df.write.parquet(path)
    metrics = observation.get
    saved_df = spark.read.schema(rows.schema).parquet(path)
    return MaterializedTable(
        saved_df,
        metrics["n_rows"],
        metrics["n_bytes"] or 0,
        {name: metrics[name] for name in aggregates},
        path,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` while preserving its partitions and their order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_totals(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Mapping[str, Any]]:
    """Checkpoint ``rows`` and compute ``aggregates`` without a second pass."""
    observed_df, observation = _observe_totals(rows, **aggregates)
    return checkpoint(observed_df), observation.get


def _observe_totals(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    # Only the last stage of an action is observed, where Spark counts each partition once despite retries.
    observation = Observation()
    return (
        rows.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        ),
        observation,
    )


def _total_bytes(schema: StructType) -> Column:
    """Build an aggregate expression that estimates the uncompressed size of the rows in bytes."""
    size_exprs = [f"{_FIELD_BYTES * len(schema)}L"]
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, StructType, MapType)
        ):
            size_exprs.append(
                f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
            )
    return expr(f"sum({' + '.join(size_exprs)})")
