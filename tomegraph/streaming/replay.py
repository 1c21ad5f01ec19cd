"""Replay a stored table as a stream to backfill streaming tables from historical data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tomegraph.scratch import new_scratch_path
from tomegraph.sources.tables import read_table, table_path

_FILES_PER_BATCH = 4


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay all rows of a table, unchanged, as a file stream of about ``n_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first rewritten to a scratch directory
    as smaller files, so that each micro-batch reads several.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    n_files = len(df.inputFiles())
    if n_files < max(n_batches, 2):
        path = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / n_batches / _FILES_PER_BATCH)
        ).parquet(path)
        n_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    files_per_batch = max(1, math.ceil(n_files / n_batches))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
