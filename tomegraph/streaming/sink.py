"""Shared ``foreachBatch`` sink for the streaming jobs.

State is kept in stored tables rather than Spark's state store. These jobs accept arbitrarily late data, so
no watermark could bound the state store, whereas a table does not need one.
Merges are idempotent by batch ID, so a micro-batch replayed after a restart is applied only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_merge_stream(
    stream_df: DataFrame,
    path: str,
    merge_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``merge_batch``, checkpointing next to the tables in ``path``.

    The query triggers every ``interval`` (e.g. ``"1 minute"``). If omitted, it processes available data and stops.
    """
    writer = stream_df.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", f"{path}/progress"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
