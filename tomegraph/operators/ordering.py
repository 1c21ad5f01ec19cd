"""Global ordering and row numbering without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tomegraph.scratch import checkpoint

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and the row count of each partition."""

    rows: DataFrame
    partition_sizes: list[int]


def take_first(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows by ``order`` with a 1-based ``position``, assigned after the limit."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def number_rows(df: DataFrame) -> NumberedRows:
    """Add a consecutive 0-based ``position`` in the current row order, without shuffling the rows.

    Only one count per partition is collected to the driver.
    """
    with_ids = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
    partition_id = shiftright("_row", _OFFSET_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    sizes = [counts.get(index, 0) for index in range(max(counts, default=0) + 1)]
    offsets = from_json(lit(json.dumps([0, *accumulate(sizes)])), "array<bigint>")
    position = offsets[partition_id] + expr(f"_row & {2**_OFFSET_BITS - 1}")
    return NumberedRows(with_ids.withColumn("position", position).drop("_row"), sizes)
