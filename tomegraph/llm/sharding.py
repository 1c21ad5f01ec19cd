"""Range-partition a table into shards of nearly equal byte size, using sampled range boundaries."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from tomegraph.llm.expressions import nested_literal
from tomegraph.llm.frames import column, materialize, unique_column_name, expand_struct
from tomegraph.sources import filesystem

_SAMPLES_PER_RANGE = 32
_MAX_RANGE_SIZE_FACTOR = 2.0
_SAMPLING_RESOLUTION = 2**40


def assign_shards(
    records: DataFrame,
    keys: Sequence[str],
    size_col: str,
    n_shards: int,
    *,
    ranges_per_shard: int = 256,
    range_bytes: int = 4 * 2**30,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, where ``slot`` is a gapless 0-based index per shard.

    Shards and slots are ordered by ``keys``, which must be integer or string columns. The key space is split
    into ``ranges_per_shard`` ranges per shard, or more if a range would exceed ``range_bytes``, at the quantiles
    of a size-weighted sample. Ranges are then measured, and oversized ones are resampled and split again.
    Each shard consists of consecutive ranges and deviates from an equal share by at most one range.
    The driver holds only the sampled keys, and each task sorts only whole ranges.

    Null keys sort first. Records with equal keys keep their input order and can span shards, so hot keys do
    not cause skew. Sizes that are null or below 1 count as 1. A very large record is never split, so some
    shards may be empty. Empty input gives empty output.
    """
    key_columns = [column(name).alias(f"k{n}") for n, name in enumerate(keys)]
    key_types = [field.dataType for field in records.select(key_columns).schema]
    if not all(
        isinstance(key_type, (IntegralType, StringType)) for key_type in key_types
    ):
        raise TypeError("Shard keys must be integers or strings.")
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_key_col, weight_col, range_col, rank_col = (
        unique_column_name(records, name)
        for name in ("full_key", "weight", "part", "place")
    )
    # Row ids break ties. Materialize them so that they stay stable across task retries.
    helper_columns = {
        sort_key_col: struct(
            *key_columns, monotonically_increasing_id().alias("number")
        ),
        weight_col: greatest(column(size_col).cast("long"), lit(1)),
    }
    keyed = materialize(
        records.withColumns(helper_columns), total=coalesce(F.sum(weight_col), lit(1))
    )
    total = keyed.totals["total"]
    weights = keyed.rows.select(
        col(sort_key_col).alias("key"), col(weight_col).alias("size")
    )
    boundaries, range_stats = _find_range_boundaries(
        weights, min(total / (n_shards * ranges_per_shard), range_bytes)
    )

    layout = nested_literal(
        list(_assign_ranges_to_shards(range_stats, n_shards, total)),
        "array<struct<shard:int,first_slot:bigint>>",
    )
    bucketed = keyed.rows.withColumn(
        range_col,
        _range_index(col(sort_key_col), boundaries, weights.schema["key"].dataType),
    )
    ranked = bucketed.withColumn(
        rank_col, row_number().over(Window.partitionBy(range_col).orderBy(sort_key_col))
    )
    assignment = layout[col(range_col)]
    position = struct(
        assignment.shard.alias("shard"),
        (assignment.first_slot + col(rank_col) - 1).alias("slot"),
    )
    return expand_struct(ranked, position).drop(
        sort_key_col, weight_col, range_col, rank_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. ``path`` must not exist and is published atomically."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with filesystem.publishing(sharded.sparkSession, path) as staging:
        ordered.write.partitionBy("shard").parquet(staging)


def _find_range_boundaries(
    weights: DataFrame, target_bytes: float
) -> tuple[list[dict], list[tuple[int, int]]]:
    """Split ranges until none is oversized.

    Return the lower bound of every range except the first, and the byte and row counts of each range.
    """
    key_type, boundaries, oversized = weights.schema["key"].dataType, [], {0}
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    bucketed = weights.withColumn("part", lit(0))
    for attempt in count():
        needs_split = nested_literal(
            [range_id in oversized for range_id in range(len(boundaries) + 1)],
            "array<boolean>",
        )[col("part")]
        uniform_draw = (
            pmod(xxhash64(lit(attempt), "key"), lit(_SAMPLING_RESOLUTION))
            / _SAMPLING_RESOLUTION
        )
        sample = materialize(
            bucketed.filter(
                (uniform_draw * bytes_per_sample < col("size")) & needs_split
            )
        )
        ordered = sample.rows.orderBy("key").select(
            "part", to_json("key"), greatest("size", lit(bytes_per_sample))
        )
        split_keys = _estimate_quantiles(ordered.collect(), target_bytes)
        sample.discard()
        boundaries = [
            key
            for range_id in range(len(boundaries) + 1)
            for key in (*split_keys[range_id], *boundaries[range_id : range_id + 1])
        ]

        bucketed = weights.withColumn(
            "part", _range_index(col("key"), boundaries, key_type)
        )
        totals = (
            bucketed.groupBy("part")
            .agg(F.sum("size"), F.count("*"), F.max("size"))
            .collect()
        )
        oversized = {
            range_id
            for range_id, n_bytes, _, max_size in totals
            if n_bytes - max_size > _MAX_RANGE_SIZE_FACTOR * target_bytes
        }
        if not oversized:
            range_stats = {
                range_id: (n_bytes, n_rows) for range_id, n_bytes, n_rows, _ in totals
            }
            return boundaries, [
                range_stats.get(range_id, (0, 0))
                for range_id in range(len(boundaries) + 1)
            ]


def _estimate_quantiles(
    sample: list[Row], target_bytes: float
) -> dict[int, list[dict]]:
    """Return the sampled keys that split each range into subranges of about ``target_bytes``."""
    split_keys = defaultdict(list)
    running_bytes = defaultdict(float)
    for range_id, key, weight in sample:
        if running_bytes[range_id] and running_bytes[range_id] + weight > target_bytes:
            split_keys[range_id].append(json.loads(key))
            running_bytes[range_id] = 0
        running_bytes[range_id] += weight
    return split_keys


def _assign_ranges_to_shards(
    range_stats: list[tuple[int, int]], n_shards: int, total: int
) -> Iterator[dict]:
    """Assign each range to the shard that contains its byte midpoint."""
    byte_offset, n_slots = 0, [0] * n_shards
    for n_bytes, n_rows in range_stats:
        shard = min((2 * byte_offset + n_bytes) * n_shards // (2 * total), n_shards - 1)
        yield {"shard": shard, "first_slot": n_slots[shard]}
        byte_offset += n_bytes
        n_slots[shard] += n_rows


def _range_index(key: Column, boundaries: list[dict], key_type: DataType) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    boundary_array = nested_literal(boundaries, f"array<{key_type.simpleString()}>")
    steps = nested_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
