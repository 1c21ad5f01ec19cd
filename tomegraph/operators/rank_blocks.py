"""Block-partitioned PageRank for long runs, with ranks and edges packed into arrays instead of individual rows.

Source vertices are indexed in ID order and split into blocks, which co-locates the pages of a site.
Each task pre-aggregates its block's contributions by target, so an iteration shuffles about one value per
(block, target) pair. Building this layout takes one more sort and lookup than ``partitioned_links``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from tomegraph.operators.graph import Graph, out_degrees
from tomegraph.operators.ordering import number_rows
from tomegraph.operators.skew import lookup_join
from tomegraph.scratch import checkpoint, save
from tomegraph.session import partitions_for, temporary_settings

_STEPS_PER_CHECKPOINT = 10
_TARGETS_PER_TILE = 2**16

# A block is split across partitions when its edge count exceeds this multiple of the average.
_MAX_LOAD_FACTOR = 1.5

# Disable AQE to keep each iteration's messages co-partitioned with the tiles for the next one.
_LOOP_SETTINGS = {"spark.sql.adaptive.enabled": "false"}

# A tile holds edges from one partition to one block, sorted by target. ``starts`` is the offset of each target's
# edges, and ``gaps`` holds the delta-encoded target indices, which compress better than absolute ones.
_TILE_SCHEMA = pa.schema(
    {"part": pa.int32(), "block": pa.int32()}
    | dict.fromkeys(["senders", "degrees", "starts", "gaps"], pa.binary())
)
_MESSAGE_SCHEMA = pa.schema(
    {"to_part": pa.int32(), "targets": pa.binary(), "sums": pa.binary()}
)
_RANK_SCHEMA = pa.schema({"block": pa.int64(), "ranks": pa.list_(pa.float64())})


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-partition block operations. Block ``b`` spans partitions ``range(first_parts[b], first_parts[b + 1])``."""

    size: int
    first_parts: list[int]
    damping: float

    @property
    def teleport(self) -> float:
        return round(1 - self.damping, 15)

    def pack(self, edges: pa.Table) -> pa.Table:
        edges = edges.sort_by([("target", "ascending"), ("sender", "ascending")])
        senders, degrees, targets = (
            edges[name].to_numpy() for name in ("sender", "degree", "target")
        )
        offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        blocks, local_indices = np.divmod(targets[offsets[:-1]], self.size)
        is_tile_boundary = np.diff(blocks, prepend=-1, append=-1) != 0
        is_tile_boundary[::_TARGETS_PER_TILE] = True
        tiles = [
            {
                "part": edges["part"][0].as_py(),
                "block": blocks[start],
                "senders": senders[offsets[start] : offsets[end]].tobytes(),
                "degrees": degrees[offsets[start] : offsets[end]].tobytes(),
                "starts": (offsets[start:end] - offsets[start])
                .astype(np.int32)
                .tobytes(),
                "gaps": np.diff(local_indices[start:end], prepend=0)
                .astype(np.int32)
                .tobytes(),
            }
            for start, end in pairwise(np.flatnonzero(is_tile_boundary))
        ]
        return pa.Table.from_pylist(tiles, _TILE_SCHEMA)

    def send(self, tiles: pa.Table, received: pa.Table) -> pa.Table:
        ranks, messages = self._ranks(received), []
        for tile in tiles.to_pylist():
            contributions = ranks[
                np.frombuffer(tile["senders"], np.int32)
            ] / np.frombuffer(tile["degrees"], np.int64)
            sums = np.add.reduceat(
                contributions, np.frombuffer(tile["starts"], np.int32)
            ).tobytes()
            partitions = range(
                self.first_parts[tile["block"]], self.first_parts[tile["block"] + 1]
            )
            messages += [
                {"to_part": partition, "targets": tile["gaps"], "sums": sums}
                for partition in partitions
            ]
        return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)

    def total(self, received: pa.Table) -> pa.Table:
        block = self.first_parts.index(received["to_part"][0].as_py())
        return pa.table(
            {"block": [block], "ranks": [self._ranks(received)]}, schema=_RANK_SCHEMA
        )

    def _ranks(self, received: pa.Table) -> np.ndarray:
        contributions = np.zeros(self.size)
        # Sum in a fixed order so that floating-point rounding is deterministic across task retries.
        for deltas, sums in sorted(
            zip(received["targets"].to_pylist(), received["sums"].to_pylist())
        ):
            contributions[np.frombuffer(deltas, np.int32).cumsum()] += np.frombuffer(
                sums
            )
        return self.teleport + self.damping * contributions


class BlockPageRank:
    """PageRank over one graph. The iteration state is ``messages``: the contribution sums each block last received."""

    def __init__(
        self, processor: _BlockProcessor, tiles: DataFrame, positions: DataFrame
    ):
        self._blocks = processor
        self._tiles = tiles
        self._places = positions

    def start(self) -> DataFrame:
        """Return the first iteration's messages, which are empty because all ranks start at zero."""
        return self._tiles.sparkSession.createDataFrame(
            [], from_arrow_schema(_MESSAGE_SCHEMA)
        ).limit(0)

    def step(self, messages: DataFrame) -> DataFrame:
        """Return the next iteration's messages. Only the contribution sums are shuffled."""
        partitioned = messages.repartitionById(self._blocks.first_parts[-1], "to_part")
        cogrouped = self._tiles.groupBy("part").cogroup(partitioned.groupBy("to_part"))
        send = self._blocks.send
        return cogrouped.applyInArrow(
            lambda tiles, received: send(tiles, received),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )

    def advance(self, messages: DataFrame, iterations: int) -> DataFrame:
        """Run ``iterations`` steps and return the checkpointed messages."""
        for steps in batched(range(iterations), _STEPS_PER_CHECKPOINT):
            for _ in steps:
                messages = self.step(messages)
            messages = checkpoint(messages)
        return messages

    def block_ranks(self, messages: DataFrame, name: str) -> DataFrame:
        """Return the ranks of each ``block`` with inbound edges as array column ``name``. Other blocks never change."""
        deduped = messages.where(col("to_part").isin(self._blocks.first_parts))
        total = self._blocks.total
        ranks = deduped.groupBy("to_part").applyInArrow(
            lambda received: total(received), from_arrow_schema(_RANK_SCHEMA)
        )
        return ranks.toDF("block", name)

    def ranks(self, messages: DataFrame) -> DataFrame:
        """Return ``vertex`` and ``rank`` for every source vertex."""
        exploded = self.block_ranks(messages, "ranks").selectExpr(
            "block", "posexplode(ranks) AS (place, rank)"
        )
        ranks = exploded.selectExpr(
            f"block * {self._blocks.size} + place AS position", "rank"
        )
        # Force a sort-merge join: Spark underestimates the size of an exploded table and would broadcast it.
        joined = self._places.join(ranks.hint("merge"), "position", "left")
        return joined.selectExpr(
            "vertex", f"nvl(rank, {self._blocks.teleport}D) AS rank"
        )


@contextmanager
def block_flow(graph: Graph, damping: float) -> Iterator[BlockPageRank]:
    """Partition and cache the edges between source vertices, and yield a ``BlockPageRank`` over them.

    Edges into sinks only count towards out-degrees.
    """
    if not 0 <= damping <= 1:
        raise ValueError("The damping factor must lie between 0 and 1.")
    spark = graph.edges.rows.sparkSession
    sources = graph.senders.join(
        out_degrees(graph.edges.rows).rows.toDF("vertex", "degree"), "vertex"
    )
    positions = save(number_rows(sources.orderBy("id").select("vertex", "degree")).rows)
    n_blocks = partitions_for(spark, graph.edges.n_rows)
    block_size = positions.n_rows // n_blocks + 1

    # Collect only one edge count per block. Skewed blocks, such as those containing a hub, are split by target.
    edge_counts = dict(
        positions.rows.groupBy(expr(f"position div {block_size}"))
        .sum("degree")
        .collect()
    )
    max_edges = _MAX_LOAD_FACTOR * max(graph.edges.n_rows / n_blocks, 1)
    n_splits = [
        math.ceil(edge_counts.get(block, 1) / max_edges) for block in range(n_blocks)
    ]
    processor = _BlockProcessor(block_size, [0, *accumulate(n_splits)], damping)

    block = expr(f"int(src_position div {block_size})")
    edges = (
        lookup_join(graph.edges.rows, positions, "dst", "src")
        .where("dst_position IS NOT NULL")
        .select(
            (
                lit(processor.first_parts)[block]
                + pmod(F.hash("dst_position"), lit(n_splits)[block])
            ).alias("part"),
            expr(f"int(src_position % {block_size}) AS sender"),
            expr("src_degree AS degree"),
            expr("dst_position AS target"),
        )
    )
    grouped = edges.repartitionById(sum(n_splits), "part").groupBy("part")
    packed = save(
        grouped.applyInArrow(
            lambda group: processor.pack(group), from_arrow_schema(_TILE_SCHEMA)
        )
    )
    with temporary_settings(
        spark, {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": sum(n_splits)}
    ):
        tiles = (
            packed.rows.repartitionById(sum(n_splits), "part")
            .sortWithinPartitions("part")
            .persist()
        )
        try:
            yield BlockPageRank(processor, tiles, positions.rows)
        finally:
            tiles.unpersist()
