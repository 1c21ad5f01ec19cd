"""Shared utilities for iterative graph algorithms: vertex id encoding and cached, pre-partitioned edges."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, row_number

from tomegraph.operators.skew import SALT_COLUMN, HotKeys, lookup_join, skew_join
from tomegraph.scratch import MaterializedTable, save
from tomegraph.session import get_hot_key_threshold, partitions_for, temporary_settings

STEPS_PER_CHECKPOINT = 5

_COLLISION_BITS = 4

_LOOP_SETTINGS = {
    # With a fixed partition count, each step's shuffle output is already co-partitioned for the next step's join.
    "spark.sql.adaptive.enabled": "false",
    # All steps generate identical code, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Nearly every message has a unique key and a join match, so the two-level map and inferred filters are overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


@dataclass(frozen=True)
class Graph:
    """A graph whose vertex ids are encoded as non-negative integers in pseudo-random order.

    ``vertices`` has the original ``id``, the encoded id ``vertex``, the flags ``is_source`` and ``is_target``
    for its roles in the input edges, and ``is_sink`` if it has no outgoing edges in this graph. ``edges`` holds
    the distinct encoded ``src`` and ``dst`` pairs.
    """

    vertices: MaterializedTable
    edges: MaterializedTable

    @property
    def senders(self) -> DataFrame:
        """The vertices with at least one outgoing edge."""
        return self.vertices.rows.filter("NOT is_sink")


def encode_graph(
    edges: DataFrame, undirected: bool = False, hash_bits: int = 63 - _COLLISION_BITS
) -> Graph:
    """Encode vertex ids as integers so that iterative algorithms avoid shuffling strings.

    ``edges`` (``src``, ``dst``) may contain duplicates and is read once. Ids are encoded by hashing, so edges
    need no join. Hash collisions are resolved in the low bits, and only the colliding ids are sorted and looked
    up. ``undirected`` adds the reverse of each edge.
    """

    def hash_id(column: str) -> Column:
        return expr(
            f"shiftleft(shiftrightunsigned(xxhash64({column}), {64 - hash_bits}), {_COLLISION_BITS})"
        )

    pairs = save(
        edges.select("src", "dst")
        .distinct()
        .withColumns({"a": hash_id("src"), "b": hash_id("dst")})
    )
    endpoints = pairs.rows.selectExpr("posexplode(array(src, dst)) AS (side, id)")
    roles = endpoints.groupBy("id").agg(
        expr("min(side) = 0 AS is_source"), expr("max(side) = 1 AS is_target")
    )
    vertex_cols = {
        "vertex": hash_id("id"),
        "is_sink": expr("false" if undirected else "NOT is_source"),
    }
    vertices = save(roles.withColumns(vertex_cols))
    encoded_edges = pairs.rows.selectExpr("a AS src", "b AS dst")

    collisions = (
        vertices.rows.groupBy("vertex").count().filter("count > 1").select("vertex")
    )
    if n_collisions := collisions.count():
        vertices, remapping = _resolve_hash_collisions(vertices, collisions)
        remapped_edges = lookup_join(pairs.rows, remapping, "src", "dst")
        encoded_edges = remapped_edges.selectExpr(
            "nvl(src_moved, a) AS src", "nvl(dst_moved, b) AS dst"
        )
    if undirected:
        encoded_edges = encoded_edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        ).distinct()
    elif not n_collisions:
        return Graph(vertices, replace(pairs, rows=encoded_edges))
    graph = Graph(vertices, save(encoded_edges))
    pairs.discard()
    return graph


def _resolve_hash_collisions(
    vertices: MaterializedTable, collisions: DataFrame
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return the vertices with unique encoded ids, and a mapping from each colliding ``id`` to its ``moved`` value."""
    offset = row_number().over(Window.partitionBy("vertex").orderBy("id")) - 1
    colliding = skew_join(vertices.rows, collisions, "vertex").withColumn(
        "displacement", offset
    )
    new_ids = colliding.selectExpr(
        "id", "vertex + displacement AS moved", "displacement"
    )
    remapping = save(new_ids, most=F.max("displacement"))
    if remapping.totals["most"] >= 2**_COLLISION_BITS:
        raise ValueError(f"More than {2**_COLLISION_BITS} vertex ids share one hash.")
    remapped = skew_join(vertices.rows, remapping, "id", "left").withColumn(
        "vertex", coalesce("moved", "vertex")
    )
    return save(remapped.select(vertices.rows.columns)), remapping


def out_degrees(edges: DataFrame) -> MaterializedTable:
    """Return the edge ``count`` per ``src``, with the maximum in ``totals["largest"]``."""
    return save(edges.groupBy("src").count(), largest=expr("nvl(max(count), 0)"))


def with_self_loops(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``edges`` with exactly one self-loop per vertex, which carries its state to the next step."""
    return (
        edges.filter("src != dst")
        .select("src", "dst")
        .union(vertices.select("vertex", "vertex"))
    )


class PartitionedLinks:
    """Edges partitioned by source, sorted and cached. See ``partitioned_links``.

    The edges of ``hubs`` are salted and cached separately. Only the few hub state rows are replicated to them.
    """

    def __init__(self, edges: DataFrame, partitions: int, hubs: HotKeys | None):
        def partition_and_cache(df: DataFrame, *keys: str) -> DataFrame:
            self._tables.append(
                df.repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
            )
            return self._tables[-1].hint("merge")

        self._hubs = hubs
        self._tables = []
        self._states = deque()
        self.rows = self._ordinary = partition_and_cache(
            hubs.matching(edges, False) if hubs else edges, "vertex"
        )
        if hubs:
            self._sliced = partition_and_cache(
                hubs.split(hubs.matching(edges, True)), "vertex", SALT_COLUMN
            )
            self.rows = self._tables[0].unionByName(
                self._tables[1], allowMissingColumns=True
            )

    def send(self, state: DataFrame) -> DataFrame:
        """Inner-join edges to their source's ``state``, returning ``vertex``, ``dst`` and the columns of both."""
        if self._hubs is None:
            return self._ordinary.join(state, "vertex")
        # Both joins read the state, so keep it cached until a later checkpoint has been written.
        self._states.append(state.persist())
        if len(self._states) > STEPS_PER_CHECKPOINT:
            self._states.popleft().unpersist()
        # A lazy checkpoint stops the plan from doubling with each step. Only the last one of a block is written.
        state = state.select("*").checkpoint(eager=False)
        hub_messages = self._sliced.join(
            self._hubs.replicate(self._hubs.matching(state, True)),
            ["vertex", SALT_COLUMN],
        )
        return self._ordinary.join(state, "vertex").unionByName(
            hub_messages.drop(SALT_COLUMN)
        )

    def release(self) -> None:
        """Unpersist all cached states and edge tables."""
        for cached in (*reversed(self._states), *self._tables):
            cached.unpersist()


@contextmanager
def partitioned_links(
    edges: DataFrame, n_edges: int, degrees: MaterializedTable | None = None
) -> Iterator[PartitionedLinks]:
    """Partition and cache about ``n_edges`` edges once, so that each step shuffles only pre-aggregated messages.

    Sources with too many edges for one task are salted across several; pass the ``out_degrees`` result as
    ``degrees`` if already computed. Lost cached partitions are recomputed from ``edges``, which should be cheap
    to read. Results must be checkpointed inside the ``with`` block.
    """
    spark = edges.sparkSession
    partitions = partitions_for(spark, n_edges)
    rows_per_salt = max(get_hot_key_threshold(spark), n_edges // partitions // 4)
    hubs = None
    if n_edges > rows_per_salt:
        degrees = degrees or out_degrees(edges)
        if degrees.totals["largest"] > rows_per_salt:
            hubs = HotKeys.among(
                degrees.rows.toDF("vertex", "count"), ["vertex"], rows_per_salt
            )
    with temporary_settings(
        spark, {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": partitions}
    ):
        links = PartitionedLinks(
            edges.withColumnRenamed("src", "vertex"), partitions, hubs
        )
        try:
            yield links
        finally:
            links.release()


def aggregate_messages(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the messages from ``PartitionedLinks.send`` to one row per destination ``vertex``."""
    return messages.groupBy(expr("dst AS vertex")).agg(*aggregates)
