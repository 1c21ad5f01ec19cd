"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024).

``chunk_documents`` creates the chunks, ``best_fit_decreasing`` assigns them to sequences and
``assemble_sequences`` concatenates them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tomegraph.llm.batches import (
    binary_array,
    bounded_slices,
    sizes_to_offsets,
    concat_ranges,
)
from tomegraph.llm.frames import (
    column,
    materialize,
    text_bytes,
    unique_column_name,
    expand_struct,
)
from tomegraph.llm.tokens import Encoder
from tomegraph.session import temporary_settings

TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODE_BYTES = 2**22

# The materialized chunks and their shuffle files are on disk at the same time. The default codec only compresses
# repeated runs, which are rare in token ids. The ids use few of their bits, so entropy coding does shrink them.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns one row per chunk: the document id, ``start`` (the token offset in the document), ``length``,
    ``doc_tokens`` and ``token_ids``, encoded as little-endian uint32. ``tokenizer_file`` is a
    ``tokenizers`` JSON file, which only needs to be readable on the driver.

    A null or empty text gives one chunk containing only ``eos_id``. Texts that fit are never split, and long
    texts are not truncated. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored. Empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in bounded_slices(batch["text"], _ENCODE_BYTES)
        ):
            ids, offsets = tokenizer_broadcast.value["encoder"].encode(
                sub_batch["text"]
            )
            ids = np.insert(ids, offsets[1:], eos_id).astype(TOKEN_ID_DTYPE, copy=False)
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(sub_batch)), n_chunks)
            starts = capacity * concat_ranges(0, n_chunks)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            token_ids = binary_array(
                ids,
                TOKEN_ID_DTYPE.itemsize * sizes_to_offsets(lengths),
                sub_batch["text"].type,
            )
            columns = [
                sub_batch["id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["id", "start", "length", "doc_tokens", "token_ids"]
            )
        pa.default_memory_pool().release_unused()

    texts = docs.select(column(id_col).alias("id"), text_bytes(text_col).alias("text"))
    schema = f"id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, token_ids binary"
    return texts.mapInArrow(tokenize_and_chunk, schema).withColumnRenamed("id", id_col)


def best_fit_decreasing(
    chunks: DataFrame, capacity: int = 1024, pool_pieces: int = 100_000
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Chunks are hash-partitioned into pools of about ``pool_pieces`` rows, which are packed in parallel. Each pool
    is processed by descending ``length``, with ties in input order, and each chunk goes to the open sequence
    with the tightest fit. Only lengths are shuffled to the pools. Sequence ids are unique but not consecutive.

    Duplicate rows are all packed. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    Empty input gives empty output.
    """
    chunk_id_col = unique_column_name(chunks, "piece")
    assignment_col = unique_column_name(chunks, "placed")
    n_invalid = count_if(~coalesce(col("length").between(1, capacity), lit(False)))
    # Materialize the generated ids so they stay stable across task retries.
    with temporary_settings(chunks.sparkSession, _COMPRESSION_SETTINGS):
        indexed = materialize(
            chunks.withColumn(chunk_id_col, monotonically_increasing_id()),
            misfits=n_invalid,
        )
    if indexed.totals["misfits"]:
        raise ValueError(
            f"{indexed.totals['misfits']} pieces do not have a length from 1 to {capacity}."
        )

    def pack(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("piece", "ascending")])
        sequences, offsets = np.array(
            list(place(pool["length"].to_pylist(), capacity)), np.int64
        ).T
        sequence_ids = (pool["pool"][0].as_py() << 32) + sequences
        return pa.table(
            {
                "piece": pool["piece"],
                "sequence_id": sequence_ids,
                "offset": offsets.copy(),
            }
        )

    pool_id = pmod(
        xxhash64(chunk_id_col), lit(max(1, math.ceil(indexed.n_rows / pool_pieces)))
    )
    lengths = indexed.rows.select(
        pool_id.alias("pool"),
        col(chunk_id_col).alias("piece"),
        col("length").alias("length"),
    )
    assignments = lengths.groupBy("pool").applyInArrow(
        pack, "piece long, sequence_id long, offset long"
    )
    joined = indexed.rows.join(
        assignments.select(struct("*").alias(assignment_col)),
        col(chunk_id_col) == col(assignment_col).piece,
    )
    return expand_struct(joined, col(assignment_col).dropFields("piece")).drop(
        chunk_id_col, assignment_col
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``token_ids`` padded to ``capacity``, unpadded ``n_tokens`` and chunk ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "token_ids")))
    concatenated = aggregate(
        chunks.token_ids, lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    aggregates = (
        padded.alias("token_ids"),
        F.sum("length").alias("n_tokens"),
        chunks.offset.alias("offsets"),
    )
    return packed_chunks.groupBy("sequence_id").agg(*aggregates)


def place(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the sequence and offset for each length in order, using best-fit bin packing."""
    open_sequences = _CapacitySegmentTree(capacity)
    n_sequences = 0
    for length in lengths:
        if best_fit := open_sequences.take_tightest(length):
            sequence, room = best_fit
        else:
            sequence = n_sequences
            room = capacity
            n_sequences = n_sequences + 1
        yield sequence, capacity - room
        if room > length:
            open_sequences.add(sequence, room - length)


class _CapacitySegmentTree:
    """Segment tree with one leaf per remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._n_leaves)
        self._by_room = [[] for _ in range(capacity)]

    def add(self, sequence: int, room: int) -> None:
        self._by_room[room].append(sequence)
        if len(self._by_room[room]) == 1:
            self._update(room, room)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return it with its remaining capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        room = node - self._n_leaves
        sequence = self._by_room[room].pop()
        if not self._by_room[room]:
            self._update(room, 0)
        return sequence, room

    def _update(self, room: int, value: int) -> None:
        node = self._n_leaves + room
        self._greatest[node] = value
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )
