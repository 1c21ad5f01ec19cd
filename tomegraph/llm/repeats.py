"""Exact substring deduplication across a corpus using suffix arrays.

A *window* is a ``min_length``-byte substring of one document. The corpus is too large for a single suffix
array, so it is partitioned into many small ones such that equal windows are always co-located:

1. A window's *anchor* is its minimizer, the short substring with the smallest hash. Consecutive windows
   usually share an anchor and form a *fragment*. The first pass shuffles only anchor hashes; if a hash is
   unique, its windows are first occurrences and their bytes are never shuffled.
2. The remaining fragments are extracted and deduplicated, keeping the earliest copy, which reduces the volume
   of heavily duplicated text. For padding, horizontal rules and other short-period runs, only the beginning
   is emitted. Anchors that are still hot keys are lengthened until the skew is gone.
3. Blocks of complete anchor groups are suffix-sorted. Equal windows become adjacent, with a common prefix of
   ``min_length`` bytes, and the earliest of them is the first occurrence.
4. A byte is kept if every window covering it is a first occurrence.

Hashes are used only for partitioning. Equality is always checked on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tomegraph.functions.columns import let, coalesce_array
from tomegraph.llm.batches import (
    GOLDEN_GAMMA,
    binary_array,
    byte_view,
    sliding_uint64_view,
    sizes_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    rebatch_by_key,
)
from tomegraph.llm.frames import (
    column,
    deduplicate_by_id,
    materialize,
    text_bytes,
    unique_column_name,
    expand_struct,
)
from tomegraph.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import MaterializedTable

_POSITION_BITS = 16
_SCAN_WINDOWS = 2**15
_BLOCK_FRAGMENTS = 8192
_LENGTH_RANGE = range(16, 2**14)

# Maximum number of consecutive windows that may share a key after each round of hot-anchor splitting.
_SPLIT_RUN_LENGTHS = (16, 4, 1)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    fragments_per_anchor: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier in ``docs``.

    Occurrences are ordered by integer document id, then by start offset. Substrings are matched against the
    original input, may overlap, and never span documents. ``fragments_per_anchor`` bounds the memory of each
    suffix array and does not affect the result. Adds these columns, replacing any with the same name:

    - ``n_bytes``, ``n_removed`` and ``removed_spans``, the maximal removed byte ranges (``start``, ``end``);
    - ``kept_bytes``, the exact remaining bytes;
    - ``kept_text``, which drops a character only if all of its bytes are removed, so it stays valid UTF-8.

    Null, empty and short texts are unchanged, and null text gives a null ``kept_text``. Long texts are scanned
    in bounded chunks. Rows are deduplicated by id, keeping the greatest text. Rows with a null id cannot be
    ordered, so they are left intact and excluded from matching. Empty input gives empty output.
    """
    has_text = column(text_col).isNotNull()

    def build_fields(data: Column, kept_spans: Column) -> Column:
        n_bytes = F.length(data).cast("long")
        return struct(
            n_bytes.alias("n_bytes"),
            aggregate(
                kept_spans, n_bytes, lambda acc, span: acc - (span.end - span.start)
            ).alias("n_removed"),
            _complement_spans(kept_spans.start, kept_spans.end, F.length(data)).alias(
                "removed_spans"
            ),
            _concat_spans(data, kept_spans).cast("binary").alias("kept_bytes"),
            when(
                has_text,
                _concat_spans(data, _align_to_utf8_boundaries(data, kept_spans)),
            ).alias("kept_text"),
        )

    return _with_deduplicated_fields(
        docs, build_fields, min_length, id_col, text_col, fragments_per_anchor
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    fragments_per_anchor: int = 2048,
) -> DataFrame:
    """Replace each text with its ``kept_text`` from ``remove_repeats``, dropping fully removed documents."""
    fully_removed_col = unique_column_name(docs, "is_gone")

    def build_fields(data: Column, kept_spans: Column) -> Column:
        text = when(
            column(text_col).isNotNull(),
            _concat_spans(data, _align_to_utf8_boundaries(data, kept_spans)),
        )
        return struct(
            text.alias(text_col),
            ((size(kept_spans) == 0) & (F.length(data) > 0)).alias(fully_removed_col),
        )

    deduplicated = _with_deduplicated_fields(
        docs, build_fields, min_length, id_col, text_col, fragments_per_anchor
    )
    return deduplicated.filter(~col(fully_removed_col)).select(
        *map(column, docs.columns)
    )


def _with_deduplicated_fields(
    docs: DataFrame,
    build_fields: Callable[[Column, Column], Column],
    length: int,
    id_col: str,
    text_col: str,
    max_fragments: int,
) -> DataFrame:
    """Add the columns that ``build_fields`` derives from each document's bytes and kept spans."""
    if length not in _LENGTH_RANGE:
        raise ValueError(
            f"min_length must be from {_LENGTH_RANGE.start} to {_LENGTH_RANGE.stop - 1}."
        )
    docs = deduplicate_by_id(docs, id_col, text_col)
    texts = docs.select(
        column(id_col).cast("long").alias("id"), text_bytes(text_col).alias("bytes")
    )
    first_runs = _first_occurrences(
        texts.filter("id IS NOT NULL"), length, max_fragments
    )

    runs_col = unique_column_name(docs, "firsts")
    joined = docs.join(
        first_runs.select(struct("*").alias(runs_col)),
        column(id_col) == col(runs_col).id,
        "left",
    )

    def deduplicate_text(data: Column) -> Column:
        is_eligible = column(id_col).isNotNull() & (F.length(data) >= length)
        full_span = _non_empty_spans(array(lit(0)), array(F.length(data)))
        kept_spans = when(
            is_eligible, _kept_spans(col(runs_col), F.length(data), length)
        ).otherwise(full_span)
        return let(kept_spans, partial(build_fields, data))

    return expand_struct(joined, let(text_bytes(text_col), deduplicate_text)).drop(
        runs_col
    )


def _first_occurrences(
    texts: DataFrame, length: int, fragments_per_anchor: int
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the runs of first-occurrence windows for each ``id``."""
    anchors = _extract_anchored_fragments(
        texts.withColumn("start", lit(0)), length, with_bytes=False
    )
    anchor_stats = anchors.groupBy("key").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("id", "start", "end"))
    )
    unique = materialize(_merge_runs_by_document(anchor_stats.filter("n = 1")))

    def extract_regions(data: Column) -> Column:
        def slice_region(gap: Column) -> Column:
            return struct(
                gap.start.alias("start"),
                _slice_bytes(data, gap.start, gap.end + length - 1).alias("bytes"),
            )

        return transform(
            _complement_spans(
                coalesce_array("starts"),
                coalesce_array("ends"),
                F.length(data) - length + 1,
            ),
            slice_region,
        )

    candidates = texts.join(unique.rows, "id", "left").select(
        "id", inline(let(col("bytes"), extract_regions))
    )
    fragments, tables = _split_hot_anchors(
        _extract_anchored_fragments(candidates, length, with_bytes=True),
        length,
        fragments_per_anchor,
    )
    blocks = (
        fragments.select("key", "id", "start", "bytes")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    earliest_runs = blocks.mapInArrow(
        partial(_find_first_occurrence_runs, length=length),
        "id long, start int, end int",
    )
    unique_runs = unique.rows.select("id", inline(arrays_zip("starts", "ends")))
    first_runs = materialize(_merge_runs_by_document(earliest_runs.union(unique_runs)))
    for table in (unique, *tables):
        table.discard()
    return first_runs.rows


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect disjoint ranges per ``id`` and merge adjacent ones. List size is bounded by the document length."""
    starts = collect_list("start")
    ends = collect_list("end")
    return (
        runs.select("id", "start", "end")
        .repartition("id")
        .groupBy("id")
        .agg(
            sort_array(array_except(starts, ends)).alias("starts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        )
    )


def _split_hot_anchors(
    fragments: DataFrame, length: int, max_fragments: int
) -> tuple[DataFrame, list[MaterializedTable]]:
    """Return each fragment's earliest copy, rekeyed to at most ``max_fragments`` per key, and the backing tables."""
    parts, tables = [], []
    for run_length in (*_SPLIT_RUN_LENGTHS, None):
        earliest = fragments.groupBy("key", "anchor", "bytes").agg(
            F.min(struct("id", "start")).alias("place")
        )
        distinct = materialize(earliest.select("key", "anchor", "bytes", "place.*"))
        hot_keys = materialize(
            distinct.rows.groupBy("key")
            .count()
            .filter(col("count") > max_fragments)
            .select("key")
        )
        tables += [distinct, hot_keys]
        if run_length is None or not hot_keys.n_rows:
            parts.append(distinct.rows)
            break
        parts.append(skew_join(distinct.rows, hot_keys, "key", "left_anti"))
        fragments = _lengthen_anchors(
            skew_join(distinct.rows, hot_keys, "key", "left_semi"), length, run_length
        )
    return reduce(DataFrame.unionByName, parts), tables


def _lengthen_anchors(fragments: DataFrame, length: int, run_length: int) -> DataFrame:
    """Split fragments into runs of at most ``run_length`` windows, keyed by all the bytes those windows share.

    Runs are aligned to the anchor. Equal windows have the same anchor offset, so they still get the same key.
    """
    last_window = f"length(bytes) - {length}"
    return (
        fragments.selectExpr(
            "*",
            f"explode(sequence((anchor - ({last_window})) div {run_length}, anchor div {run_length})) AS step",
        )
        .selectExpr("*", f"int(anchor - step * {run_length}) AS shared")
        .selectExpr(
            "*",
            f"greatest(0, shared - {run_length - 1}) AS low",
            f"least({last_window}, shared) AS high",
        )
        .selectExpr(
            f"xxhash64(step, substring(bytes, shared + 1, {length - run_length + 1})) AS key",
            "anchor - low AS anchor",
            f"substring(bytes, low + 1, high - low + {length}) AS bytes",
            "id",
            "start + low AS start",
        )
    )


def _extract_anchored_fragments(
    texts: DataFrame, length: int, with_bytes: bool
) -> DataFrame:
    """Extract fragments as window ranges from ``bytes``, which begins at offset ``start`` of document ``id``."""

    def extract_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["bytes"])
            ids = batch["id"].to_numpy()
            shifts = batch["start"].to_numpy() - offsets[:-1]
            for runs in _anchored_runs(data, offsets, length):
                is_redundant = (
                    _is_repeated_fragment(data, *runs[:4], length)
                    if with_bytes
                    else _exceeds_two_occurrences(runs[0])
                )
                keys, row_indices, starts, sizes, anchors = (
                    values[~is_redundant] for values in runs
                )
                doc_offsets = starts + shifts[row_indices]
                columns = {
                    "key": keys,
                    "id": ids[row_indices],
                    "start": np.int32(doc_offsets),
                    "end": np.int32(doc_offsets + sizes),
                }
                if with_bytes:
                    n_bytes = sizes + length - 1
                    columns["anchor"] = np.int32(anchors)
                    fragment_bytes = data[concat_ranges(starts, n_bytes)]
                    columns["bytes"] = binary_array(
                        fragment_bytes, sizes_to_offsets(n_bytes), batch["bytes"].type
                    )
                yield pa.record_batch(columns)

    return texts.mapInArrow(
        extract_fragments,
        "key long, id long, start int, end int"
        + ", anchor int, bytes binary" * with_bytes,
    )


def _anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Scan concatenated texts in chunks, yielding each fragment's key, row index, start, size and anchor offset."""
    n_windows, base = len(data) - length + 1, 0
    positions = np.arange(_SCAN_WINDOWS + length)
    while base < n_windows:
        n_scanned = min(_SCAN_WINDOWS, n_windows - base)
        hashes = _substring_hashes(
            data[base : base + n_scanned + length - 1], length // 3
        )
        packed_hashes = (hashes & -(2**_POSITION_BITS)) | positions[: len(hashes)]
        minimizers = _sliding_minimum(packed_hashes, len(hashes) - n_scanned + 1)

        is_start = np.append(True, minimizers[1:] != minimizers[:-1])
        text_bounds = (
            offsets[slice(*np.searchsorted(offsets, [base, base + n_scanned + length]))]
            - base
        )
        forced_starts = np.concatenate([text_bounds, text_bounds - length + 1])
        is_start[forced_starts[(forced_starts >= 0) & (forced_starts < n_scanned)]] = (
            True
        )
        # Defer an incomplete run to the next chunk so that fragments do not depend on chunk boundaries.
        run_bounds = np.flatnonzero(np.append(is_start, base + n_scanned == n_windows))
        row_indices = np.searchsorted(offsets, base + run_bounds[:-1], "right") - 1
        in_text = base + run_bounds[:-1] + length <= offsets[row_indices + 1]
        starts = run_bounds[:-1][in_text]
        anchors = minimizers[starts] & (2**_POSITION_BITS - 1)
        yield hashes[anchors], row_indices[in_text], base + starts, np.diff(run_bounds)[
            in_text
        ], anchors - starts
        base += run_bounds[-1]


def _exceeds_two_occurrences(keys: np.ndarray) -> np.ndarray:
    """Flag keys equal to the previous two, since two occurrences already show that an anchor repeats."""
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[2:] = (keys[2:] == keys[1:-1]) & (keys[2:] == keys[:-2])
    return is_redundant


def _is_repeated_fragment(
    data: np.ndarray,
    keys: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag fragments whose bytes also occur at the previous fragment's start and so contain no first occurrence."""
    is_repeat = np.zeros(len(keys), bool)
    candidates = (
        np.flatnonzero((keys[1:] == keys[:-1]) & (row_indices[1:] == row_indices[:-1]))
        + 1
    )
    periods = starts[candidates] - starts[candidates - 1]
    for period in np.unique(periods):
        indices = candidates[periods == period]
        byte_starts = starts[indices]
        byte_ends = starts[indices] + sizes[indices] + length - 1
        low, high = byte_starts[0], byte_ends[-1]
        n_mismatches = sizes_to_offsets(
            data[low:high] != data[low - period : high - period]
        )
        is_repeat[indices] = (
            n_mismatches[byte_starts - low] == n_mismatches[byte_ends - low]
        )
    return is_repeat


def _substring_hashes(data: np.ndarray, max_width: int) -> np.ndarray:
    """Hash every fixed-width substring. The width starts at 8 bytes and doubles as far as ``max_width`` allows."""
    hashes = sliding_uint64_view(data) * GOLDEN_GAMMA
    width = 8
    while 2 * width <= max_width:
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-width] * GOLDEN_GAMMA + hashes[width:]) * GOLDEN_GAMMA
        width *= 2
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_first_occurrence_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of first-occurrence windows. Input fragments must be sorted by key."""
    for block in rebatch_by_key(batches, "key", _BLOCK_FRAGMENTS):
        sizes = run_lengths(block["key"].to_numpy())
        has_duplicate_key = np.repeat(sizes > 1, sizes)
        if singletons := block.filter(~has_duplicate_key):
            ends = (
                singletons["start"].to_numpy()
                + np.diff(byte_view(singletons["bytes"])[1])
                - length
                + 1
            )
            yield pa.record_batch(
                {
                    "id": singletons["id"],
                    "start": singletons["start"],
                    "end": np.int32(ends),
                }
            )
        if candidates := block.filter(has_duplicate_key):
            yield _earliest_windows(
                candidates.sort_by([("id", "ascending"), ("start", "ascending")]),
                length,
            )


def _earliest_windows(fragments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find the first occurrence of each distinct window by suffix sorting. Fragments must be in corpus order."""
    data, offsets = byte_view(fragments["bytes"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    order = suffix_array(data, length)
    order = order[is_window_start[order]]
    is_group_start = adjacent_common_prefixes(data, order, length) < length
    earliest = np.sort(np.minimum.reduceat(order, np.flatnonzero(is_group_start)))

    runs = run_starts(earliest - np.arange(len(earliest)))
    row_indices = np.searchsorted(offsets, earliest[runs], "right") - 1
    starts = (
        earliest[runs]
        - offsets[row_indices]
        + fragments["start"].to_numpy()[row_indices]
    )
    ends = starts + np.diff(runs, append=len(earliest))
    return pa.record_batch(
        {
            "id": fragments["id"].take(row_indices),
            "start": np.int32(starts),
            "end": np.int32(ends),
        }
    )


def _kept_spans(first_runs: Column, n_bytes: Column, length: int) -> Column:
    """Return the byte ranges covered only by windows in ``first_runs``."""
    starts = transform(
        coalesce_array(first_runs.starts),
        lambda start: when(start == 0, 0).otherwise(start + length - 1),
    )
    ends = transform(
        coalesce_array(first_runs.ends),
        lambda end: when(end + length > n_bytes, n_bytes).otherwise(end),
    )
    return _non_empty_spans(starts, ends)


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand byte ranges to the enclosing UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        boundary = offset + 3 * direction
        for distance in (2, 1, 0):
            position = offset + distance * direction
            is_continuation = (position > 0) & _slice_bytes(
                data, position, position + 1
            ).between(lit(b"\x80"), lit(b"\xbf"))
            boundary = when(is_continuation, boundary).otherwise(position)
        return boundary

    def align_span(span: Column) -> Column:
        return struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.end, 1).alias("end"),
        )

    return transform(spans, align_span)


def _concat_spans(data: Column, spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda span: _slice_bytes(data, span.start, span.end).cast("string")
        ),
        "",
    )


def _non_empty_spans(starts: Column, ends: Column) -> Column:
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return F.filter(spans, lambda span: span.start < span.end)


def _complement_spans(starts: Column, ends: Column, total: Column) -> Column:
    return _non_empty_spans(array_prepend(ends, 0), array_append(starts, total))


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)
