"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one block of bytes."""

from __future__ import annotations

import numpy as np

from tomegraph.llm.batches import sizes_to_offsets, concat_ranges, run_starts


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the tail of the
    bucket for their first byte. L-type suffixes are placed by induced sorting: each sorts after its successor,
    so a single scan of the buckets reaches the successor first and appends the suffix at its bucket's head pointer.
    """
    order = np.empty(len(data), np.int64)
    if not len(data):
        return order
    is_s_type = _classify_s_type_suffixes(data)
    bucket_bounds = sizes_to_offsets(np.bincount(data, minlength=256))

    s_suffixes = np.flatnonzero(is_s_type)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    prefixes = _prefixes(data, s_suffixes, depth).view(f"S{depth}").ravel()
    order[concat_ranges(bucket_bounds[1:] - s_counts, s_counts)] = s_suffixes[
        np.argsort(prefixes, kind="stable")
    ]

    bucket_heads = bucket_bounds[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    append_to_buckets(np.array([len(data) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        cursor = bucket_bounds[byte]
        end = bucket_bounds[byte + 1]
        while cursor < end:
            # A run of equal bytes appends to the current bucket, so its L-type section is scanned in several passes.
            stop = bucket_heads[byte] if cursor < bucket_heads[byte] else end
            predecessors = order[cursor:stop] - 1
            append_to_buckets(
                predecessors[(predecessors >= 0) & ~is_s_type[predecessors]]
            )
            cursor = stop
    return order


def adjacent_common_prefixes(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array for ``order``, capped at ``depth``. The first entry is 0."""
    prefixes = _prefixes(data, order, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    match_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(match_lengths, len(data) - np.maximum(order[1:], order[:-1]))
    return lcp


def _classify_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    starts = run_starts(data)
    is_s_type_run = np.append(data[starts[:-1]] < data[starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(starts, append=len(data)))


def _prefixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, depth)), depth)[
        starts
    ]
