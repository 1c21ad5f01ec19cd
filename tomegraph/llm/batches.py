"""Executor-side Arrow and NumPy helpers for byte buffers, batching, tokenization and word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")
_SLICE_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_folding_table(separators: Iterable[int]) -> bytes:
    separator_codes = set(separators)
    return bytes(
        _SPACE if code in separator_codes else code for code in range(256)
    ).lower()


# Tables for bytes.translate that lowercase ASCII letters and replace word separators with spaces.
SPLIT_AT_SPACE = _build_folding_table(b" \t\n\v\f\r")
SPLIT_AT_PUNCTUATION = _build_folding_table(
    code for code in range(128) if not chr(code).isalnum()
)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer of non-null ``texts``, and the value offsets into that view."""
    _, offsets, data = texts.buffers()
    dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets, dtype, len(texts) + 1, texts.offset * dtype().itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from a data buffer and offsets. This is the inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        data_type
    )


def bounded_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``target_bytes`` each. Longer texts are not split."""
    if not len(texts):
        return []
    _, offsets = byte_view(texts)
    starts = run_starts((offsets[:-1] + np.arange(len(texts))) // target_bytes)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows each, never splitting a key across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts = run_starts(pending[key].to_numpy())
        offset = 0
        while (next_run := np.searchsorted(starts, offset + target_rows)) < len(starts):
            yield pending[offset : starts[next_run]]
            offset = starts[next_run]
        pending = pending[offset:]
    if pending:
        yield pending


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def run_lengths(*keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows with equal ``keys``."""
    return np.diff(run_starts(*keys), append=len(keys[0]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class WordSpans(NamedTuple):
    """Tokenized texts: the case-folded bytes, each word's offset and length, and the word count per text."""

    folded: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most eight) of each word, packed into an integer."""
        return (
            sliding_uint64_view(self.folded)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, n_bytes)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.prefixes(8)) + self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        masks = _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        blocks = mix64(
            sliding_uint64_view(self.folded)[self.starts[word_indices] + offsets]
            & masks
        )
        hashes[long_words] += np.add.reduceat(
            mix64(blocks + offsets.astype(np.uint64)), sizes_to_offsets(n_blocks)[:-1]
        )
        return hashes


def find_words(texts: pa.Array, folding_table: bytes) -> WordSpans:
    """Tokenize non-null binary ``texts`` using the ``SPLIT_AT_SPACE`` or ``SPLIT_AT_PUNCTUATION`` table."""
    data, offsets = byte_view(texts)
    delimited = np.insert(data, offsets[:-1], _SPACE).tobytes() + b" " * 8
    folded = np.frombuffer(delimited.translate(folding_table), np.uint8)
    in_word = folded != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return WordSpans(folded, starts, boundaries[1::2] - starts, counts)
