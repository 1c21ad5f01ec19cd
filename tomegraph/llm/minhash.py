"""MinHash signatures of word shingles, with sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures store one byte per hash function
(b-bit MinHash; Li and König, 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tomegraph.llm.batches import (
    GOLDEN_GAMMA,
    SPLIT_AT_SPACE,
    find_words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

BAND_WIDTH = 6

_HASHES_PER_TEST = 32


@dataclass(frozen=True)
class MinHashScheme:
    """The shingle size, Jaccard threshold, and LSH banding and pruning parameters for finding similar pairs.

    ``least_matches[k]`` is the minimum number of matching hashes a pair needs in the first ``k + 1`` batches
    to avoid being pruned.
    """

    shingle_words: int
    threshold: Fraction
    n_bands: int
    least_matches: tuple[int, ...]

    @classmethod
    def design(
        cls, shingle_words: int, threshold: float, miss_probability: float
    ) -> MinHashScheme:
        """Build a scheme that allocates half of ``miss_probability`` to banding and half across the pruning tests."""
        if (
            shingle_words < 1
            or not 0.5 <= threshold < 1
            or not 0 < miss_probability < 1
        ):
            raise ValueError(
                "Needs shingle_words >= 1, 0.5 <= threshold < 1 and 0 < miss_probability < 1."
            )
        n_bands = math.ceil(
            math.log(miss_probability / 2) / math.log1p(-(threshold**BAND_WIDTH))
        )
        n_hashes = n_bands * BAND_WIDTH
        prefix_lengths = [
            min(start + _HASHES_PER_TEST, n_hashes)
            for start in range(0, n_hashes, _HASHES_PER_TEST)
        ]
        min_matches = tuple(
            _min_required_matches(
                n, threshold, miss_probability / 2 / len(prefix_lengths)
            )
            for n in prefix_lengths
        )
        return cls(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            n_bands,
            min_matches,
        )

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
        words = find_words(texts, SPLIT_AT_SPACE)
        # Zero-pad each text so that one with fewer than shingle_words words still yields a single shingle.
        padded_offsets = sizes_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        hashes = padded
        for offset in range(1, self.shingle_words):
            hashes = hashes[:-1] * GOLDEN_GAMMA + padded[offset:]
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])
        for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        text_indices = np.repeat(np.arange(len(texts)), counts)
        distinct = run_starts(text_indices, hashes)
        return hashes[distinct], np.bincount(
            text_indices[distinct], minlength=len(texts)
        )

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of signature bytes per set from ``shingle_hashes``. Empty sets get all zeros."""
        n_hashes = self.n_bands * BAND_WIDTH
        multipliers = mix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32) | np.uint32(1)
        values = hashes.astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.empty((n_hashes, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(sizes), n_hashes), np.uint8)
        signatures[sizes > 0] = (min_hashes.T * GOLDEN_GAMMA) >> np.uint64(56)
        return signatures

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signature pairs one batch of hashes at a time, pruning those unlikely to reach the threshold.

        Returns the indices of the remaining pairs and the number of matching hashes for each.
        """
        pair_indices = np.arange(len(left))
        match_counts = np.zeros(len(left), np.int64)
        for batch_index, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, batch_index * _HASHES_PER_TEST : (batch_index + 1) * _HASHES_PER_TEST
            ]
            match_counts += np.count_nonzero(
                batch[left[pair_indices]] == batch[right[pair_indices]], axis=1
            )
            pair_indices = pair_indices[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
        return pair_indices, match_counts

    def reaches_threshold(self, intersection_size, left_size, right_size):
        """Return whether the Jaccard similarity is at least the threshold. Accepts scalars, arrays or columns."""
        return (
            intersection_size * self.threshold.denominator
            >= (left_size + right_size - intersection_size) * self.threshold.numerator
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of shingles as unhashed word tuples. ``text`` must contain at least one word."""
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(self.shingle_words)))) or {
            tuple(words)
        }


def _min_required_matches(n: int, threshold: float, min_posterior: float) -> int:
    """Return the fewest matches among ``n`` hashes for which P(similarity >= threshold) reaches ``min_posterior``.

    Under a uniform prior, ``m`` matches give the match rate a Beta(m + 1, n - m + 1) posterior. Its tail above
    ``t`` equals the probability of at most ``m`` successes in ``n + 1`` trials with success rate ``t``.
    One-byte hash collisions can only add matches, so they never cause a pair to be pruned.
    """

    def binomial_pmf(m: int) -> float:
        log_coefficient = (
            math.lgamma(n + 2) - math.lgamma(m + 1) - math.lgamma(n + 2 - m)
        )
        return math.exp(
            log_coefficient
            + m * math.log(threshold)
            + (n + 1 - m) * math.log1p(-threshold)
        )

    return next(
        (
            m
            for m, tail in enumerate(accumulate(map(binomial_pmf, range(n + 1))))
            if tail >= min_posterior
        ),
        n,
    )
