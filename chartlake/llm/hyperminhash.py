"""HyperMinHash (Yu and Weber, 2017): a MinHash sketch with two bytes per bucket.

A set's hashes are bucketed by their leading bits. Each bucket's register encodes its minimum hash
like a floating-point number: the count of leading zeros, and the ten bits after the first set bit.
"""

from __future__ import annotations

from math import comb

import numpy as np

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
EMPTY = 0

_VALUE_BITS = 64 - BUCKET_BITS


def compute_registers(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch of a set from its sorted 64-bit hashes."""
    buckets = (hashes >> _VALUE_BITS).astype(np.intp)
    is_bucket_min = np.ones(len(hashes), bool)
    is_bucket_min[1:] = buckets[1:] != buckets[:-1]
    values = hashes[is_bucket_min] & (2**_VALUE_BITS - 1) | 1
    fractions, bit_lengths = np.frexp(values.astype(float))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.full(BUCKETS, EMPTY, np.uint16)
    registers[buckets[is_bucket_min]] = (
        _VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    others: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float = 0,
) -> np.ndarray:
    """Estimate a set's Jaccard similarity to each of ``others``, corrected for random collisions.

    The correction is skipped for estimates that are already below ``threshold``.
    """
    non_empty = registers != EMPTY
    union_counts = _count_true_per_row((others != EMPTY) | non_empty)
    estimates = _count_true_per_row((others == registers) & non_empty) / union_counts
    candidates = np.flatnonzero(estimates >= threshold)
    if len(candidates):
        estimates[candidates] -= (
            expected_collisions(size, other_sizes[candidates])
            / union_counts[candidates]
        )
    return estimates


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed, and one register value
    covers an interval of width ``start / 2 ** MANTISSA_BITS`` within ``[start, 2 * start)``.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    starts = 0.5 ** np.arange(1, int(size).bit_length() + 8)
    tail_probs = np.exp(-np.outer(rate + other_rates, starts))
    expected_width = (tail_probs - tail_probs**2) @ starts / 2**MANTISSA_BITS
    return BUCKETS * rate * other_rates / (rate + other_rates) * expected_width


def estimate_lower_bound(similarity: float, miss_rate: float) -> float:
    """Return a lower bound on estimates of ``similarity``, with confidence ``1 - miss_rate``."""
    cdf = 0.0
    for matches in range(BUCKETS + 1):
        mismatches = BUCKETS - matches
        cdf += (
            comb(BUCKETS, matches)
            * similarity**matches
            * (1 - similarity) ** mismatches
        )
        if cdf > miss_rate:
            break
    # The collision correction subtracts less than one register.
    return (matches - 1) / BUCKETS


class Bands:
    """LSH banding with the widest bands that meet ``miss_rate`` at the given ``similarity``."""

    def __init__(self, similarity: float, miss_rate: float) -> None:
        self.width = max(
            (
                width
                for width in range(1, BUCKETS + 1)
                if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
            ),
            default=1,
        )
        self.count = BUCKETS // self.width
        rng = np.random.default_rng(0)
        self._factors = (
            rng.integers(2**64, size=(self.count, self.width), dtype=np.uint64) | 1
        )
        # For densification, each bucket probes all buckets in its own random order, itself first.
        self._lenders = np.argsort(
            rng.random((BUCKETS, BUCKETS)) - np.eye(BUCKETS), axis=1
        )
        self._turns = np.ascontiguousarray(
            np.argsort(self._lenders, axis=1).T, np.uint8
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per band, or no keys for the empty set.

        Empty buckets are densified (Shrivastava, 2017); otherwise all small sets would share bands.
        """
        non_empty = registers != EMPTY
        if not non_empty.any():
            return np.empty(0, np.int64)
        dense = registers[
            self._lenders[np.arange(BUCKETS), self._turns[non_empty].min(axis=0)]
        ]
        bands = dense[: self._factors.size].reshape(self._factors.shape)
        return (bands * self._factors).sum(axis=1).view(np.int64)


def _count_true_per_row(flags: np.ndarray) -> np.ndarray:
    return np.bitwise_count(flags.view(np.uint64)).sum(axis=1)
