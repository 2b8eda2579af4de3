"""Binary quantization of unit vectors with unbiased inner product estimation.

Each vector is randomly rotated and reduced to its sign bits. Its correction factor is the cosine
similarity between the rotated vector and that code. Inverting the rotation and dividing by the
factor gives the vector plus an orthogonal error with a uniformly random direction (RaBitQ; Gao
and Long, 2024). Each vector gets two codes from independent rotations, so one vector's first code
and another's second have independent errors and suffice to estimate the inner product.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi, sqrt
from typing import NamedTuple

import numpy as np

_MIN_CODE_BITS = 256

# Extra bits per LSH band, beyond the minimum needed for one bucket per vector.
_SPARE_BAND_BITS = 4


class DecodedVectors(NamedTuple):
    """Approximate vectors reconstructed from binary codes. Axis 0 indexes the two rotations."""

    approximations: np.ndarray
    squared_errors: np.ndarray
    bits: int

    def estimates(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return unbiased pairwise inner product estimates for the two sets of vector indices."""
        return self.approximations[0, rows] @ self.approximations[1, columns].T

    def may_reach(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float, miss_rate: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound is at least ``threshold``."""
        row_errors = self.squared_errors[0, rows, None]
        col_errors = self.squared_errors[1, columns]
        variances = (
            (row_errors + col_errors) * (1 - threshold**2) + row_errors * col_errors
        ) / (self.bits - 1)
        return (
            self.estimates(rows, columns) + np.sqrt(-2 * log(miss_rate) * variances)
            >= threshold
        )


class Quantizer:
    """Binary quantizer with LSH bands sized for ``count`` vectors and a cosine ``threshold``.

    Band width grows logarithmically with the count, so unrelated vectors rarely collide. The
    number of bands grows too, so the ``miss_rate`` for similar pairs is the same at any scale.
    """

    def __init__(
        self, count: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> None:
        self.band_bits = ceil(log2(max(count, 2))) + _SPARE_BAND_BITS
        collision_prob = (1 - acos(threshold) / pi) ** self.band_bits
        self.bands = (
            ceil(log(miss_rate) / log(1 - collision_prob)) if threshold < 1 else 1
        )
        self._seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed codes, two correction factors and band values for each unit vector."""
        rotated = (unit_vectors @ self._rotations_of(unit_vectors.shape[1])).swapaxes(
            0, 1
        )
        factors = np.abs(rotated).sum(axis=2) / sqrt(rotated.shape[2])
        signs = (rotated > 0).reshape(len(unit_vectors), -1)
        banded = signs[:, : self.bands * self.band_bits].reshape(
            -1, self.bands, self.band_bits
        )
        return (
            np.packbits(signs, axis=1),
            factors,
            banded @ (1 << np.arange(self.band_bits)),
        )

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, dimensions: int
    ) -> DecodedVectors:
        """Reconstruct approximate vectors from their codes and correction factors."""
        rotations = self._rotations_of(dimensions)
        bits = rotations.shape[2]
        signs = (
            np.unpackbits(codes, axis=1).reshape(-1, 2, bits).swapaxes(0, 1) * 2.0 - 1
        )
        approximations = (
            signs @ rotations.swapaxes(1, 2) / (sqrt(bits) * factors.T[:, :, None])
        )
        return DecodedVectors(approximations, 1 / factors.T**2 - 1, bits)

    def _rotations_of(self, dimensions: int) -> np.ndarray:
        """Return two cached random rotation matrices, omitting the rows for zero padding."""
        if dimensions not in self._rotations:
            bits = 8 * ceil(
                max(_MIN_CODE_BITS, dimensions, self.bands * self.band_bits / 2) / 8
            )
            rng = np.random.default_rng([self._seed, dimensions])
            q, r = np.linalg.qr(rng.normal(size=(2, bits, dimensions)))
            uniform_bases = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
            self._rotations[dimensions] = uniform_bases.swapaxes(1, 2)
        return self._rotations[dimensions]
