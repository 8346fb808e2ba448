"""Shifted Hilbert curves over random projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES, BITS = 12, 5

# In standard deviations along each axis.
_MAX_SHIFT = 0.25


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = points.T.astype(np.int64)
    for bit in (1 << power for power in range(bits - 1, 0, -1)):
        for axis in axes:
            is_set = axis & bit != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & bit - 1)
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for power in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are the key's Gray code.
            keys = keys << 1 | (keys ^ axis >> power) & 1
    return keys


def project_to_unit_sphere(
    vectors: np.ndarray, radius: float | np.ndarray
) -> np.ndarray:
    """Divide vectors by `radius` and append a component that gives each unit norm.

    This reduces maximum inner product search to nearest neighbor search, provided that all rows are scaled by
    the largest row norm and each query by its own norm.
    """
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class Curve:
    """A projection onto `AXES` random directions, scaled and shifted so that a sample roughly fills the grid."""

    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> Curve:
        directions = rng.standard_normal((sample.shape[1], AXES))
        projection = directions / np.maximum((sample @ directions).std(axis=0), 1e-9)
        shift = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, AXES)
        return cls(projection, shift - (sample @ projection).mean(axis=0))

    def keys(self, points: np.ndarray) -> np.ndarray:
        # Approximate the normal CDF so that points are spread roughly evenly over the cells of each axis.
        cdf_values = (1 + np.tanh(0.85 * (points @ self.projection + self.shift))) / 2
        return hilbert_keys(np.minimum(cdf_values * (1 << BITS), (1 << BITS) - 1), BITS)
