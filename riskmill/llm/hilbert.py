"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

NUM_DIMENSIONS = 10
BITS_PER_DIMENSION = 6
# The grid's width and maximum shift along each axis, in standard deviations.
GRID_WIDTH = 6.0
MAX_SHIFT = 0.3


def hilbert_keys(grid_coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of grid coordinates (Skilling, 2004)."""
    axes = list(grid_coords.astype(np.int64).T)
    levels = [1 << level for level in range(bits - 1, 0, -1)]
    for level in levels:
        for dim in range(len(axes)):
            is_bit_set = (axes[dim] & level) > 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axes[dim]) & (level - 1))
            axes[dim] = axes[dim] ^ swap_mask
            axes[0] = axes[0] ^ np.where(is_bit_set, level - 1, swap_mask)
    gray = np.bitwise_xor.accumulate(axes)
    gray ^= np.bitwise_xor.reduce(
        [np.where(gray[-1] & level, level - 1, 0) for level in [*levels, 1]]
    )
    keys = np.zeros(len(grid_coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in gray:
            keys = keys << 1 | axis >> level & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert orderings, each projecting points onto a shifted grid with ``NUM_DIMENSIONS`` random axes.

    ``marks`` holds the sample's sorted distinct keys for each curve, used as quantile boundaries to compute positions.
    """

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray
    marks: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Fit random, uncorrelated, unit-variance axes biased towards the sample's directions of highest variance."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        covariance = centred.T @ centred / len(sample)
        projections = []
        for _ in range(num_curves):
            axes = covariance @ rng.standard_normal((len(centre), NUM_DIMENSIONS))
            variances, rotation = np.linalg.eigh(axes.T @ covariance @ axes)
            has_variance = variances > 1e-12 * variances.max()
            projections.append(
                axes
                @ (rotation[:, has_variance] / np.sqrt(variances[has_variance]))
                @ rotation[:, has_variance].T
            )
        uncalibrated = cls(
            centre,
            np.stack(projections),
            rng.uniform(-MAX_SHIFT, MAX_SHIFT, (num_curves, NUM_DIMENSIONS)),
        )
        return cls(
            centre,
            uncalibrated.projections,
            uncalibrated.shifts,
            tuple(map(np.unique, uncalibrated.keys(sample))),
        )

    def keys(self, points: np.ndarray) -> list[np.ndarray]:
        """Return the Hilbert keys of the points, one array per curve."""
        centred, keys = points - self.centre, []
        for projection, shift in zip(self.projections, self.shifts):
            grid_coords = (
                (centred @ projection + shift) / GRID_WIDTH + 0.5
            ) * 2**BITS_PER_DIMENSION
            keys.append(
                hilbert_keys(
                    grid_coords.clip(0, 2**BITS_PER_DIMENSION - 1), BITS_PER_DIMENSION
                )
            )
        return keys

    def positions(self, points: np.ndarray) -> np.ndarray:
        """Return one row per point with its position in [0, 1) on each curve, interpolated between quantiles."""
        columns = []
        for quantiles, keys in zip(self.marks, self.keys(points)):
            bounds = np.concatenate(
                [[0], quantiles[1:], [1 << NUM_DIMENSIONS * BITS_PER_DIMENSION]]
            )
            bin_ids = np.searchsorted(bounds, keys, "right") - 1
            columns.append(
                (bin_ids + (keys - bounds[bin_ids]) / np.diff(bounds)[bin_ids])
                / len(quantiles)
            )
        return np.minimum(np.column_stack(columns), 1 - 1e-12)
