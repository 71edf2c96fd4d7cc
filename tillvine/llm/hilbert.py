"""Shifted Hilbert curves over low-dimensional projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRID_BITS = 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell as a row of big-endian bytes.

    ``cells`` has one row per cell, with coordinates below ``2 ** bits``. Follows Skilling (2004):
    undo the reflections and axis swaps from the coarsest level down, then decode the Gray code.
    """
    axes = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint32(2**level - 1)
        for axis in axes:
            reflect_mask = ((axis >> level) & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray = np.vstack(
        [((axes >> level) & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(np.packbits(np.bitwise_xor.accumulate(gray), axis=0).T)


@dataclass(frozen=True)
class HilbertCurve:
    """An ordering of vectors by the Hilbert index of their projection onto a shifted grid."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sort key. The data span half the grid width, offset by ``shift``."""
        normalised = np.tanh((vectors - self.centre) @ self.projection)
        coords = (np.nan_to_num(normalised) + 1) / 4 + self.shift
        return hilbert_keys(
            (coords * (2**_GRID_BITS - 1)).astype(np.uint32), _GRID_BITS
        )


def fit_curves(
    sample: np.ndarray, n_curves: int, dimensions: int, seed: int
) -> list[HilbertCurve]:
    """Fit curves with random orthogonal projections and shifts, scaled to the sample's spread."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    curves = []
    for _ in range(n_curves):
        basis, _ = np.linalg.qr(rng.normal(size=(len(centre), dimensions)))
        spread = np.quantile(np.abs((sample - centre) @ basis), 0.9) or 1.0
        shift = rng.uniform(0, 0.5, basis.shape[1])
        curves.append(HilbertCurve(centre, basis / (2 * spread), shift))
    return curves
