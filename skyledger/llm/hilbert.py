"""Sort keys for vectors along randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

# A key uses _BITS bits for each of _AXES axes, so it fits in a long.
_AXES = 12
_BITS = 5


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each defined by a projection onto a grid and a grid shift."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(cls, count: int, dimension: int, seed: int) -> "Curves":
        """Sample ``count`` random curves, each with its own orthogonal axes."""
        rng = np.random.default_rng(seed)
        num_axes = min(_AXES, dimension)
        bases, _ = np.linalg.qr(rng.normal(size=(count, dimension, num_axes)))
        # The grid spans 8 standard deviations of a unit vector's coordinates (1 / sqrt(dimension)).
        cells_per_std = 2**_BITS / 8
        shifts = (
            2**_BITS / 2 + rng.uniform(-0.5, 0.5, (count, 1, num_axes)) * cells_per_std
        )
        return cls(bases * np.sqrt(dimension) * cells_per_std, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each normalised vector, with one row per curve."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        cells = (unit_vectors @ self.projections + self.shifts).clip(0, 2**_BITS - 1)
        return hilbert_index(np.moveaxis(cells.astype(np.uint8), -1, 0), _BITS)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of grid cells, given as one array per axis (Skilling, 2004)."""
    cells = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in range(len(cells)):
            is_bit_set = cells[axis] >> level & 1
            swap_mask = (cells[0] ^ cells[axis]) & low_mask * (1 - is_bit_set)
            cells[0] ^= swap_mask | low_mask * is_bit_set
            cells[axis] ^= swap_mask
    index = np.zeros(cells.shape[1:], np.int64)
    parity = 0
    for level in reversed(range(bits)):
        for axis in cells:
            parity = parity ^ axis >> level & 1
            index = index << 1 | parity
    return index
