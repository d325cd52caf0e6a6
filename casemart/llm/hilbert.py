"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

AXES = 10
BITS = 6


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of `bits`-bit coordinates.

    Follows Skilling, "Programming the Hilbert Curve" (2004): undo the rotations and reflections at
    each level, decode the Gray code, and interleave the axes' bits.
    """
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(coords)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """The projection, shifted grid centre and grid scale of each curve.

    Indexed vectors are divided by the maximum norm, `radius`, and mapped onto the unit sphere with
    an extra coordinate; queries are L2-normalized. This reduces maximum inner product search to
    nearest neighbour search (Bachrach et al., "Speeding Up the Xbox Recommender System", 2014).
    """

    radius: float
    projections: np.ndarray
    centres: np.ndarray
    scales: np.ndarray

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Compute each vector's Hilbert key on each curve."""
        points = _project_to_unit_sphere(vectors, is_query, self.radius)
        keys = []
        for projection, centre, scale in zip(
            self.projections, self.centres, self.scales
        ):
            # A sigmoid spreads roughly normal coordinates evenly and keeps outliers in range.
            normalized = (1 + np.tanh((points @ projection - centre) / scale)) / 2
            keys.append(
                hilbert_keys(np.minimum(normalized * 2**BITS, 2**BITS - 1), BITS)
            )
        return np.column_stack(keys)


def fit_curves(
    sample: np.ndarray, radius: float, num_curves: int, seed: int
) -> HilbertCurves:
    """Generate randomly shifted curves whose grids cover a sample of the indexed vectors."""
    rng = np.random.default_rng(seed)
    points = _project_to_unit_sphere(sample, np.zeros(len(sample), bool), radius)
    shape = (num_curves, points.shape[1], min(AXES, points.shape[1]))
    projections = np.linalg.qr(rng.standard_normal(shape)).Q
    projected = points @ projections
    scales = projected.std(axis=1) + 1e-12
    shifts = rng.uniform(-0.25, 0.25, scales.shape) * scales
    return HilbertCurves(radius, projections, projected.mean(axis=1) + shifts, scales)


def _project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, radius: float
) -> np.ndarray:
    # Safe to ignore: norm overflow or underflow only affects a vector's position on the curves.
    with np.errstate(all="ignore"):
        scaled = (
            vectors
            / np.where(is_query, np.linalg.norm(vectors, axis=1), radius)[:, None]
        )
    scaled = np.nan_to_num(scaled, posinf=0, neginf=0)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
