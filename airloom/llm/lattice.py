"""Locality-sensitive hashing of unit vectors on the E8 lattice (Jegou et al., 2008).

Each hash table randomly projects a vector onto several 8-dimensional blocks and quantizes each
block to its nearest lattice point. Together these points form the vector's *home* bucket. For each
block, the vector also *probes* the bucket across the nearest facet of that block's Voronoi cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# Standard deviation, per projected coordinate, of the difference between two vectors at the
# threshold. At this value they share a block's lattice point about half the time.
_SPREAD = 0.15
# The variance of each coordinate within a lattice cell (Conway and Sloane, 1982).
_CELL_VARIANCE = 929 / 12960
# Target maximum number of unrelated vectors per bucket. Comparing is far cheaper than shuffling.
_BUCKET_ROWS = 256
_SIMULATED_PAIRS = 10_000


def _shortest_vectors() -> np.ndarray:
    """Return the 240 lattice points whose Voronoi cells share a facet with the origin's cell."""
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[(np.square(points).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


NEIGHBOURS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row. E8 is the union of D8 and D8 + 1/2."""
    integer = _nearest_in_d8(points)
    half_integer = _nearest_in_d8(points - 0.5) + 0.5
    errors = [
        np.square(points - candidate).sum(axis=1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


def _nearest_in_d8(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.where(
        points[odd_rows, worst_dims] > rounded[odd_rows, worst_dims], 1, -1
    )
    return rounded


def _find_cell_and_neighbour(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cells = nearest_points(points)
    chunks = np.array_split(points - cells, 1 + len(points) // 1024)
    nearest_facets = np.concatenate(
        [np.argmax(chunk @ NEIGHBOURS.T, axis=1) for chunk in chunks]
    )
    return cells, cells + NEIGHBOURS[nearest_facets]


@dataclass(frozen=True)
class LatticeHash:
    """Parameters of the LSH tables. The random projections are derived from ``seed``."""

    scale: float
    blocks: int
    tables: int
    seed: int = 0

    @classmethod
    def planned(cls, n_rows: int, threshold: float, recall: float) -> LatticeHash:
        """Choose enough blocks for small buckets and enough tables for ``recall`` at the threshold.

        Projected differences are Gaussian regardless of the data, so only the row count is needed.
        """
        scale = _SPREAD / math.sqrt(max(2 - 2 * threshold, 1e-4))
        p_unrelated = (2 * math.pi * 2 * (scale**2 + _CELL_VARIANCE)) ** -4
        blocks = max(
            2,
            math.ceil(math.log(max(n_rows, 1) / _BUCKET_ROWS) / -math.log(p_unrelated)),
        )

        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (_SIMULATED_PAIRS, 8))
        perturbed_cells = nearest_points(points + rng.normal(0, _SPREAD, points.shape))
        p_home, p_probe = (
            (np.array(_find_cell_and_neighbour(points)) == perturbed_cells)
            .all(axis=2)
            .mean(axis=1)
        )
        table_recall = p_home**blocks + blocks * p_probe * p_home ** (blocks - 1)
        return cls(
            scale, blocks, math.ceil(math.log1p(-recall) / math.log1p(-table_recall))
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit keys indexed by (vector, table, probe). Probe 0 is the home bucket."""
        shape = (self.tables, self.blocks, 8)
        rng = np.random.default_rng(self.seed)
        shifts = rng.uniform(0, 2, math.prod(shape))
        multipliers = rng.integers(-(2**63), 2**63, shape)
        salts = rng.integers(-(2**63), 2**63, (self.tables, 1))
        # Sampled last and row by row, so that zero-padding does not change a vector's buckets.
        projection = rng.normal(
            0, self.scale, (unit_vectors.shape[1], math.prod(shape))
        )

        cell_hashes, neighbour_hashes = (
            ((2 * points).astype(np.int64).reshape(-1, *shape) * multipliers).sum(
                axis=3
            )
            for points in _find_cell_and_neighbour(
                (unit_vectors @ projection + shifts).reshape(-1, 8)
            )
        )
        home_keys = cell_hashes.sum(axis=2, keepdims=True) + salts
        return np.concatenate(
            [home_keys, home_keys - cell_hashes + neighbour_hashes], axis=2
        )
