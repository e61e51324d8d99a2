"""Top level of the vector index: partition vectors into angular regions around vantage points.

Each vector is assigned to the nearest vantage point by angle. By the triangle inequality, the angle
between a query and any vector in a region is at least the query's angle to the vantage point minus
the region's radius. This bounds the inner product, so a region can be pruned without being read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tastefit.llm.vantage_tree import (
    DISTANCE_TOLERANCE,
    angular_distances,
    l2_norms,
    relaxed_radius,
)

REFINEMENT_ITERATIONS = 3

# Maximum number of vector-to-vantage-point angles held in memory at once.
MAX_ANGLES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Regions:
    """The unit vantage point, angular radius and maximum vector norm of each region."""

    vantages: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def hopeful(
        self, queries: np.ndarray, min_scores: np.ndarray, approx_factor: float
    ) -> list[np.ndarray]:
        """Return, per query, the regions that may beat its minimum score by ``approx_factor``."""
        norms, candidates = l2_norms(queries), []
        for batch, cosines in _iter_cosine_batches(queries, self.vantages):
            # Beyond a right angle, inner products are negative and the smallest norm scores best.
            lower_bounds = np.clip(
                angular_distances(cosines) - self.radii, 0, np.pi / 2
            )
            min_cosines = (min_scores[batch] / norms[batch])[:, None] / self.longest
            too_far = (
                lower_bounds
                > relaxed_radius(min_cosines, approx_factor) + DISTANCE_TOLERANCE
            )
            candidates += map(
                np.flatnonzero, ~(too_far | (min_cosines > 1 + DISTANCE_TOLERANCE))
            )
        return candidates


def select_vantage_points(sample: np.ndarray, max_points: int) -> np.ndarray:
    """Cluster ``sample`` and return up to ``max_points`` unit centroids, dropping empty clusters.

    Points are seeded far apart and then moved to their regions' centroids, as in k-means++.
    """
    unit_vectors = sample / l2_norms(sample)[:, None]
    rng = np.random.default_rng(0)
    seed_indices = []
    min_distances = np.full(len(sample), 2.0)
    while len(seed_indices) < max_points and min_distances.max() > DISTANCE_TOLERANCE:
        seed_indices.append(
            rng.choice(len(sample), p=min_distances**2 / (min_distances**2).sum())
        )
        min_distances = np.minimum(
            min_distances, 1 - unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    vantages = unit_vectors[seed_indices]
    for _ in range(REFINEMENT_ITERATIONS):
        # A small multiple of the previous point keeps the sum non-zero if the vectors cancel out.
        sums = vantages * DISTANCE_TOLERANCE
        np.add.at(
            sums, find_nearest_vantage_points(unit_vectors, vantages)[0], unit_vectors
        )
        vantages = sums / l2_norms(sums)[:, None]
    return vantages[np.unique(find_nearest_vantage_points(unit_vectors, vantages)[0])]


def find_nearest_vantage_points(
    vectors: np.ndarray, vantages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's region and its angle to that region's vantage point."""
    regions = np.empty(len(vectors), np.int64)
    max_cosines = np.empty(len(vectors))
    for batch, cosines in _iter_cosine_batches(vectors, vantages):
        regions[batch], max_cosines[batch] = cosines.argmax(axis=1), cosines.max(axis=1)
    return regions, angular_distances(max_cosines)


def _iter_cosine_batches(
    vectors: np.ndarray, vantages: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = max(MAX_ANGLES_PER_BATCH // len(vantages), 1)
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        yield batch, (vectors[batch] / l2_norms(vectors[batch])[:, None]) @ vantages.T
