"""The two codebooks of an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently. A *cell* is a pair of centroids, one from each
half, with id ``first * size + second``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> Codebooks:
        """Run k-means on each half of the sample vectors, seeded with the first ``size`` rows."""
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        return cls(*(_k_means(half, size) for half in halves))

    @property
    def size(self) -> int:
        return len(self.first)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _find_nearest_centroids(
            first, self.first
        ) * self.size + _find_nearest_centroids(second, self.second)

    def cell_distances(self, query: np.ndarray) -> np.ndarray:
        """Return the summed squared distance from the query to each cell's two centroids."""
        return np.add.outer(*self._half_distances(query)).ravel()

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell ids by ascending summed distance (the multi-sequence algorithm)."""
        half_distances = np.array(self._half_distances(query))
        first_ids, second_ids = np.argsort(half_distances, kind="stable").tolist()
        first_distances, second_distances = np.sort(half_distances).tolist()
        size = self.size
        heap = [(first_distances[0] + second_distances[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first_ids[i] * size + second_ids[j]
            if j + 1 < size:
                heapq.heappush(
                    heap, (first_distances[i] + second_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < size:
                heapq.heappush(
                    heap, (first_distances[i + 1] + second_distances[0], i + 1, 0)
                )

    def _half_distances(self, query: np.ndarray) -> list[np.ndarray]:
        halves = zip(np.split(query, [self.first.shape[1]]), (self.first, self.second))
        return [np.square(centroids - half).sum(axis=1) for half, centroids in halves]


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from element-wise differences so equal vectors tie exactly."""
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, size: int) -> np.ndarray:
    centroids = points[:size].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=size)
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
