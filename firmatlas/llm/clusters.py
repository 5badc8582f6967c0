"""Vector clustering with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of the dimensions has its own centroids, and a cluster pairs one from each half. A million
clusters therefore need only two thousand centroids, which can be trained on a bounded sample and
held in memory by every task.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

KMEANS_STEPS = 8
MIN_SAMPLES_PER_CENTROID = 4
# Number of vector-centroid dot products to compute per batch.
DOT_PRODUCTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Clusters:
    """Centroids for the first (``front``) and second (``back``) half of a vector's dimensions."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, wanted: int) -> Self:
        """Fit about ``wanted`` clusters with spherical k-means. The sample must be shuffled."""
        k = min(
            math.ceil(math.sqrt(wanted)), 1 + len(sample) // MIN_SAMPLES_PER_CENTROID
        )
        return cls(*(_kmeans(half, k) for half in np.array_split(sample, 2, axis=1)))

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest cluster ids, pairing its halves' nearest centroids."""
        front_half, back_half = np.array_split(vectors, 2, axis=1)
        front_ids, front_scores = _find_nearest_centroids(front_half, self.front, k)
        back_ids, back_scores = _find_nearest_centroids(back_half, self.back, k)
        cluster_ids = front_ids[:, :, None] * len(self.back) + back_ids[:, None, :]
        scores = front_scores[:, :, None] + back_scores[:, None, :]
        top_indices, _ = _top_k_per_row(scores.reshape(len(vectors), -1), k)
        return np.take_along_axis(
            cluster_ids.reshape(len(vectors), -1), top_indices, axis=1
        )


def _kmeans(sample: np.ndarray, k: int) -> np.ndarray:
    centroids = sample[:k]
    for _ in range(KMEANS_STEPS):
        totals = centroids.copy()
        np.add.at(
            totals, _find_nearest_centroids(sample, centroids, 1)[0][:, 0], sample
        )
        centroids = totals / np.maximum(
            np.linalg.norm(totals, axis=1, keepdims=True), 1e-9
        )
    return centroids


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    batches = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // DOT_PRODUCTS_PER_BATCH
    )
    indices, scores = zip(
        *(_top_k_per_row(batch @ centroids.T, k) for batch in batches)
    )
    return np.vstack(indices), np.vstack(scores)


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``k`` largest entries in each row."""
    kth = -min(k, scores.shape[1])
    indices = np.argpartition(scores, kth)[:, kth:].copy()
    return indices, np.take_along_axis(scores, indices, axis=1)
