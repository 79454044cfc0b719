"""NumPy k-means routines for a single block of points with shape (n_features, n_points)."""

from collections.abc import Sequence

import numpy as np

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_centres, n_points)."""
    return np.stack(
        [np.square(points - centre[:, None]).sum(axis=0) for centre in centres]
    )


def cluster_sums(points: np.ndarray, runs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the point count, sum of squared norms and feature sums per run and cluster."""
    terms = np.column_stack(
        [np.ones(points.shape[1]), np.square(points).sum(axis=0), *points]
    )
    sums = []
    for centres in runs:
        # A point's squared norm is the same for every centre, so it can be omitted.
        partial_distances = (
            np.square(centres).sum(axis=1)[:, None] - 2 * centres @ points
        )
        is_nearest = partial_distances == partial_distances.min(axis=0)
        for i in range(1, len(centres)):
            is_nearest[i] &= ~is_nearest[:i].any(axis=0)
        sums.append(is_nearest.astype(float) @ terms)
    return np.vstack(sums)


def cluster_means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. An empty cluster keeps its current centre."""
    sizes = sums[:, :1]
    return np.divide(sums[:, 2:], sizes, out=centres.copy(), where=sizes > 0)


def silhouette_sum(
    points: np.ndarray,
    centres: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    errors: np.ndarray,
) -> float:
    """Sum the points' silhouette coefficients using squared Euclidean distance.

    The mean squared distance to a cluster's members equals the squared distance to its mean plus
    its variance, so pairwise distances are not needed.
    """
    labels = squared_distances(points, centres).argmin(axis=0)
    indices = np.arange(points.shape[1])
    mean_distances = squared_distances(points, means) + (errors / sizes)[:, None]
    within = (
        mean_distances[labels, indices]
        * sizes[labels]
        / np.maximum(sizes[labels] - 1, 1)
    )
    mean_distances[labels, indices] = np.inf
    between = mean_distances.min(axis=0)
    return float(
        ((between - within) / np.maximum(between, within))[sizes[labels] > 1].sum()
    )


def min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest centre, or 1 if there are no centres."""
    if not len(centres):
        return np.ones(points.shape[1])
    return squared_distances(points, centres).min(axis=0)


def sample_by_distance(
    points: np.ndarray, centres: np.ndarray, hash_seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one point per seed, weighted by squared distance to the nearest centre.

    Returns the sampling priorities and the sampled points. A point's random value depends only on
    the seed and its coordinates, so the highest-priority point across all blocks is a weighted
    sample regardless of partitioning.
    """
    hashes = np.uint64(0)
    for hash_input in [*points.astype(np.float32).view(np.uint32), hash_seeds[:, None]]:
        hashes = hashes ^ hash_input
        for multiplier in _HASH_MULTIPLIERS:
            hashes = (hashes ^ (hashes >> 31)) * multiplier
    priorities = min_squared_distances(points, centres) / -np.log(
        ((hashes >> 12) + 0.5) / 2**52
    )
    return priorities.max(axis=1), points.T[priorities.argmax(axis=1)]


def candidate_inertias(
    points: np.ndarray, centres: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the inertia that would result from adding each candidate to the centres."""
    return np.minimum(
        min_squared_distances(points, centres), squared_distances(points, candidates)
    ).sum(axis=1)
