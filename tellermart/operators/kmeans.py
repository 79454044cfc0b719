"""Distributed k-means that fits multiple runs in each pass over the data.

Spark ML fits one run at a time and doesn't accept initial centres. Sweeping seven values of k with
ten initializations each would scan the data well over a thousand times. Here all runs share each
pass: every task computes partial sums per run and cluster, and only those sums are combined.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.operators import centroids

# Pickle the module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(centroids)

# Candidates sampled for each initial centre after the first. The best one is kept.
CANDIDATES = 4
MAX_ITERATIONS = 300
# A run has converged when updating its centres would reduce inertia by less than this fraction.
TOLERANCE = 2e-5
# Step size, as a multiple of the distance from a centre to its cluster mean. Any factor below 2
# reduces the error, and a larger one crosses plateaus in fewer iterations.
OVER_RELAXATION_FACTOR = 1.8
# A squared centre shift this small is within floating-point summation error.
_CONVERGENCE_EPSILON = 1e-24
# Up to this many partitions, partial sums are collected directly, saving a shuffle per pass.
_SMALL_PARTITION_COUNT = 64


@dataclass(frozen=True, eq=False)
class Clustering:
    """Cluster sizes, means and sums of squared errors after assigning points to ``centres``."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    errors: np.ndarray

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its cluster mean."""
        return float(self.errors.sum())

    def has_settled(self, tolerance: float) -> bool:
        """Return whether the run has converged, given a relative ``tolerance`` on inertia gain."""
        shifts = np.square(self.means - self.centres).sum(axis=1)
        return (
            shifts.max() <= _CONVERGENCE_EPSILON
            or self.sizes @ shifts <= tolerance * self.inertia
        )


def fit_best_clusterings(
    points: DataFrame, k_values: Iterable[int], starts: int, seed: int
) -> dict[int, Clustering]:
    """Return the best of ``starts`` runs for each k up to the number of distinct points.

    ``points`` holds one standardized feature per column and should be cheap to re-read. Every run
    is initialized and fitted on the full dataset.
    """
    k_values = sorted(k_values)
    initial_centres = init_centroids(points, k_values[-1], starts, seed)
    initializations = [
        centres[:k]
        for k in k_values
        for centres in initial_centres
        if k <= len(centres)
    ]
    runs = refine(points, initializations, stride=OVER_RELAXATION_FACTOR)
    best_by_k: dict[int, Clustering] = {}
    for run in sorted(runs, key=lambda run: (not run.sizes.all(), run.inertia)):
        best_by_k.setdefault(len(run.centres), run)
    return dict(sorted(best_by_k.items()))


def init_centroids(points: DataFrame, k: int, starts: int, seed: int) -> np.ndarray:
    """Choose ``starts`` sets of ``k`` initial centres using greedy k-means++.

    Each set is capped at the number of distinct points, and its prefixes are valid initializations
    for smaller k. All sets share two passes per centre: one samples candidates, and one finds the
    candidate that reduces inertia the most.
    """
    rng = np.random.default_rng(seed)
    centres = np.empty((starts, 0, len(points.columns)))
    for i in range(k):
        hash_seeds = rng.integers(0, 2**64, (starts, CANDIDATES if i else 1), np.uint64)
        candidates = _sample_candidates(points, centres, hash_seeds)
        if not candidates.size:
            break
        best = (
            _sum_candidate_inertias(points, centres, candidates).argmin(axis=1)
            if i
            else 0
        )
        centres = np.concatenate(
            [centres, candidates[np.arange(starts), best, None]], axis=1
        )
    return centres


def refine(
    points: DataFrame,
    starts: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    stride: float = 1.0,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres, stopping each run as it converges.

    ``stride`` is the over-relaxation factor. Above 1, centres overshoot their cluster means while
    cluster sizes are still changing.
    """
    runs: dict[int, Clustering] = {}
    active_centres = dict(enumerate(starts))
    for _ in range(max_iterations):
        if not active_centres:
            break
        latest_runs = dict(
            zip(active_centres, _assign_clusters(points, list(active_centres.values())))
        )
        active_centres = {
            run_id: _update_centroids(run, runs.get(run_id, run), stride)
            for run_id, run in latest_runs.items()
            if not run.has_settled(tolerance)
        }
        runs.update(latest_runs)
    return list(runs.values())


def compute_silhouette_scores(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> list[float]:
    """Compute each clustering's mean silhouette in one pass, using squared Euclidean distance."""
    if not clusterings:
        return []
    fitted = [astuple(clustering) for clustering in clusterings]
    sums = _sum_over_blocks(
        points,
        lambda block: np.array(
            [centroids.silhouette_sum(block, *run) for run in fitted]
        ),
    )
    return [float(total / run.sizes.sum()) for total, run in zip(sums, clusterings)]


def nearest_centroid(
    features: Sequence[str], centres: Iterable[tuple[int, np.ndarray]]
) -> Column:
    """Return a struct with the nearest centre's ``squared_distance`` and ``cluster_id``.

    ``centres`` holds (ID, coordinates) pairs. Ties go to the lowest ID.
    """

    def distance_struct(cluster_id: int, centre: np.ndarray) -> Column:
        diffs = [F.col(name) - float(value) for name, value in zip(features, centre)]
        sq_dist = sum(diff * diff for diff in diffs)
        return F.struct(
            sq_dist.alias("squared_distance"), F.lit(cluster_id).alias("cluster_id")
        )

    return F.array_min(F.array(*(distance_struct(*centre) for centre in centres)))


def _update_centroids(
    run: Clustering, previous: Clustering, stride: float
) -> np.ndarray:
    if np.array_equal(run.sizes, previous.sizes):
        return run.means
    return run.means + (stride - 1) * (run.means - run.centres)


def _assign_clusters(points: DataFrame, runs: Sequence[np.ndarray]) -> list[Clustering]:
    flat_sums = _sum_over_blocks(
        points, lambda block: centroids.cluster_sums(block, runs)
    )
    offsets = np.cumsum([len(centres) for centres in runs])
    clusterings = []
    for centres, sums in zip(
        runs, np.split(flat_sums.reshape(offsets[-1], -1), offsets[:-1])
    ):
        sizes = sums[:, 0]
        means = centroids.cluster_means(sums, centres)
        errors = np.maximum(sums[:, 1] - sizes * np.square(means).sum(axis=1), 0)
        clusterings.append(Clustering(centres, sizes, means, errors))
    return clusterings


def _sum_over_blocks(
    points: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``block_fn`` to each block and return the flattened sum of its fixed-size results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.ravel(
            sum((block_fn(np.stack(batch.columns)) for batch in batches), 0.0)
        )
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums})

    partial_sums = points.mapInArrow(sum_partition, "slot bigint, value double")
    if points.rdd.getNumPartitions() > _SMALL_PARTITION_COUNT:
        partial_sums = partial_sums.groupBy("slot").sum("value")
    return np.bincount(*partial_sums.toArrow().columns)


def _sample_candidates(
    points: DataFrame, centres: np.ndarray, hash_seeds: np.ndarray
) -> np.ndarray:
    """Sample a point per run and seed, weighted by squared distance to the run's nearest centre."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (np.stack(batch.columns) for batch in batches):
            samples = [
                centroids.sample_by_distance(block, *args)
                for args in zip(centres, hash_seeds)
            ]
            priorities, sampled_points = map(np.concatenate, zip(*samples))
            columns = {
                "slot": np.arange(hash_seeds.size),
                "speed": priorities,
                "point": sampled_points.tolist(),
            }
            yield pa.record_batch(columns)

    block_samples = points.mapInArrow(
        sample_partition, "slot bigint, speed double, point array<double>"
    )
    candidates = (
        block_samples.where(F.col("speed") > 0)
        .groupBy("slot")
        .agg(F.max_by("point", "speed"))
    )
    coordinates = [point for _, point in sorted(candidates.collect())]
    return np.reshape(coordinates, (len(centres), -1, len(points.columns)))


def _sum_candidate_inertias(
    points: DataFrame, centres: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    def compute_inertias(block: np.ndarray) -> np.ndarray:
        return np.array(
            [
                centroids.candidate_inertias(block, *args)
                for args in zip(centres, candidates)
            ]
        )

    return _sum_over_blocks(points, compute_inertias).reshape(len(centres), -1)
