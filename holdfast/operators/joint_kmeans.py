"""Multi-start k-means in which all runs share each pass over the data instead of caching and scanning separate copies.

Each run uses k-means++ initialization followed by Lloyd's algorithm, both on the full dataset. The points are
materialized ``batches`` whose last column is the weight.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from holdfast.operators.batches import iter_matrices, sum_over

# As in MLlib, a run has converged once none of its centroids moves further than this.
TOLERANCE = 1e-4


def init_centroids(
    points: DataFrame, k: int, starts: int, seed: int
) -> list[np.ndarray]:
    """Select ``k`` distinct points per run with k-means++, or all distinct points if there are fewer than ``k``."""
    chosen = [[] for _ in range(starts)]
    for iteration in range(k):
        sample_fn = partial(_sample_candidates, chosen, [seed % 2**64, iteration])
        candidates = points.mapInArrow(
            sample_fn, "start long, odds double, point array<double>"
        ).filter("odds > 0")
        for run, best in (
            candidates.groupBy("start").agg(F.max(struct("odds", "point"))).collect()
        ):
            chosen[run].append(best.point)
    return list(map(np.array, chosen))


def fit_centroids(
    points: DataFrame, seeds: list[np.ndarray], max_iter: int
) -> list[tuple[float, np.ndarray]]:
    """Return each run's cost at its last iteration and its final centroids. Empty clusters keep their centroid."""
    results, active_runs = {}, dict(enumerate(seeds))
    for _ in range(max_iter):
        if not active_runs:
            break
        offsets = np.cumsum([len(centroids) for centroids in active_runs.values()])
        sums = sum_over(
            points, partial(_cluster_sums, list(active_runs.values()))
        ).reshape(offsets[-1], -1)
        for (run, centroids), run_sums in zip(
            list(active_runs.items()), np.split(sums, offsets[:-1])
        ):
            point_sums, weights, costs = np.hsplit(run_sums, [-2, -1])
            active_runs[run] = np.divide(
                point_sums, weights, out=centroids.copy(), where=weights > 0
            )
            results[run] = costs.sum(), active_runs[run]
            if np.linalg.norm(active_runs[run] - centroids, axis=1).max() <= TOLERANCE:
                del active_runs[run]
    return list(results.values())


def _nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index (lowest on ties) and squared distance for each column of ``points``."""
    assignments = np.zeros(points.shape[1], np.int32)
    min_sq_dist = np.full(points.shape[1], np.inf)
    for index, centroid in enumerate(centroids):
        deltas = points - centroid[:, None]
        sq_dist = np.einsum("ij,ij->j", deltas, deltas)
        np.maximum(
            assignments, (sq_dist < min_sq_dist) * np.int32(index), out=assignments
        )
        np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
    return assignments, min_sq_dist


def _sample_candidates(
    chosen: list[list], seed: list[int], stored: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the point with the highest random sampling key (``odds``) for each batch and run.

    Taking the maximum across batches samples a point with probability proportional to weight times squared distance.
    """
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    for matrix in iter_matrices(stored):
        points = matrix[:-1]
        weights = matrix[-1]
        candidates = []
        for run, centroids in enumerate(chosen):
            keys = weights * (
                _nearest(points, np.array(centroids))[1] if centroids else 1
            )
            keys /= rng.standard_exponential(len(weights))
            candidates.append(
                {
                    "start": run,
                    "odds": keys.max(),
                    "point": points[:, keys.argmax()].tolist(),
                }
            )
        yield pa.RecordBatch.from_pylist(candidates)


def _cluster_sums(starts: list[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Return one row per run and cluster with the weighted sum of its points, their total weight and their cost."""
    points = matrix[:-1]
    weights = matrix[-1]
    sums = []
    point_stats = np.vstack([points * weights, weights, weights])
    for centroids in starts:
        assignments, sq_dist = _nearest(points, centroids)
        point_stats[-1] = weights * sq_dist
        sums.append(
            (assignments == np.arange(len(centroids), dtype=np.int32)[:, None]).astype(
                float
            )
            @ point_stats.T
        )
    return np.vstack(sums)
