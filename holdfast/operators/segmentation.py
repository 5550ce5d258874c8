"""Customer segmentation by k-means on standardized features, using all rows and the best of several restarts."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    sqrt,
)

from holdfast.errors import InputError
from holdfast.operators.batches import materialize_batches
from holdfast.operators.joint_kmeans import init_centroids, fit_centroids
from holdfast.operators.scaling import Scaling, fit_scaling
from holdfast.operators.splitting import SEED
from holdfast.operators.training import (
    MANY_ROWS,
    ROWS_PER_TASK,
    fit_model,
    repartition_deterministically,
)
from holdfast.runtime import run_in_parallel, materialize
from holdfast.sources.files import load_parameters, save_parameters

N_SEGMENTS = 4
N_INIT = 10
MAX_ITERATIONS = 300
# Iterations are cheap per point, but every task sends partial sums to the driver on each iteration and restart.
POINTS_PER_TASK = 1_000_000
# MLlib caches and scans a copy of the points per restart. Above this count, restarts share one copy and each scan.
JOINT_POINTS = 400_000
JOINT_TASKS = 12


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation that assigns each row to the nearest centroid in ``centres``.

    ``means`` holds the mean of each segment's training rows. Both are z-scores, indexed by segment number.
    """

    scaling: Scaling
    centres: list[list[float]]
    means: list[list[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``segment`` and the ``distance`` to its mean. Ties go to the lower segment number."""
        assigned = self.scaling.standardize(df).withColumns(self.placement())
        return assigned.drop(*self.scaling.columns)

    def placement(self) -> dict[str, Column]:
        """Return the ``segment`` and ``distance`` expressions for standardized rows."""
        segment = _nearest(self.scaling.columns, self.centres)
        squared_distance = get(
            _squared_distances(self.scaling.columns, self.means), segment
        )
        return {"segment": segment, "distance": sqrt(squared_distance)}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling, centroids and segment means to a new JSON file."""
        save_parameters(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load a segmentation written by ``save``."""
        params = load_parameters(spark, path)
        return cls(Scaling(**params["scaling"]), params["centres"], params["means"])


def fit_segmentation(
    df: DataFrame,
    features: Sequence[str],
    value_col: str,
    k: int = N_SEGMENTS,
    starts: int = N_INIT,
    seed: int = SEED,
) -> Segmentation:
    """Cluster rows with finite ``features``, numbering the segments by descending mean ``value_col``."""
    return fit_segmentations(df, features, value_col, [k], starts, seed)[k]


def fit_segmentations(
    df: DataFrame,
    features: Sequence[str],
    value_col: str,
    k_values: Sequence[int],
    starts: int = N_INIT,
    seed: int = SEED,
) -> dict[int, Segmentation]:
    """Fit a segmentation for each of ``k_values``, reusing the scaling and the materialized points.

    Rows are deduplicated into weighted points, which preserves the cost and avoids skew from very common rows.
    The lowest-cost restart is selected from those with the most non-empty clusters.
    """
    if min(k_values) < 2:
        raise InputError("at least two segments are needed")
    spark = df.sparkSession
    scaling = fit_scaling(df, features)
    if not scaling.n_rows:
        return {k: Segmentation(scaling, [], []) for k in k_values}
    weighted = df.groupBy(*features).agg(count("*").alias("_weight"))
    min_tasks = math.ceil(min(scaling.n_rows, MANY_ROWS) / ROWS_PER_TASK)
    distinct = repartition_deterministically(
        weighted, scaling.n_rows, features, min_tasks, rows_per_task=POINTS_PER_TASK
    )
    points = materialize(
        scaling.standardize(distinct).select(*scaling.columns, "_weight")
    )
    vectors = points.withColumn("features", array_to_vector(array(*scaling.columns)))
    cached_bytes = scaling.n_rows * (80 + 8 * len(features))
    batches = None
    if scaling.n_rows > JOINT_POINTS and (n_points := points.count()) > JOINT_POINTS:
        batches = materialize_batches(
            repartition_deterministically(
                points,
                n_points,
                points.columns,
                JOINT_TASKS,
                rows_per_task=POINTS_PER_TASK,
            )
        )

    def run_kmeans(k: int, restart: int) -> tuple[float, np.ndarray]:
        estimator = KMeans(
            k=k,
            maxIter=MAX_ITERATIONS,
            weightCol="_weight",
            seed=seed * starts + restart,
        )
        model = fit_model(estimator, vectors, cached_bytes)
        if len(model.clusterCenters()) < k:
            # An extreme outlier uses up a whole k-means|| initialization step, and MLlib defaults to only two.
            model = fit_model(estimator.setInitSteps(2 * k), vectors, cached_bytes)
        return model.summary.trainingCost, np.array(model.clusterCenters())

    def run_restarts(k: int) -> list[tuple[float, np.ndarray]]:
        if batches is None:
            return run_in_parallel(
                spark, (partial(run_kmeans, k, restart) for restart in range(starts))
            )
        return fit_centroids(
            batches, init_centroids(batches, k, starts, seed), MAX_ITERATIONS
        )

    def fit_best(k: int) -> Segmentation:
        centroids = means = np.empty(0)
        for _, candidate in sorted(run_restarts(k), key=lambda result: result[0]):
            centroids, means = max(
                (centroids, means),
                _get_non_empty_clusters(points, scaling.columns, candidate),
                key=lambda c: len(c[0]),
            )
            if len(centroids) == k:
                break
        order = np.argsort(-means[:, list(features).index(value_col)], kind="stable")
        return Segmentation(scaling, centroids[order].tolist(), means[order].tolist())

    return dict(
        zip(k_values, run_in_parallel(spark, (partial(fit_best, k) for k in k_values)))
    )


def segment_profile(
    customers: DataFrame, averages: dict[str, str], *group_cols: str
) -> DataFrame:
    """Compute ``n_customers``, the named feature ``averages``, ``churn_rate`` and ``cost`` per segment."""
    return customers.groupBy(*group_cols, "segment").agg(
        count("*").alias("n_customers"),
        *(avg(feature).alias(name) for name, feature in averages.items()),
        avg("label").alias("churn_rate"),
        F.sum(col("distance") * col("distance")).alias("cost"),
    )


def _squared_distances(
    columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        diffs = [
            f"({column} - {float(coord)!r}D)"
            for column, coord in zip(columns, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(
        f"CAST(array({', '.join(map(build_distance_sql, centroids))}) AS array<double>)"
    )


def _nearest(columns: Sequence[str], centroids: Sequence[Sequence[float]]) -> Column:
    distances = _squared_distances(columns, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _get_non_empty_clusters(
    points: DataFrame, columns: Sequence[str], centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of non-empty clusters and the weighted means of their points."""
    mean = array(
        *(F.sum(col(column) * col("_weight")) / F.sum("_weight") for column in columns)
    )
    segments, means = zip(
        *sorted(points.groupBy(_nearest(columns, centroids)).agg(mean).collect())
    )
    return centroids[list(segments)], np.array(means)
