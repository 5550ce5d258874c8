"""Random forest for churn probabilities and uplift scores. Each tree samples from the full training set.

The trees are regression trees on the 0/1 label. The variance of a binary label is half its Gini impurity, so splits
and importances match a classifier's and a leaf's mean is its class probability. ``RandomForestClassifier`` is not
used because it merges sibling leaves that predict the same class, which loses the probabilities of a rare outcome.

MLlib can cache each row's node ID in each tree, which takes over 2 kB per row for 300 trees. Large inputs are
sorted instead, so adjacent rows follow the same paths and traversing the trees again costs no more than caching.
MLlib also stores each row's bootstrap count for each tree, so large inputs are fitted in sequential batches of trees.
The trees are independent, so the batches combine into a single forest.

Even then, MLlib caches over 500 bytes per row and spends microseconds per row and tree. Inputs with millions of rows
therefore use ``counted_trees``, which has the same hyperparameters and split rules but stores at most one byte per
row and feature.
"""

import math
from abc import ABC, abstractmethod
from collections import Counter
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, lit, rint

from holdfast.errors import InputError
from holdfast.operators.binning import Binning, fit_binning
from holdfast.operators.counted_trees import (
    TreeParams,
    Tree,
    fit_trees,
    mean_probability,
)
from holdfast.operators.encoding import Encoding
from holdfast.operators.groups import constant_rows
from holdfast.operators.splitting import SEED
from holdfast.operators.training import (
    MANY_ROWS,
    balanced_weight,
    class_sizes,
    fit_model,
    build_training_frame,
)
from holdfast.runtime import materialize
from holdfast.shipping import distribute_library
from holdfast.sources.files import load_parameters, save_parameters

TREES_PER_BATCH = 100
# Above this row count, trees are fitted from counts. Each task then holds a full tree level plus one byte per feature
# per cell, so deeper trees and wider encodings still use MLlib, which processes levels in chunks and reads sparse rows.
COUNTED_ROWS = 1_000_000
MAX_COUNTED_DEPTH = 12
MAX_COUNTED_FEATURES = 256

_VOTE, _VOTES, _CELL = "_vote", "_votes", "_cell"
# Weights are rounded to multiples of this so their sums are exact regardless of task completion order.
_WEIGHT_UNIT = 2.0**-16
# MLlib adds the partition index to the seed, so batch seeds are spaced further apart than any two partition indices.
_SEED_STRIDE = 2**32


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, independent of the input data.

    ``partitions`` is the minimum number of training partitions. Like ``seed``, it affects the random sampling.
    """

    trees: int = 300
    depth: int = 8
    min_leaf_rows: int = 10
    partitions: int = 8
    seed: int = SEED


@dataclass(frozen=True)
class Forest(ABC):
    """A fitted random forest and its feature encoding."""

    encoding: Encoding

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = "churn_prob") -> DataFrame:
        """Add the probability of label 1, averaged over all trees."""

    @abstractmethod
    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature``'s share of the impurity reduction, ranked in ``driver_rank``."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest with its feature names and category levels to a new directory."""

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by ``save``."""
        params = load_parameters(spark, f"{path}/forest.json")
        encoding = Encoding(**params["encoding"])
        if "edges" in params:
            trees = (
                Tree(**{name: np.array(values) for name, values in tree.items()})
                for tree in params["trees"]
            )
            return CountedForest(encoding, params["edges"], tuple(trees))
        first, *rest = (
            RandomForestRegressionModel.load(f"{path}/{name}")
            for name in params.get("batches", ["trees"])
        )
        return MllibForest(encoding, first, tuple(params.get("order", ())), tuple(rest))


@dataclass(frozen=True)
class CountedForest(Forest):
    """A forest whose ``trees`` split on binned features. ``edges`` holds the bin edges of the numeric features."""

    edges: list[list[float]]
    trees: tuple[Tree, ...]

    def score(self, df: DataFrame, output_col: str = "churn_prob") -> DataFrame:
        distribute_library(df.sparkSession)
        binned = Binning(self.encoding, self.edges).with_cell(df, _CELL)
        return binned.withColumn(
            output_col, mean_probability(self.trees, len(self.encoding.names), _CELL)
        ).drop(_CELL)

    def importances(self, spark: SparkSession) -> DataFrame:
        gains = np.array(
            [
                np.bincount(tree.feature, tree.gain, len(self.encoding.names))
                for tree in self.trees
            ]
        )
        gains = gains[gains.any(axis=1)]
        importances = (gains / gains.sum(axis=1, keepdims=True) / len(gains)).sum(
            axis=0
        )
        return _rank_feature_importances(spark, self.encoding, importances.tolist())

    def save(self, spark: SparkSession, path: str) -> None:
        params = {
            "features": self.encoding.names,
            "encoding": asdict(self.encoding),
            "edges": self.edges,
        }
        trees = [
            {name: values.tolist() for name, values in vars(tree).items()}
            for tree in self.trees
        ]
        save_parameters(spark, f"{path}/forest.json", params | {"trees": trees})


@dataclass(frozen=True)
class MllibForest(Forest):
    """A random forest fitted with MLlib.

    For large training sets, ``order`` lists the columns to sort by within partitions before fitting or scoring.
    ``model`` holds the first batch of trees and ``later_batches`` holds the rest.
    """

    model: RandomForestRegressionModel
    order: tuple[str, ...] = ()
    later_batches: tuple[RandomForestRegressionModel, ...] = ()

    @property
    def batches(self) -> list[RandomForestRegressionModel]:
        return [self.model, *self.later_batches]

    def score(self, df: DataFrame, output_col: str = "churn_prob") -> DataFrame:
        encoded = self.encoding.with_vector(
            df.sortWithinPartitions(*self.order) if self.order else df
        )
        scored = encoded.withColumn(_VOTES, lit(0.0))
        weights = self._batch_weights()
        for batch, weight in zip(self.batches, weights):
            scored = (
                batch.transform(scored)
                .withColumn(_VOTES, col(_VOTES) + col(_VOTE) * weight)
                .drop(_VOTE)
            )
        return scored.withColumn(output_col, col(_VOTES) / sum(weights)).drop(
            "features", _VOTES
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        batch_importances = [
            batch.featureImportances.toArray() for batch in self.batches
        ]
        importances = np.average(
            batch_importances, axis=0, weights=self._batch_weights()
        ).tolist()
        return _rank_feature_importances(spark, self.encoding, importances)

    def save(self, spark: SparkSession, path: str) -> None:
        params = {
            "features": self.encoding.names,
            "encoding": asdict(self.encoding),
            "order": self.order,
        }
        batch_dirs = [
            "trees",
            *(f"trees-{index}" for index in range(1, len(self.batches))),
        ]
        save_parameters(spark, f"{path}/forest.json", params | {"batches": batch_dirs})
        for batch, batch_dir in zip(self.batches, batch_dirs):
            batch.save(f"{path}/{batch_dir}")

    def _batch_weights(self) -> list[int]:
        """Return the batch tree counts divided by their GCD, so weighting a single batch adds no rounding error."""
        tree_counts = [batch.getNumTrees for batch in self.batches]
        return [count // math.gcd(*tree_counts) for count in tree_counts]


def fit_forest(
    rows: DataFrame,
    encoding: Encoding,
    settings: ForestSettings = ForestSettings(),
    label: str = "label",
    key: str = "customer_id",
    balanced: bool = True,
    sizes: Counter | None = None,
) -> Forest:
    """Fit a random forest on all ``rows``. Class counts come from ``class_sizes`` unless ``sizes`` is provided."""
    sizes = class_sizes(rows, label) if sizes is None else sizes
    if not sizes:
        raise InputError("there are no rows to fit a forest on")
    weight = balanced_weight(sizes, label) if balanced else lit(1.0)
    weight = rint(weight / _WEIGHT_UNIT) * _WEIGHT_UNIT
    n_rows = sizes.total()
    n_features = len(encoding.names)
    if (
        n_rows > COUNTED_ROWS
        and 0 < settings.depth <= MAX_COUNTED_DEPTH
        and 0 < n_features <= MAX_COUNTED_FEATURES
    ):
        if not sizes.keys() <= {0, 1}:
            raise InputError(f"{label} must be 0 or 1 in every row")
        binning = fit_binning(rows, n_rows, encoding, weight, key)
        cells = (
            binning.with_cell(rows, _CELL)
            .select(_CELL, col(label).cast("int"))
            .toDF("cell", "label")
        )
        weights = tuple(
            n_rows / (len(sizes) * sizes[value]) if balanced and sizes[value] else 1.0
            for value in (0, 1)
        )
        tree_params = TreeParams(
            n_features, weights, settings.min_leaf_rows, settings.seed
        )
        trees = fit_trees(
            cells, tree_params, settings.trees, settings.depth, settings.partitions
        )
        return CountedForest(encoding, binning.edges, trees)
    is_large = n_rows > MANY_ROWS
    sort_cols = _order_by_cardinality(rows, encoding) if is_large else ()
    train_df = build_training_frame(
        rows, n_rows, encoding, label, weight, key, settings.partitions, sort_cols
    )
    batch_size = TREES_PER_BATCH if is_large else settings.trees
    if batch_size < settings.trees:
        train_df = materialize(train_df)
    # A cached row holds a bin per feature, a bootstrap count per tree and, with cacheNodeIds, two node IDs per tree.
    row_bytes = 100 + 4 * (n_features + batch_size * (1 if is_large else 3))

    def fit_batch(batch_index: int) -> RandomForestRegressionModel:
        estimator = RandomForestRegressor(
            numTrees=min(batch_size, settings.trees - batch_index * batch_size),
            maxDepth=settings.depth,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=not is_large,
            weightCol="weight",
            predictionCol=_VOTE,
            seed=settings.seed + batch_index * _SEED_STRIDE,
        )
        return fit_model(estimator, train_df, n_rows * row_bytes)

    remaining_indices = (
        range(1, math.ceil(settings.trees / TREES_PER_BATCH)) if is_large else ()
    )
    return MllibForest(
        encoding, fit_batch(0), sort_cols, tuple(map(fit_batch, remaining_indices))
    )


def _rank_feature_importances(
    spark: SparkSession, encoding: Encoding, importances: list[float]
) -> DataFrame:
    sorted_features = sorted(
        zip(encoding.names, importances), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        {"feature": feature, "importance": importance, "driver_rank": rank}
        for rank, (feature, importance) in enumerate(sorted_features, start=1)
    ]
    return constant_rows(
        spark, rows, "feature string, importance double, driver_rank int"
    )


def _order_by_cardinality(rows: DataFrame, encoding: Encoding) -> tuple[str, ...]:
    """Return the feature columns by ascending cardinality, so adjacent rows share the most values after sorting."""
    columns = [*encoding.numeric, *encoding.levels]
    distinct_counts = rows.agg(*map(approx_count_distinct, columns)).first()
    return tuple(column for _, column in sorted(zip(distinct_counts, columns)))
