"""Model training utilities: input validation, holdout splits, class weights and deterministic partitioning."""

import math
import threading
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, least

from holdfast.errors import InputError
from holdfast.functions.columns import first_match, lookup
from holdfast.operators.encoding import Encoding, Features, fit_encoding
from holdfast.operators.splitting import SEED, split_with_sizes
from holdfast.runtime import run_in_parallel

MIN_ROWS = 4
ROWS_PER_TASK = 100_000
# Above this, training limits memory use and task count. It still uses every row and the same model type and shape.
MANY_ROWS = 400_000
# Each running fit caches a copy of its training data and merges its statistics on the driver.
MAX_CONCURRENT_FITS = 16
# Cache budget for concurrent fits, excluding the largest. A large fit saturates all cores on its own.
MAX_CONCURRENT_BYTES = 3 * 2**30

_fit_ended = threading.Condition()
_running_fits: list[int] = []


@dataclass(frozen=True)
class Holdout:
    """A materialized train/test split flagged by ``is_test``, with an encoding fitted on both sets.

    ``sizes`` holds the total row count per stratum, and ``training_sizes`` the training row count.
    """

    rows: DataFrame
    sizes: Counter
    training_sizes: Counter
    encoding: Encoding

    @property
    def training(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        """The test set. Its rows are stored contiguously, so a large set is repartitioned across all cores."""
        test_df = self.rows.filter("is_test")
        if self.sizes.total() - self.training_sizes.total() <= ROWS_PER_TASK:
            return test_df
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return test_df.repartition(max(parallelism, self.rows.rdd.getNumPartitions()))


def hold_out(
    df: DataFrame,
    features: Features,
    by: str = "label",
    key: str = "customer_id",
    test_share: float = 0.25,
    seed: int = SEED,
) -> Holdout:
    """Create a stratified train/test split and fit the feature encoding."""
    steps = [
        partial(split_with_sizes, df, by, key, test_share, seed),
        partial(fit_encoding, df, features),
    ]
    split, encoding = run_in_parallel(df.sparkSession, steps)
    return Holdout(*split, encoding)


def class_sizes(df: DataFrame, label_col: str = "label") -> Counter:
    """Count the rows in each class of a 0/1 label."""
    return Counter(dict(df.groupBy(label_col).count().collect()))


def require_trainable(sizes: Mapping[int, int], dataset_name: str) -> None:
    """Raise ``InputError`` before an expensive fit if the data has too few rows or only one class."""
    n_rows = sum(sizes.values())
    if n_rows == 0:
        raise InputError(f"{dataset_name} is empty: it has no complete rows")
    if n_rows < MIN_ROWS:
        raise InputError(
            f"{dataset_name} has only {n_rows} complete row(s); at least {MIN_ROWS} are needed"
        )
    if len(sizes) < 2:
        raise InputError(
            f"{dataset_name} holds only one class; both outcomes are needed"
        )


def build_trainability_report(df: DataFrame, group_col: str) -> DataFrame:
    """Report the ``require_trainable`` checks per group. Expects ``usable`` and ``label`` columns."""
    usable = col("usable")
    counts = df.groupBy(group_col).agg(
        count(usable).alias("n_rows"),
        count_if(usable).alias("n_usable"),
        count_if(usable & (col("label") == 1)).alias("n_positive"),
        count_if(usable & (col("label") == 0)).alias("n_negative"),
    )
    failure_conditions = {
        "too_few_rows": col("n_usable") < MIN_ROWS,
        "one_class": least("n_positive", "n_negative") == 0,
    }
    return counts.withColumn(
        "verdict", first_match(failure_conditions, otherwise="ready")
    )


def balanced_weight(sizes: Mapping[int, int], label_col: str = "label") -> Column:
    """Return sample weights that give every class the same total weight and sum to the row count."""
    n_rows = sum(sizes.values())
    return lookup(
        label_col,
        {value: n_rows / (len(sizes) * size) for value, size in sizes.items()},
        "double",
    )


def repartition_deterministically(
    df: DataFrame,
    n_rows: int,
    key: Sequence[str],
    min_partitions: int = 1,
    order_by: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition and sort reproducibly, with at most about ``rows_per_task`` rows per partition.

    MLlib generates random numbers per partition in row order, so partitioning and order derive from a unique ``key``
    and the row count, never from the cluster or input files. Partitions are sorted by ``order_by``, then ``key``.
    """
    n_partitions = max(min_partitions, math.ceil(n_rows / rows_per_task))
    return df.repartition(n_partitions, *key).sortWithinPartitions(*order_by, *key)


def build_training_frame(
    df: DataFrame,
    n_rows: int,
    encoding: Encoding,
    label_col: str,
    weight: Column,
    key: str,
    min_partitions: int = 1,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``features``, ``label`` and ``weight`` for all rows, partitioned deterministically for MLlib."""
    encoded = encoding.with_vector(
        repartition_deterministically(df, n_rows, [key], min_partitions, order_by)
    )
    return encoded.select(
        "features", col(label_col).alias("label"), weight.alias("weight")
    )


def fit_model(estimator: Estimator, df: DataFrame, cached_bytes: int = 0) -> Model:
    """Fit the estimator, blocking until ``MAX_CONCURRENT_FITS`` and ``MAX_CONCURRENT_BYTES`` allow it.

    ``cached_bytes`` is the estimated size of the data this fit will cache.
    """

    def has_capacity() -> bool:
        sizes = [*_running_fits, cached_bytes]
        return (
            len(sizes) <= MAX_CONCURRENT_FITS
            and sum(sizes) - max(sizes) <= MAX_CONCURRENT_BYTES
        )

    with _fit_ended:
        _fit_ended.wait_for(has_capacity)
        _running_fits.append(cached_bytes)
    try:
        return estimator.fit(df)
    finally:
        with _fit_ended:
            _running_fits.remove(cached_bytes)
            _fit_ended.notify_all()
