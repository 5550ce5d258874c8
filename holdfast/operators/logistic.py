"""Class-balanced logistic regression, used as a baseline for the random forest.

MLlib needs a hundred or more passes to converge, and builds a feature vector for every row it fits or scores.
Large inputs with few features use Newton's method instead, which reaches the same optimum in about ten passes, and
are scored with a column expression.
"""

from abc import ABC, abstractmethod
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, exp, lit, nanvl, raise_error

from holdfast.errors import InputError
from holdfast.operators.batches import materialize_batches, sum_over
from holdfast.operators.encoding import Encoding
from holdfast.operators.groups import constant_rows
from holdfast.operators.training import (
    MANY_ROWS,
    balanced_weight,
    class_sizes,
    fit_model,
    build_training_frame,
)
from holdfast.runtime import repartition_if_small

INTERCEPT = "(intercept)"
TOLERANCE = 1e-8
# The per-row cost of a Newton iteration is quadratic in the number of features.
MAX_NEWTON_FEATURES = 128


@dataclass(frozen=True)
class Logistic(ABC):
    """A fitted logistic regression and its feature encoding."""

    encoding: Encoding

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = "churn_prob") -> DataFrame:
        """Add the probability of label 1."""

    @abstractmethod
    def parameters(self) -> list[float]:
        """Return the coefficient of each encoded feature, followed by the intercept."""

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the ``coefficient`` of each ``feature`` on its original scale, plus the intercept."""
        named_params = zip([*self.encoding.names, INTERCEPT], self.parameters())
        rows = [
            {"feature": name, "coefficient": float(value)}
            for name, value in named_params
        ]
        return constant_rows(spark, rows, "feature string, coefficient double")


@dataclass(frozen=True)
class MllibLogistic(Logistic):
    """A logistic regression fitted with MLlib."""

    model: LogisticRegressionModel

    def score(self, df: DataFrame, output_col: str = "churn_prob") -> DataFrame:
        scored = self.model.transform(self.encoding.with_vector(df))
        return scored.withColumn(output_col, vector_to_array("_chances")[1]).drop(
            "features", "_chances"
        )

    def parameters(self) -> list[float]:
        return [*self.model.coefficients.toArray(), self.model.intercept]


@dataclass(frozen=True)
class NewtonLogistic(Logistic):
    """A logistic regression fitted with Newton's method. ``optimum`` holds the coefficients and intercept."""

    optimum: list[float]

    def score(self, df: DataFrame, output_col: str = "churn_prob") -> DataFrame:
        params = iter(self.optimum)
        numeric_terms = [
            col(column).cast("double") * next(params)
            for column in self.encoding.numeric
        ]
        level_coefs = [
            [0.0, *(next(params) for _ in levels[1:])]
            for levels in self.encoding.levels.values()
        ]
        base_margin = sum(numeric_terms, lit(next(params)).cast("double"))
        margin = aggregate(
            self.encoding.by_level(level_coefs, "double"),
            base_margin,
            lambda acc, coef: acc + coef,
        )
        error = raise_error("a row with a missing numeric feature cannot be scored")
        return df.withColumn(
            output_col, 1 / (1 + exp(-coalesce(nanvl(margin, lit(None)), error)))
        )

    def parameters(self) -> list[float]:
        return self.optimum


def fit_logistic(
    rows: DataFrame,
    encoding: Encoding,
    label: str = "label",
    key: str = "customer_id",
    max_iter: int = 1000,
    sizes: Counter | None = None,
) -> Logistic:
    """Fit a class-balanced, L2-regularized logistic regression on unscaled features.

    The objective is the weighted log loss plus half the sum of squared coefficients.
    Class counts come from ``class_sizes`` unless ``sizes`` is provided.
    """
    sizes = class_sizes(rows, label) if sizes is None else sizes
    if len(sizes) < 2:
        raise InputError(
            "the training rows hold only one class, or none; both outcomes are needed"
        )
    if (
        sizes.total() > MANY_ROWS
        and len(encoding.names) <= MAX_NEWTON_FEATURES
        and sizes.keys() == {0, 1}
    ):
        numeric_cols = [col(column).cast("double") for column in encoding.numeric]
        index_cols = [
            column.cast("short") for column in (*encoding.level_numbers(), col(label))
        ]
        columns = [*numeric_cols, *index_cols, balanced_weight(sizes, label)]
        encoded = repartition_if_small(rows, key).select(
            *(column.alias(f"_{i}") for i, column in enumerate(columns))
        )
        return NewtonLogistic(
            encoding,
            _fit_newton(materialize_batches(encoded), encoding, max_iter).tolist(),
        )
    estimator = LogisticRegression(
        weightCol="weight",
        # MLlib divides the loss by the total weight, so scale the penalty to match.
        regParam=1 / sizes.total(),
        standardization=False,
        maxIter=max_iter,
        tol=TOLERANCE,
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
    )
    train_df = build_training_frame(
        rows, sizes.total(), encoding, label, balanced_weight(sizes, label), key
    )
    row_bytes = 16 + 12 * (len(encoding.numeric) + len(encoding.levels))
    return MllibLogistic(
        encoding, fit_model(estimator, train_df, sizes.total() * row_bytes)
    )


def _fit_newton(batches: DataFrame, encoding: Encoding, max_iter: int) -> np.ndarray:
    """Run Newton's method with mean-centred numeric features, halving the step while it increases the objective."""
    n_numeric = len(encoding.numeric)
    n_params = len(encoding.names) + 1
    totals = sum_over(
        batches, lambda matrix: np.r_[matrix[:n_numeric].sum(axis=1), matrix.shape[1]]
    )
    means = totals[:-1] / totals[-1]
    loss_fn = partial(
        _loss_terms, means, [len(levels) for levels in encoding.levels.values()]
    )
    l2_mask = np.r_[np.ones(n_params - 1), 0]
    best_params = np.zeros(n_params)
    step = np.zeros(n_params)
    best_objective = np.inf
    for _ in range(max_iter):
        candidate = best_params - step
        (loss,), gradient, hessian = np.split(
            sum_over(batches, partial(loss_fn, candidate)), [1, n_params + 1]
        )
        if not np.isfinite(hessian).all():
            raise InputError(
                "a numeric feature is missing, not finite or too large to square"
            )
        objective = loss + l2_mask @ candidate**2 / 2
        if objective > best_objective:
            step /= 2
            continue
        gradient = gradient + l2_mask * candidate
        hessian = hessian.reshape(n_params, n_params) + np.diag(l2_mask)
        scale = np.sqrt(hessian.diagonal())
        best_params, best_objective = candidate, objective
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        if gradient @ step <= TOLERANCE * objective:
            best_params = best_params - step
            break
    return np.r_[best_params[:-1], best_params[-1] - best_params[:n_numeric] @ means]


def _loss_terms(
    means: np.ndarray, n_levels: list[int], parameters: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return a batch's weighted log loss, gradient and flattened Hessian as a single array."""
    numeric, levels, (labels, weights) = np.split(matrix, [len(means), -2])
    indicators = [
        codes == np.arange(1, count)[:, None] for codes, count in zip(levels, n_levels)
    ]
    features = np.vstack([numeric - means[:, None], *indicators, np.ones(len(labels))])
    margins = parameters @ features
    softplus = np.logaddexp(0, margins)
    probabilities = np.exp(margins - softplus)
    gradient = features @ (weights * (probabilities - labels))
    features *= np.sqrt(weights * probabilities * np.exp(-softplus))
    return np.r_[
        weights @ (softplus - labels * margins),
        gradient,
        (features @ features.T).ravel(),
    ]
