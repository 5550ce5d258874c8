"""Feature standardization (z-score scaling)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

# Sums of squares of larger values can overflow a double, so such features are rescaled before aggregation.
_OVERFLOW_THRESHOLD = 2.0**480


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature, computed over ``n_rows`` rows."""

    features: list[str]
    n_rows: int
    means: list[float]
    deviations: list[float]

    @property
    def columns(self) -> list[str]:
        """The z-score column names."""
        return [f"z_{feature}" for feature in self.features]

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add a ``z_<feature>`` column for every feature. Constant features map to 0."""
        z_scores = [
            (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        ]
        return df.withColumns(dict(zip(self.columns, z_scores)))

    def to_scores(self, points: np.ndarray) -> np.ndarray:
        """Convert points from the original feature units to z-scores."""
        return (points - self.means) / np.where(
            self.deviations, self.deviations, np.inf
        )

    def to_units(self, z_scores: np.ndarray) -> np.ndarray:
        """Convert z-scores back to the original feature units."""
        return z_scores * self.deviations + self.means

    def pooled_with(self, other: "Scaling") -> "Scaling":
        """Return the scaling statistics for the union of both datasets."""
        sizes = [self.n_rows, other.n_rows]
        means = np.array([self.means, other.means])
        mean = np.average(means, axis=0, weights=sizes)
        mean = np.where(means[0] == means[1], means[0], mean)
        second_moments = np.square([self.deviations, other.deviations]) + np.square(
            means - mean
        )
        stddev = np.sqrt(np.average(second_moments, axis=0, weights=sizes))
        return Scaling(self.features, sum(sizes), mean.tolist(), stddev.tolist())


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Fit a scaling to finite features in one pass. MLlib's scaler would use the sample standard deviation."""
    moments = [_mean_stddev_sql(f"double({feature})") for feature in features]
    n_rows, *stats = df.selectExpr("count(*)", *moments).first()
    return Scaling(
        list(features),
        n_rows,
        [s[0] or 0.0 for s in stats],
        [s[1] or 0.0 for s in stats],
    )


def _mean_stddev_sql(expr: str) -> str:
    # Detect constant features with min = max, since rounding error can make their standard deviation nonzero.
    scaled = f"{expr} / {_OVERFLOW_THRESHOLD!r}D / {_OVERFLOW_THRESHOLD!r}D"
    return f"""CASE
        WHEN min({expr}) = max({expr}) THEN array(min({expr}), 0D)
        WHEN max(abs({expr})) < {_OVERFLOW_THRESHOLD!r}D THEN array(avg({expr}), stddev_pop({expr}))
        ELSE transform(array(avg({scaled}), stddev_pop({scaled})), m -> m * {_OVERFLOW_THRESHOLD!r}D * {_OVERFLOW_THRESHOLD!r}D)
    END"""
