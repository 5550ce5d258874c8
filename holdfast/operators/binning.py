"""Discretize encoded rows into *cells*: vectors of per-feature bin indices, the only feature input trees use."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, char, col, concat, lit, pmod, xxhash64

from holdfast.errors import InputError
from holdfast.operators.encoding import Encoding
from holdfast.operators.training import ROWS_PER_TASK
from holdfast.shipping import distribute_library

# Matches the default maxBins of MLlib's trees.
BINS = 32

_QUANTILES_PER_PART = 257
_FIRST_BIN = ord("0")


@dataclass(frozen=True)
class Binning:
    """An encoding plus ascending bin ``edges`` per numeric feature. A value equal to an edge falls in the upper bin."""

    encoding: Encoding
    edges: list[list[float]]

    def with_cell(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the row's cell as a string with one character per encoded feature; null if a numeric value is missing."""
        bin_cols = [f"_bin_{i}" for i in range(len(self.edges))]
        if bin_cols:
            splits = [[-math.inf, *edges, math.inf] for edges in self.edges]
            df = Bucketizer(
                splitsArray=splits, inputCols=self.encoding.numeric, outputCols=bin_cols
            ).transform(df)
        bin_chars = [char(col(column).cast("int") + _FIRST_BIN) for column in bin_cols]
        indicators = [
            [
                "".join("1" if level == value else "0" for level in levels[1:])
                for value in [None, *levels[1:]]
            ]
            for levels in self.encoding.levels.values()
        ]
        bin_chars.append(array_join(self.encoding.by_level(indicators, "string"), ""))
        return df.withColumn(output_col, concat(*bin_chars)).drop(*bin_cols)


def decode_bins(cells: str, n_features: int) -> np.ndarray:
    """Decode concatenated cell strings into bin indices of shape (n_features, n_cells)."""
    return (
        np.ascontiguousarray(
            np.frombuffer(cells.encode(), np.uint8).reshape(-1, n_features).T
        )
        - _FIRST_BIN
    )


def fit_binning(
    df: DataFrame, n_rows: int, encoding: Encoding, weight: Column, key: str
) -> Binning:
    """Fit bins of roughly equal weight for each numeric feature, using exact per-partition quantiles over all rows.

    Rows are hash-partitioned by ``key`` for determinism; ``approxQuantile`` would depend on row and task order.
    """
    if not encoding.numeric:
        return Binning(encoding, [])
    distribute_library(df.sparkSession)
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    keyed_df = df.select(
        pmod(xxhash64(key), lit(n_partitions)).cast("int").alias("_part"),
        weight.alias("_weight"),
        *(col(column).cast("double") for column in encoding.numeric),
    )
    grouped = keyed_df.repartitionById(n_partitions, "_part").groupBy("_part")
    quantile_rows = grouped.applyInArrow(
        _part_quantiles, "quantiles array<array<double>>"
    ).collect()
    return Binning(
        encoding,
        list(
            map(_compute_bin_edges, np.hstack([row.quantiles for row in quantile_rows]))
        ),
    )


def _part_quantiles(part: pa.Table) -> pa.Table:
    _, weights, *features = (column.to_numpy() for column in part.columns)
    if not np.isfinite(features).all():
        raise InputError("a numeric feature is missing or not finite")
    probs = np.linspace(0, 1, _QUANTILES_PER_PART)
    quantiles = [
        np.quantile(values, probs, weights=weights, method="inverted_cdf").tolist()
        for values in features
    ]
    return pa.table({"quantiles": [quantiles]})


def _compute_bin_edges(quantiles: np.ndarray) -> list[float]:
    """Return the midpoints between adjacent distinct values as bin edges.

    With more than ``BINS`` distinct values, keep only the midpoint above each evenly spaced quantile.
    """
    values = np.unique(quantiles)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) > BINS:
        upper_bounds = np.quantile(
            quantiles, np.arange(1, BINS) / BINS, method="inverted_cdf"
        )
        midpoints = midpoints.take(np.searchsorted(values, upper_bounds), mode="clip")
    return np.unique(midpoints).tolist() or values.tolist()
