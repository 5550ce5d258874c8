"""Test helpers for building small inputs, running DuckDB statements and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.operators.forest import ForestSettings
from holdfast.plans.analysis import JobSettings
from holdfast.sources.layouts import INVOICE_STREAM_SCHEMA, UPDATE_STREAM_SCHEMA

SMALL_FOREST = ForestSettings(trees=20, depth=6, partitions=2)
SMALL_JOB = JobSettings(SMALL_FOREST)


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def invoice_lines(spark, *purchases):
    """Create invoice lines with an amount of 10 each from (customer_id, invoice_no, timestamp) tuples."""
    rows = [
        (invoice_no, "a", "mug", 1, timestamp, Decimal(10), customer_id, "X", timestamp)
        for customer_id, invoice_no, timestamp in purchases
    ]
    return create_df(spark, INVOICE_STREAM_SCHEMA, rows)


def create_subscriber_updates(spark, *updates):
    """Create subscriber updates from (update_id, customer_id, day of month, churn) tuples."""
    rows = [
        (
            update_id,
            datetime(2025, 7, day),
            customer_id,
            0,
            12,
            *["No"] * 15,
            20.0,
            "240",
            churn,
        )
        for update_id, customer_id, day, churn in updates
    ]
    return create_df(spark, UPDATE_STREAM_SCHEMA, rows)


def fail_before_publishing():
    """Return a context manager that makes runs fail after writing everything except the commit marker."""
    return mock.patch(
        "holdfast.sources.outputs.create_file", side_effect=OSError("stopped")
    )


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate ``expression`` over a column ``x`` containing ``values`` and return the results."""
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


def table(data_dir, name):
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def as_pandas(df):
    return df.toArrow().to_pandas()


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def sql_as_pandas(data_dir, statement):
    columns, rows = run_sql(data_dir, statement)
    return pd.DataFrame(rows, columns=columns)


def run_concurrently(*actions):
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return list(pool.map(lambda action: action(), actions))


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a float tolerance to allow for differences in summation order."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                left != left and right != right
            )
        return left == right

    actual, expected = sorted(map(tuple, actual), key=sort_key), sorted(
        map(tuple, expected), key=sort_key
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(values_match, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert [len(row) for row in actual] == [len(row) for row in expected]


def pairwise_auc(scores, labels):
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    positive = scores[labels == 1, None]
    negative = scores[labels == 0]
    return ((positive > negative) + (positive == negative) / 2).mean()


def standardize(features):
    """Convert the columns of a pandas DataFrame to an array of z-scores."""
    points = features.to_numpy(dtype=float)
    return (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0), points.std(axis=0), np.inf
    )


def assign_clusters(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)


def compute_min_kmeans_cost(points, k, n_init=15):
    """Return the lowest k-means cost over ``n_init`` runs, each using the largest-norm point as an initial centroid."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(n_init):
        centroids = np.vstack(
            [
                points[np.square(points).sum(axis=1).argmax()],
                rng.choice(unique_points, k - 1),
            ]
        )
        for _ in range(25):
            assignments = np.unique(
                assign_clusters(points, centroids), return_inverse=True
            )[1]
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in range(assignments.max() + 1)
                ]
            )
        costs.append(np.square(points - centroids[assignments]).sum())
    return min(costs)
