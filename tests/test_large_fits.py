"""Test that large-scale k-means and logistic regression reach MLlib's optimum in far fewer passes over the data."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import col, expr, lit

from holdfast.errors import InputError
from holdfast.operators.batches import materialize_batches, sum_over
from holdfast.operators.encoding import Encoding, Features, fit_encoding
from holdfast.operators.joint_kmeans import init_centroids
from holdfast.operators.logistic import fit_logistic
from holdfast.operators.segmentation import fit_segmentation
from tests.support import as_pandas, create_df, run_concurrently
from tests.test_counted_trees import customers
from tests.test_models import ReferenceLogisticRegression


def test_large_logistic_fit_converges_in_few_passes(spark):
    df = customers(spark, 400_001).withColumns(
        {"x": col("x") * 5_000, "twin": col("plan"), "shop": lit("a")}
    )
    features = Features(("x", "y"), ("plan", "shop", "twin"))
    with (
        mock.patch.object(LogisticRegression, "fit", side_effect=AssertionError),
        mock.patch(
            "holdfast.operators.logistic.sum_over", side_effect=sum_over
        ) as sum_over_spy,
    ):
        model = fit_logistic(df, fit_encoding(df, features), key="id")
    scored = as_pandas(model.score(df))
    coefficients = as_pandas(model.coefficients(spark))
    reference = ReferenceLogisticRegression(scored, features)
    assert (
        sum_over_spy.call_count <= 10 and list(coefficients.feature) == reference.names
    )
    np.testing.assert_allclose(coefficients.coefficient, reference.best, atol=1e-7)
    np.testing.assert_allclose(scored.churn_prob, reference.scores, atol=1e-7)
    unseen = model.score(df.where("id = 3").fillna("new")).first()
    assert unseen.churn_prob == scored.set_index("id").churn_prob[3]


def test_newton_solver_matches_mllib_on_separable_data_and_rejects_null_numeric_features(
    spark, monkeypatch
):
    df = spark.range(200).selectExpr("id", "id AS x", "int(id > 150) AS label")
    encoding = Encoding(["x"], {})
    expected = fit_logistic(df, encoding, key="id")
    monkeypatch.setattr("holdfast.operators.logistic.MANY_ROWS", 0)
    model = fit_logistic(df, encoding, key="id")
    df_with_null = df.withColumn("x", expr("nullif(x, 7)"))
    assert model.parameters() == pytest.approx(expected.parameters(), rel=1e-4)
    with pytest.raises(InputError, match="missing"):
        fit_logistic(df_with_null, encoding, key="id")
    with pytest.raises(Exception, match="missing numeric feature"):
        model.score(df_with_null).collect()


def test_large_kmeans_fit_shares_passes_across_ten_initializations_and_recovers_clusters(
    spark,
):
    df = spark.range(400_004).selectExpr(
        "id % 4 AS kind", "id % 4 * 10 + id / 4e5 AS a", "id % 2 AS b"
    )
    with (
        mock.patch.object(KMeans, "fit", side_effect=AssertionError),
        mock.patch(
            "holdfast.operators.joint_kmeans.sum_over", side_effect=sum_over
        ) as sum_over_spy,
    ):
        model = fit_segmentation(df, "ab", "a")
    points, first_step = sum_over_spy.call_args_list[0].args
    assert len(first_step.args[0]) == 10 and sum_over(
        points, lambda matrix: matrix[-1].sum()
    ) == [400_004]
    sizes = model.assign(df).groupBy("kind", "segment").count().collect()
    assert sorted(sizes) == [(cluster, 3 - cluster, 100_001) for cluster in range(4)]
    np.testing.assert_allclose(model.centres, model.means, atol=1e-9)


def test_joint_kmeans_matches_mllib_on_outliers_and_duplicates_regardless_of_partitioning(
    spark, monkeypatch
):
    points = create_df(
        spark,
        "a double",
        zip([*np.linspace(0, 1, 500).tolist(), *[0.9] * 300, 1e2, 1e4, 1e6]),
    )
    expected = fit_segmentation(points, "a", "a")
    monkeypatch.setattr("holdfast.operators.segmentation.JOINT_POINTS", 0)
    for model in run_concurrently(
        *(
            lambda df=df: fit_segmentation(df, "a", "a")
            for df in (points, points.repartition(3))
        )
    ):
        np.testing.assert_allclose(model.centres, expected.centres, rtol=1e-10)


def test_initial_centroids_are_distinct_points_sampled_by_weight_and_squared_distance(
    spark,
):
    points = materialize_batches(
        create_df(
            spark, "a double, weight long", [(0.0, 8), (1.0, 1), (3.0, 1)]
        ).repartition(2, "a")
    )
    centroids = np.array(init_centroids(points, k=4, starts=2_000, seed=-1))[..., 0]
    assert (np.sort(centroids) == [0, 1, 3]).all()
    assert (centroids[:, 0] == 0).mean() == pytest.approx(0.8, abs=0.03)
    assert (centroids[centroids[:, 0] == 0, 1] == 3).mean() == pytest.approx(
        0.9, abs=0.03
    )


def test_partial_sums_from_many_tasks_are_merged_before_collect(spark, monkeypatch):
    monkeypatch.setattr("holdfast.operators.batches.MAX_COLLECTED_SUMS", 4)
    batches = materialize_batches(
        spark.range(7, numPartitions=9).selectExpr("id", "1 AS one")
    )
    assert list(sum_over(batches, lambda matrix: matrix.sum(axis=1))) == [21, 7]
