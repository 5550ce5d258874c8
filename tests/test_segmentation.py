"""Tests comparing segmentation with a multi-start k-means baseline on the full dataset."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from holdfast.operators.segmentation import Segmentation, fit_segmentation
from holdfast.plans.media.customers import MEDIA, media_segments
from holdfast.plans.retail.customers import (
    RETAIL,
    retail_segment_profile,
    retail_segments,
)
from holdfast.plans.subscription import sql
from holdfast.plans.subscription.customers import SUBSCRIPTION
from holdfast.plans.subscription.segments import (
    subscription_segment_count_sweep,
    subscription_segment_migration,
    subscription_segments,
)
from holdfast.sources.outputs import Output
from tests.support import (
    as_pandas,
    create_df,
    compute_min_kmeans_cost,
    assign_clusters,
    sql_as_pandas,
    standardize,
    run_concurrently,
)


def assert_valid_segments(pdf, feature_cols, value_col):
    points = standardize(pdf[feature_cols])
    segments = pdf.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    np.testing.assert_allclose(
        pdf.distance, np.linalg.norm(points - centroids[segments], axis=1), atol=1e-9
    )
    assert (assign_clusters(points, centroids) == segments).mean() >= 0.99
    assert (pdf.distance**2).sum() <= 1.05 * compute_min_kmeans_cost(points, 4)
    assert pdf.groupby("segment")[value_col].mean().round(9).is_monotonic_decreasing


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_each_business_has_four_compact_segments_ordered_by_value(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    results = run_concurrently(
        lambda: as_pandas(subscription_segments(spark, data_dir)),
        lambda: as_pandas(media_segments(spark, data_dir)),
        lambda: as_pandas(retail_segments(spark, data_dir)),
        lambda: as_pandas(retail_segment_profile(spark, data_dir))
        .set_index("segment")
        .sort_index(),
    )
    for business, pdf in zip((SUBSCRIPTION, MEDIA, RETAIL), results):
        assert_valid_segments(pdf, business.segment_features, business.segment_value)
    retail_by_segment = results[2].groupby("segment")
    profile = results[3]
    assert list(profile.n_customers) == list(retail_by_segment.size())
    np.testing.assert_allclose(profile.avg_monetary, retail_by_segment.monetary.mean())


def test_segmentation_handles_outlier_and_skew_regardless_of_partitioning(spark):
    points = np.vstack(
        [
            np.random.default_rng(0).lognormal(size=(20_000, 2)),
            [[1.0, 3.0]] * 10_000,
            [[1e6, 0.0]],
        ]
    )
    df = create_df(spark, "a double, b double", points.tolist())
    model, repartitioned_model = run_concurrently(
        lambda: fit_segmentation(df, "ab", "a"),
        lambda: fit_segmentation(df.repartition(3), "ab", "a"),
    )
    assignments = as_pandas(model.assign(df))
    assert_valid_segments(assignments, ["a", "b"], "a")
    assert list(assignments.a[assignments.segment == 0]) == [1e6]
    np.testing.assert_allclose(model.centres, repartitioned_model.centres, atol=1e-9)


def test_fits_four_segments_on_ten_features(spark):
    feature_cols = [f"x{i}" for i in range(10)]
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(50_000, 10))
        + rng.normal(scale=2, size=(4, 10))[rng.integers(4, size=50_000)]
    )
    df = create_df(
        spark, ", ".join(f"{name} double" for name in feature_cols), points.tolist()
    )
    assert_valid_segments(
        as_pandas(fit_segmentation(df, feature_cols, "x0").assign(df)),
        feature_cols,
        "x0",
    )


def test_fits_four_segments_with_outliers_of_different_magnitudes(spark):
    df = create_df(
        spark,
        "a double",
        [(value,) for value in [*np.linspace(0, 1, 500).tolist(), 1e4, 1e7, 1e10]],
    )
    assignments = as_pandas(fit_segmentation(df, "a", "a").assign(df))
    assert list(assignments.groupby("segment").size()) == [1, 1, 1, 500]


def test_fewer_than_k_distinct_points_yield_one_segment_per_point(spark):
    df = create_df(spark, "a int, b int", [(1, 5), (1, 5), (9, 5)])
    assignments = fit_segmentation(df, "ab", "a").assign(df).collect()
    assert [(row.segment, row.distance) for row in assignments] == [
        (1, 0),
        (1, 0),
        (0, 0),
    ]
    assert fit_segmentation(df.limit(0), "ab", "a").assign(df.limit(0)).collect() == []


def test_large_input_preserves_total_weight_in_few_partitions(spark):
    df = spark.range(3_000_000).selectExpr("id % 50 AS a")
    with mock.patch.object(
        KMeans, "fit", autospec=True, side_effect=KMeans.fit
    ) as fit_spy:
        fit_segmentation(df, "a", "a", k=2, starts=1)
    training_df = fit_spy.call_args.args[1]
    assert training_df.rdd.getNumPartitions() == 4
    assert training_df.groupBy().sum("_weight").first()[0] == 3_000_000


def test_sweep_accounts_for_all_rows_and_total_variance(spark, medium_dir):
    customers = sql_as_pandas(medium_dir, f"{sql.WITH_CLEANED} SELECT * FROM complete")
    features = customers[SUBSCRIPTION.segment_features]
    sweep = as_pandas(subscription_segment_count_sweep(spark, medium_dir)).sort_values(
        "segment"
    )
    assert sorted(sweep.k.unique()) == list(range(2, 9))
    for k, segments in sweep.groupby("k"):
        means = segments[list(SUBSCRIPTION.segment_averages)].to_numpy()
        between_ss = segments.n_customers @ np.square(
            (means - features.mean().values) / features.std(ddof=0).values
        )
        assert list(segments.segment) == list(range(k))
        assert segments.avg_total_charges.is_monotonic_decreasing
        assert segments.n_customers @ segments.churn_rate == pytest.approx(
            customers.label.sum()
        )
        assert segments.cost.sum() + between_ss.sum() == pytest.approx(
            4 * len(customers)
        )
        assert segments.cost.sum() <= 1.1 * compute_min_kmeans_cost(
            standardize(features), k
        )


def test_updates_are_assigned_to_nearest_saved_centroid(spark, odd_dir, tmp_path):
    migrations = as_pandas(
        subscription_segment_migration(spark, odd_dir, str(tmp_path))
    ).set_index("customer_id")
    saved_model = Segmentation.load(
        spark, Output(spark, tmp_path).current().path("segments.json")
    )

    def assign_segments(source):
        pdf = sql_as_pandas(
            odd_dir, f"{sql.WITH_CLEANED.replace('subscribers', source)} FROM complete"
        )
        points = saved_model.scaling.to_scores(
            pdf[SUBSCRIPTION.segment_features].to_numpy(dtype=float)
        )
        return pd.Series(
            assign_clusters(points, np.array(saved_model.centres)), pdf.customer_id
        )

    old_segments = assign_segments("subscribers")
    assert (
        migrations.new_segment.to_dict()
        == assign_segments(f"({sql.LATEST_UPDATES})").to_dict()
    )
    assert (
        migrations.old_segment.dropna().to_dict()
        == old_segments[old_segments.index.isin(migrations.index)].to_dict()
    )
    assert list(migrations.is_new) == list(~migrations.index.isin(old_segments.index))
