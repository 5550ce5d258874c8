"""Tests for feature scaling, encoding, train/test splitting and training data validation."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from holdfast.errors import InputError
from holdfast.operators.encoding import Features, fit_encoding
from holdfast.operators.scaling import fit_scaling
from holdfast.operators.splitting import allocate_holdout_sizes, stratified_split
from holdfast.operators.training import require_trainable
from holdfast.plans.media.customers import media_churn_by_plan, media_encoded_features
from holdfast.plans.subscription.customers import subscription_stratified_split
from tests.support import as_pandas, create_df, pairwise_auc, run_concurrently


def test_scaling_uses_population_stddev_and_handles_constant_and_extreme_features(
    spark,
):
    df = create_df(
        spark, "a int, b double, c double", [(1, 0.1, -1e300), (3, 0.1, 1e300)] * 21
    ).repartition(5)
    scaling = fit_scaling(df, ["a", "b", "c"])
    z_scores = as_pandas(
        scaling.standardize(df).select(scaling.columns).distinct().orderBy("z_a")
    )
    np.testing.assert_allclose(z_scores, [[-1, 0, -1], [1, 0, 1]])


def test_pooled_scaling_equals_scaling_all_rows(spark):
    df = create_df(
        spark, "a double, b double", [(float(a * a), 0.1) for a in range(30)]
    )
    pooled = fit_scaling(df.where("a < 50"), "ab").pooled_with(
        fit_scaling(df.where("a >= 50"), "ab")
    )
    squares = np.arange(30) ** 2
    assert pooled.means == pytest.approx([squares.mean(), 0.1])
    assert pooled.deviations == [pytest.approx(squares.std()), 0]


def test_encoding_matches_pandas_dummies_and_treats_unseen_levels_as_null(spark):
    schema = "n int, x string, y string, z string"
    rows = [
        (1, "b", "Set-top v2.1", None),
        (2, "a", "`q`", None),
        (3, "B", None, None),
        (4, None, "東", None),
    ]
    df = create_df(spark, schema, rows)
    encoding = fit_encoding(df, Features(("n",), ("x", "y", "z")))
    dummies = pd.get_dummies(as_pandas(df), columns=["x", "y", "z"], drop_first=True)
    assert encoding.names == list(dummies.columns)
    assert [row[0] for row in df.select(encoding.values).collect()] == dummies.astype(
        float
    ).values.tolist()
    np.testing.assert_equal(
        [row.features.toArray() for row in encoding.with_vector(df).collect()],
        dummies.values,
    )

    scoring_df = create_df(
        spark, schema, [(1, "new", "東", "new"), (1, None, "東", None)]
    )
    unseen, missing = scoring_df.select(
        encoding.values, encoding.count_unseen()
    ).collect()
    assert (unseen[0], unseen[1], missing[1]) == (missing[0], 2, 0)


def test_encoding_rejects_high_cardinality_column(spark):
    with pytest.raises(InputError, match="levels"):
        fit_encoding(spark.range(5_001), Features((), ("id",)))


def test_wide_encoding_is_sparse(spark):
    df = spark.range(6_000).selectExpr("id", "7 AS n")
    encoding = fit_encoding(df, Features(("n",), ("id",), max_levels=6_000))
    vector = encoding.with_vector(df.where("id = 1")).first().features
    assert (vector.size, list(vector.indices), list(vector.values)) == (
        6_000,
        [0, 1],
        [7, 1],
    )


def test_viewer_queries_tolerate_missing_optional_columns(spark, small_dir, tmp_path):
    viewers_df = spark.read.parquet(f"{small_dir}/viewers.parquet")
    viewers_df.drop("age", "subscription_type").write.parquet(
        f"{tmp_path}/viewers.parquet"
    )
    encoded = as_pandas(media_encoded_features(spark, str(tmp_path)))
    feature_names = encoded.groupby("feature_index").feature.first()
    assert list(feature_names.index) == list(range(len(feature_names)))
    assert feature_names[0] == "last_login_days"
    assert not feature_names.str.startswith("subscription_type").any()
    assert media_churn_by_plan(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({0: 80, 1: 20}, 0.25, {0: 20, 1: 5}),
        ({0: 2, 1: 2}, 0.25, {0: 1, 1: 0}),
        ({0: 2, 1: 7}, 0.25, {0: 1, 1: 2}),
        ({"a": 4, "b": 3, "c": 3}, 0.3, {"a": 1, "b": 1, "c": 1}),
        ({0: 100}, 0.07, {0: 7}),
        ({}, 0.25, {}),
    ],
)
def test_holdout_sizes_use_largest_remainder_method(sizes, share, quotas):
    assert allocate_holdout_sizes(sizes, share) == quotas


def test_split_is_exact_and_independent_of_id_order(spark, medium_dir):
    split = as_pandas(subscription_stratified_split(spark, medium_dir)).sort_values(
        "customer_id"
    )
    assert split.is_test.sum() == -(-len(split) // 4)
    assert (
        abs(split.label[split.is_test].sum() - split.is_test.sum() * split.label.mean())
        <= 0.5
    )
    assert pairwise_auc(range(len(split)), split.is_test) == pytest.approx(
        0.5, abs=0.05
    )


def test_split_depends_on_seed_but_not_partitioning(spark, many_partitions):
    input_df = spark.range(300).selectExpr("id", "int(id < 70) AS label")

    def make_holdout_task(df, seed):
        return lambda: {
            row.id
            for row in stratified_split(df, "label", "id", 0.25, seed).collect()
            if row.is_test
        }

    baseline, repartitioned, reseeded = run_concurrently(
        make_holdout_task(input_df, 42),
        make_holdout_task(input_df.repartition(7), 42),
        make_holdout_task(input_df, 1),
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize(
    ("labels", "message"),
    [([], "is empty"), ([0, 1, 1], "only 3 complete"), ([1] * 9, "only one class")],
)
def test_untrainable_input_is_rejected_with_reason(labels, message):
    with pytest.raises(InputError, match=message):
        require_trainable(Counter(labels), "the input")
