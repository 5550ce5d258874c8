"""Test logistic regression against a Newton's method reference, and random forest accuracy on held-out data."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor

from holdfast.errors import InputError
from holdfast.operators.encoding import Encoding
from holdfast.operators.forest import Forest, ForestSettings, fit_forest
from holdfast.operators.logistic import fit_logistic
from holdfast.plans.experiment.job import (
    uplift_best_mail_per_customer,
    uplift_decile_lift,
    uplift_mailing_list,
)
from holdfast.plans.media import models as media
from holdfast.plans.media import sql as media_sql
from holdfast.plans.media.customers import MEDIA
from holdfast.plans.retail import sql as retail_sql
from holdfast.plans.retail.models import retail_out_of_time_churn_model
from holdfast.plans.subscription import models as subscription
from holdfast.plans.subscription import sql as subscription_sql
from holdfast.plans.subscription.customers import CATEGORICAL_COLUMNS, SUBSCRIPTION
from tests.support import (
    SMALL_FOREST,
    SMALL_JOB,
    as_pandas,
    pairwise_auc,
    sql_as_pandas,
    table,
    run_concurrently,
)


class ReferenceLogisticRegression:
    """L2-regularized logistic regression with balanced class weights, solved by Newton's method."""

    def __init__(self, rows, features):
        matrix = pd.get_dummies(
            rows[features.columns], columns=list(features.categorical), drop_first=True
        )
        self.names = [*matrix.columns, "(intercept)"]
        self.x = np.c_[matrix.to_numpy(dtype=float), np.ones(len(rows))]
        self.y = rows.label.to_numpy()
        self.weights = 0.5 / np.where(self.y, self.y.mean(), 1 - self.y.mean())
        penalty = np.diag([1.0] * matrix.shape[1] + [0.0])
        self.best = np.zeros(len(self.names))
        for _ in range(15):
            self.scores = 1 / (1 + np.exp(-self.x @ self.best))
            gradient = (
                self.x.T @ (self.weights * (self.scores - self.y)) + penalty @ self.best
            )
            hessian = (
                self.x.T * self.weights * self.scores * (1 - self.scores)
            ) @ self.x + penalty
            self.best -= np.linalg.solve(hessian, gradient)

    def objective(self, coefficients):
        margins = self.x @ coefficients
        return (
            self.weights @ (np.logaddexp(0, margins) - self.y * margins)
            + np.square(coefficients[:-1]).sum() / 2
        )


def load_complete_subscribers(data_dir):
    return sql_as_pandas(data_dir, f"{subscription_sql.WITH_CLEANED} FROM complete")


def test_logistic_scores_match_reference(spark, medium_dir):
    viewers = sql_as_pandas(
        medium_dir,
        f"{media_sql.WITH_LABELLED} FROM labelled WHERE {media_sql.HAS_FEATURES}",
    )
    scored = as_pandas(media.media_logistic_scores(spark, medium_dir)).set_index(
        "customer_id"
    )
    assert len(scored) == len(viewers)
    expected = ReferenceLogisticRegression(viewers, MEDIA.features).scores
    np.testing.assert_allclose(
        scored.churn_prob[viewers.customer_id], expected, atol=1e-6
    )
    assert scored.predicted.eq(scored.churn_prob > 0.5).all()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_logistic_coefficients_minimize_objective(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    reference = ReferenceLogisticRegression(
        load_complete_subscribers(data_dir), SUBSCRIPTION.features
    )
    actual = as_pandas(subscription.subscription_logistic_coefficients(spark, data_dir))
    assert list(actual.feature) == reference.names
    assert reference.objective(
        actual.coefficient.to_numpy()
    ) <= 1.0001 * reference.objective(reference.best)


def test_logistic_fit_rejects_single_class_input(spark):
    with pytest.raises(InputError, match="one class"):
        fit_logistic(
            spark.range(9).selectExpr("id", "1 AS label"),
            Encoding(["id"], {}),
            key="id",
        )


def test_forest_estimates_minority_class_rates_regardless_of_partitioning_or_reload(
    spark, tmp_path
):
    # The positive rate is 5% where x is 0 and 20% where x is 1.
    df = spark.range(12_000).selectExpr(
        "id", "id % 2 AS x", "int(id div 2 % if(id % 2 = 0, 20, 5) = 0) AS label"
    )
    encoding = Encoding(["x"], {})
    settings = ForestSettings(trees=21)
    unweighted, repartitioned, balanced = run_concurrently(
        lambda: fit_forest(df, encoding, settings, key="id", balanced=False),
        lambda: fit_forest(
            df.repartition(5), encoding, settings, key="id", balanced=False
        ),
        lambda: fit_forest(df, encoding, settings, key="id"),
    )
    unweighted.save(spark, f"{tmp_path}/forest")

    def get_scores(forest):
        return [row.churn_prob for row in forest.score(df.where("id < 2")).collect()]

    assert unweighted.model.getNumTrees == 21
    assert get_scores(unweighted) == pytest.approx([0.05, 0.2], abs=0.01)
    assert (
        get_scores(unweighted)
        == get_scores(repartitioned)
        == get_scores(Forest.load(spark, f"{tmp_path}/forest"))
    )
    assert get_scores(balanced) == pytest.approx([0.35 / 1.3, 1.4 / 2.2], abs=0.02)


@pytest.mark.parametrize("n_rows", [300, 250_000])
def test_forest_fits_once_on_all_rows_with_same_hyperparameters_across_sizes(
    spark, n_rows
):
    df = spark.range(n_rows).selectExpr("id", "int(id % 4 = 0) AS label")
    with mock.patch.object(RandomForestRegressor, "fit", autospec=True) as mock_fit:
        fit_forest(df, Encoding(["id"], {}), key="id")
    [((estimator, train_df), _)] = mock_fit.call_args_list
    assert train_df.select("features").distinct().count() == n_rows
    params = (
        estimator.getNumTrees(),
        estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(),
    )
    assert (*params, estimator.getSubsamplingRate(), estimator.getBootstrap()) == (
        300,
        8,
        10,
        1.0,
        True,
    )


def test_large_forest_fit_sorts_input_and_disables_node_id_cache(spark):
    df = spark.range(500_000).selectExpr(
        "id", "id % 2 AS x", "int(id % 4 = 0) AS label"
    )
    with mock.patch.object(RandomForestRegressor, "fit", autospec=True) as mock_fit:
        fit_forest(df, Encoding(["id", "x"], {}), key="id")
    estimator, train_df = mock_fit.call_args.args
    assert not estimator.getCacheNodeIds()
    assert {row.features[1] for row in train_df.take(100)} == {0}
    assert train_df.select("features").distinct().count() == 500_000


def test_large_forest_fit_trains_each_tree_batch_on_all_rows(spark):
    df = spark.range(500_000).selectExpr("id", "int(id % 4 = 0) AS label")
    with mock.patch.object(RandomForestRegressor, "fit", autospec=True) as mock_fit:
        fit_forest(df, Encoding(["id"], {}), key="id")
    estimators, train_dfs = zip(*(call.args for call in mock_fit.call_args_list))
    assert [estimator.getNumTrees() for estimator in estimators] == [100, 100, 100]
    assert len({estimator.getSeed() for estimator in estimators}) == 3
    params = {
        (e.getMaxDepth(), e.getMinInstancesPerNode(), e.getSubsamplingRate())
        for e in estimators
    }
    assert params == {(8, 10, 1.0)} and all(
        estimator.getBootstrap() for estimator in estimators
    )
    assert [train_df.count() for train_df in train_dfs] == [500_000] * 3


def test_uneven_batches_weight_trees_equally_regardless_of_partitioning_or_reload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("holdfast.operators.forest.MANY_ROWS", 100)
    monkeypatch.setattr("holdfast.operators.forest.TREES_PER_BATCH", 3)
    df = spark.range(900).selectExpr(
        "id", "id % 7 AS x", "id % 3 AS y", "int(id % 7 + id % 3 > id % 11) AS label"
    )
    encoding = Encoding(["x", "y"], {})
    settings = ForestSettings(trees=5, depth=3, partitions=2)
    forest, repartitioned = run_concurrently(
        lambda: fit_forest(df, encoding, settings, key="id"),
        lambda: fit_forest(df.repartition(5), encoding, settings, key="id"),
    )
    forest.save(spark, f"{tmp_path}/forest")
    scored, *others = (
        sorted(model.score(df.where("id < 7")).collect())
        for model in (forest, repartitioned, Forest.load(spark, f"{tmp_path}/forest"))
    )
    trees = [tree for batch in forest.batches for tree in batch.trees]
    assert len(trees) == 5 and others == [scored, scored]
    for row in scored:
        assert row.churn_prob == pytest.approx(
            np.mean([tree.predict(Vectors.dense(row.x, row.y)) for tree in trees])
        )
    importances = [
        row.importance for row in sorted(forest.importances(spark).collect())
    ]
    assert importances == pytest.approx(
        np.mean([tree.featureImportances.toArray() for tree in trees], axis=0)
    )


def test_both_models_are_evaluated_on_same_test_set(spark, medium_dir):
    predictions, report = run_concurrently(
        lambda: as_pandas(
            media.media_model_comparison(spark, medium_dir, SMALL_FOREST)
        ),
        lambda: as_pandas(
            media.media_model_class_report(spark, medium_dir, SMALL_FOREST)
        ),
    )
    assert predictions.groupby("customer_id").model.nunique().eq(2).all()
    for model, df in predictions.groupby("model"):
        assert df.auc.unique() == pytest.approx([pairwise_auc(df.churn_prob, df.label)])
        assert df.auc.min() > 0.7
        churn_metrics = report.set_index(["model", "entry"]).loc[model, "1"]
        assert churn_metrics.precision == pytest.approx(
            df.label[df.predicted == 1].mean()
        )
        assert churn_metrics.recall == pytest.approx(df.predicted[df.label == 1].mean())


def test_importances_cover_every_encoded_feature(spark, medium_dir):
    ranked = as_pandas(
        subscription.subscription_churn_drivers(spark, medium_dir)
    ).sort_values("driver_rank")
    assert set(ranked.feature) == set(
        ReferenceLogisticRegression(
            load_complete_subscribers(medium_dir), SUBSCRIPTION.features
        ).names[:-1]
    )
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.importance.is_monotonic_decreasing
    assert "tenure" in list(ranked.feature[:5])
    assert "gender_Male" not in list(ranked.feature[:5])


def test_observed_churn_increases_with_risk_tier(spark, medium_dir):
    tiers = as_pandas(
        subscription.subscription_risk_calibration(spark, medium_dir, SMALL_FOREST)
    )
    tiers = tiers.set_index("risk_tier")
    assert tiers.n_customers.sum() == -(
        -len(load_complete_subscribers(medium_dir)) // 4
    )
    assert (
        tiers.mean_prob["Low Risk"]
        <= 0.3
        < tiers.mean_prob["Medium Risk"]
        <= 0.6
        < tiers.mean_prob["High Risk"]
    )
    assert tiers.observed_rate["High Risk"] >= tiers.observed_rate["Low Risk"] + 0.2


def test_out_of_fold_scores_are_predictive_without_label_leakage(
    spark, medium_dir, odd_dir
):
    scored, scored_noise = run_concurrently(
        lambda: as_pandas(
            subscription.subscription_out_of_fold_scores(
                spark, medium_dir, SMALL_FOREST
            )
        ),
        lambda: as_pandas(
            subscription.subscription_out_of_fold_scores(spark, odd_dir, SMALL_FOREST)
        ),
    )
    assert set(scored.customer_id) == set(
        load_complete_subscribers(medium_dir).customer_id
    )
    assert np.ptp(pd.crosstab(scored.label, scored.fold).to_numpy(), axis=1).max() <= 1
    for _, fold in scored.groupby("fold"):
        assert fold.fold_auc.unique() == pytest.approx(
            [pairwise_auc(fold.churn_prob, fold.label)]
        )
    assert scored.fold_auc.between(0.7, 0.93).all()
    # The labels in odd_dir are random, so a high AUC would indicate label leakage.
    assert pairwise_auc(scored_noise.churn_prob, scored_noise.label) < 0.7


def test_saved_forest_scores_updates_with_unseen_categories(spark, medium_dir):
    scored = as_pandas(
        subscription.subscription_saved_model_scoring(
            spark, medium_dir, settings=SMALL_FOREST
        )
    )
    latest_updates_query = (
        f"FROM ({subscription_sql.LATEST_UPDATES}) WHERE {subscription_sql.IS_COMPLETE}"
    )
    updates = sql_as_pandas(medium_dir, latest_updates_query).merge(
        scored, "outer", ["customer_id", "update_id"]
    )
    subscribers = load_complete_subscribers(medium_dir)
    n_unseen = sum(
        updates[name].notna() & ~updates[name].isin(subscribers[name])
        for name in CATEGORICAL_COLUMNS
    )
    assert len(updates) == len(scored)
    assert n_unseen.any() and updates.n_unseen.eq(n_unseen).all()
    assert pairwise_auc(updates.churn_prob, updates.churn == "Yes") > 0.7


def test_out_of_time_model_scores_the_last_cutoff_without_leakage(spark, medium_dir):
    scored = as_pandas(retail_out_of_time_churn_model(spark, medium_dir, SMALL_FOREST))
    labelled = sql_as_pandas(medium_dir, retail_sql.FORWARD_CHURN_LABELS).query(
        "cutoff == cutoff.max()"
    )
    assert len(scored.merge(labelled)) == len(scored) == len(labelled)
    assert scored.auc.unique() == pytest.approx(
        [pairwise_auc(scored.churn_prob, scored.label)]
    )
    assert 0.7 < scored.auc[0] < 0.93


def test_mailing_list_and_deciles_follow_the_same_uplift_ranking(
    spark, medium_dir, tmp_path
):
    ranked, deciles = run_concurrently(
        lambda: as_pandas(
            uplift_mailing_list(spark, medium_dir, str(tmp_path), SMALL_JOB)
        ),
        lambda: as_pandas(
            uplift_decile_lift(spark, medium_dir, SMALL_FOREST)
        ).sort_values("decile"),
    )
    ranked = ranked.merge(table(medium_dir, "campaign_recipients"))
    ranked = ranked.sort_values(["uplift_score", "unit_id"], ascending=[False, True])
    assert list(ranked.uplift_rank) == list(range(1, len(ranked) + 1))
    assert ranked.selected.eq(ranked.uplift_rank <= len(ranked) // 5).all()
    assert ranked.is_test.sum() == -(-len(ranked) * 3 // 10)
    assert ranked.womens[ranked.selected].mean() > ranked.womens.mean()
    exported = spark.read.csv(f"{tmp_path}/mailing_list", header=True)
    assert sorted(int(row.unit_id) for row in exported.collect()) == sorted(
        ranked.unit_id[ranked.selected]
    )

    test_df = ranked[ranked.is_test]
    test_df = test_df.assign(decile=pd.qcut(range(len(test_df)), 10, labels=False))
    rates = (
        test_df.groupby(["decile", test_df.segment != "No E-Mail"])
        .conversion.mean()
        .unstack()
    )
    np.testing.assert_allclose(deciles.lift, rates[True] - rates[False])
    np.testing.assert_allclose(
        deciles.mean_uplift_score, test_df.groupby("decile").uplift_score.mean()
    )


def test_best_treatment_arm_reflects_purchase_history(spark, medium_dir):
    scored = as_pandas(uplift_best_mail_per_customer(spark, medium_dir))
    recipients = table(medium_dir, "campaign_recipients")
    probs = scored[["p_none", "p_mens", "p_womens"]].set_axis(
        ["No E-Mail", "Mens E-Mail", "Womens E-Mail"], axis=1
    )
    assert scored.best_arm.eq(probs.idxmax(axis=1)).all()
    assert (
        probs.mean() - recipients.groupby("segment").conversion.mean()
    ).abs().max() < 0.05
    womens_arm_share = (
        scored.best_arm.eq("Womens E-Mail")
        .groupby(scored.merge(recipients, "left").womens)
        .mean()
    )
    assert womens_arm_share[1] > womens_arm_share[0]
