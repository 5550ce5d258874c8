"""Subscriber churn models: feature importance, calibration, cross-validation and batch scoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from holdfast.functions.value import NO_TIER, risk_tier
from holdfast.operators.encoding import fit_encoding
from holdfast.operators.forest import Forest, ForestSettings, fit_forest
from holdfast.operators.groups import union_all
from holdfast.operators.logistic import fit_logistic
from holdfast.operators.metrics import calibration, with_auc
from holdfast.operators.splitting import stratified_folds
from holdfast.operators.training import Holdout
from holdfast.plans.subscription.customers import SUBSCRIPTION, complete_subscribers
from holdfast.plans.subscription.updates import latest_updates
from holdfast.runtime import run_in_parallel, materialize, repartition_if_small
from holdfast.sources.outputs import Output
from holdfast.sources.tables import load_table

N_FOLDS = 4
# One forest is fitted per fold, so each uses a third of the default number of trees.
FOLD_FOREST_SETTINGS = ForestSettings(trees=100)


def _prepare_model_input(subscribers: DataFrame) -> DataFrame:
    return complete_subscribers(subscribers).select(
        "customer_id", "label", *SUBSCRIPTION.features.columns
    )


def fit_churn_forest(
    subscribers: DataFrame, settings: ForestSettings
) -> tuple[Forest, Holdout]:
    """Fit the same random forest as the retention job and return it with its holdout split."""
    holdout = SUBSCRIPTION.hold_out(_prepare_model_input(subscribers), settings.seed)
    return (
        fit_forest(
            holdout.training, holdout.encoding, settings, sizes=holdout.training_sizes
        ),
        holdout,
    )


def fit_on_all_subscribers(subscribers: DataFrame, settings: ForestSettings) -> Forest:
    """Fit a random forest on all complete subscribers, with no holdout, for scoring future records."""
    customers = _prepare_model_input(subscribers)
    return fit_forest(
        customers, fit_encoding(customers, SUBSCRIPTION.features), settings
    )


def subscription_churn_drivers(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank the encoded features by their importance in the random forest churn model."""
    forest, _ = fit_churn_forest(load_table(spark, data_dir, "subscribers"), settings)
    return forest.importances(spark)


def subscription_risk_calibration(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compare predicted and observed churn per risk tier on the holdout. Class weights inflate predictions."""
    forest, holdout = fit_churn_forest(
        load_table(spark, data_dir, "subscribers"), settings
    )
    predictions = forest.score(repartition_if_small(holdout.test, "customer_id"))
    return calibration(
        predictions, coalesce(risk_tier(), lit(NO_TIER)).alias("risk_tier")
    )


def subscription_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return each feature's effect on the log odds of churn."""
    customers = _prepare_model_input(load_table(spark, data_dir, "subscribers"))
    encoding = fit_encoding(customers, SUBSCRIPTION.features)
    return fit_logistic(customers, encoding).coefficients(spark)


def subscription_out_of_fold_scores(
    spark: SparkSession, data_dir: str, settings: ForestSettings = FOLD_FOREST_SETTINGS
) -> DataFrame:
    """Return each subscriber's out-of-fold churn probability and their fold's ROC AUC."""
    customers = _prepare_model_input(load_table(spark, data_dir, "subscribers"))
    with_folds = stratified_folds(
        customers, "label", "customer_id", N_FOLDS, settings.seed
    )
    encoding = fit_encoding(with_folds, SUBSCRIPTION.features)

    def score_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        return fit_forest(with_folds.filter(~in_fold), encoding, settings).score(
            with_folds.filter(in_fold)
        )

    fold_scores = run_in_parallel(
        spark, (partial(score_fold, fold) for fold in range(N_FOLDS))
    )
    scores = union_all(fold_scores).select("customer_id", "label", "fold", "churn_prob")
    return with_auc(materialize(scores), "fold", "fold_auc")


def subscription_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit and save a forest on all complete subscribers, then reload it to score the latest updates."""
    fitted_model = fit_on_all_subscribers(
        load_table(spark, data_dir, "subscribers"), settings
    )
    with Output(spark, output).publish() as version:
        fitted_model.save(spark, version.path("forest"))
    loaded_model = Forest.load(spark, version.path("forest"))

    latest_records = materialize(
        latest_updates(load_table(spark, data_dir, "subscriber_updates"))
    )
    updated_subscribers = complete_subscribers(
        repartition_if_small(latest_records, "customer_id")
    )
    n_unseen = loaded_model.encoding.count_unseen().alias("n_unseen")
    return loaded_model.score(updated_subscribers).select(
        "customer_id", "update_id", n_unseen, "churn_prob"
    )
