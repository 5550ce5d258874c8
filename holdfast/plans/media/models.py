"""Viewer churn prediction: inactivity baselines, logistic regression and random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators.encoding import fit_encoding
from holdfast.operators.forest import ForestSettings
from holdfast.operators.groups import ensure_groups, cross_join_settings, stack_numbers
from holdfast.operators.logistic import fit_logistic
from holdfast.operators.metrics import (
    approx_roc_auc,
    classification_report,
    predict_label,
    with_auc,
)
from holdfast.operators.rfm import inactivity_label
from holdfast.plans.churn import holdout_scores, train_churn_models
from holdfast.plans.media.customers import MEDIA, complete_viewers, labelled_viewers
from holdfast.runtime import materialize
from holdfast.sources.tables import load_table

LOGIN_THRESHOLDS = (14, 30, 60, 90)


def media_inactivity_rule_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report for the baseline rule "churned if inactive for more than N days"."""
    viewers = labelled_viewers(load_table(spark, data_dir, "viewers")).dropna(
        subset="last_login_days"
    )
    viewers_by_threshold = ensure_groups(
        cross_join_settings(viewers, "threshold_days", LOGIN_THRESHOLDS),
        "threshold_days",
        LOGIN_THRESHOLDS,
    )
    predicted = inactivity_label("last_login_days", col("threshold_days"))
    return classification_report(viewers_by_threshold, predicted, ["threshold_days"])


def approx_media_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the univariate ROC AUC of each numeric feature, to screen very large tables in one pass."""
    viewers = labelled_viewers(load_table(spark, data_dir, "viewers"))
    feature_values = stack_numbers(
        viewers, MEDIA.features.numeric, ["label"], "feature"
    )
    return approx_roc_auc(feature_values, "value", ["feature"])


def media_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all viewers with complete data and return in-sample churn probabilities."""
    customers = complete_viewers(load_table(spark, data_dir, "viewers"))
    model = fit_logistic(
        customers, fit_encoding(customers, MEDIA.features.present_in(customers))
    )
    predicted = predict_label().alias("predicted")
    return model.score(customers).select(
        "customer_id", "label", "churn_prob", predicted
    )


def _train_and_score_holdout(
    spark: SparkSession, data_dir: str, settings: ForestSettings
) -> DataFrame:
    holdout = MEDIA.hold_out(
        complete_viewers(load_table(spark, data_dir, "viewers")), settings.seed
    )
    return holdout_scores(train_churn_models(holdout, settings).score(holdout.test))


def media_model_comparison(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return both models' scores on the same holdout set, with each model's ROC AUC."""
    scores = with_auc(
        materialize(_train_and_score_holdout(spark, data_dir, settings)), "model"
    )
    predicted = predict_label().alias("predicted")
    return scores.select(
        "customer_id", "model", "label", "churn_prob", predicted, "auc"
    )


def media_model_class_report(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return both models' holdout precision, recall and F1, for comparison with the inactivity baselines."""
    return classification_report(
        _train_and_score_holdout(spark, data_dir, settings), predict_label(), ["model"]
    )
