"""Retail churn modelling: label leakage detection, forward-looking labels and out-of-time validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from holdfast.functions.columns import count_true
from holdfast.functions.dates import days_interval
from holdfast.operators.encoding import Encoding
from holdfast.operators.forest import ForestSettings, fit_forest
from holdfast.operators.groups import ensure_groups
from holdfast.operators.metrics import roc_auc, with_auc
from holdfast.operators.rfm import (
    DISTINCT_COUNTS,
    build_rfm_table,
    with_features_as_of,
    snapshot_date,
    totals_before_each_period,
)
from holdfast.plans.retail.lines import load_purchases
from holdfast.runtime import materialize, repartition_if_small

BEHAVIOUR_FEATURES = (
    "recency",
    "tenure_days",
    "frequency",
    "product_diversity",
    "monetary",
)
LOOKAHEAD_DAYS = 90


def retail_label_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact ROC AUC against the inactivity label; values near 0 or 1 indicate leakage."""
    customers = build_rfm_table(load_purchases(spark, data_dir), list(DISTINCT_COUNTS))
    with_exact_spend = customers.withColumn("monetary", col("spend"))
    feature_values = with_exact_spend.unpivot(
        "label", list(BEHAVIOUR_FEATURES), "feature", "value"
    )
    return roc_auc(
        ensure_groups(feature_values, "feature", BEHAVIOUR_FEATURES),
        "value",
        ["feature"],
    )


def build_forward_labels(
    purchases: DataFrame, cutoffs: int, lookahead_days: int = LOOKAHEAD_DAYS
) -> DataFrame:
    """Build customer features as of each ``cutoff``, labelled 1 if no purchase follows in the lookahead window.

    Cutoffs are one window apart, ending one window before the snapshot date; ``period`` numbers them from 1.
    """
    origin = snapshot_date(purchases) - days_interval(lookahead_days * (cutoffs + 1))
    cutoff_times = [
        origin + days_interval(lookahead_days * period)
        for period in range(1, cutoffs + 1)
    ]

    def count_cutoffs_reached(timestamp: Column) -> Column:
        return count_true(timestamp >= cutoff for cutoff in cutoff_times)

    totals = totals_before_each_period(purchases, count_cutoffs_reached, lit(cutoffs))
    cutoff_totals = totals.withColumn(
        "cutoff", origin + days_interval(col("period") * lookahead_days)
    )
    return with_features_as_of(cutoff_totals, col("cutoff")).withColumn(
        "label", expr("int(NOT buys_in_period)")
    )


def retail_forward_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a leakage-free training table at four cutoffs, with prior features and labels from the next 90 days."""
    labelled = build_forward_labels(load_purchases(spark, data_dir), cutoffs=4)
    return labelled.select("customer_id", "cutoff", *BEHAVIOUR_FEATURES, "label")


def retail_out_of_time_churn_model(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on the cutoff 180 days before the snapshot and score the one 90 days before, to mirror production use."""
    labelled = build_forward_labels(load_purchases(spark, data_dir), cutoffs=2)
    model_input = materialize(
        labelled.select("customer_id", "period", *BEHAVIOUR_FEATURES, "label")
    )
    forest = fit_forest(
        model_input.filter("period = 1"),
        Encoding(list(BEHAVIOUR_FEATURES), {}),
        settings,
    )
    test_set = repartition_if_small(model_input.filter("period = 2"), "customer_id")
    predictions = with_auc(materialize(forest.score(test_set)), "period")
    return predictions.select(
        "customer_id", "recency", "frequency", "label", "churn_prob", "auc"
    )
