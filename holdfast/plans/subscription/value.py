"""Subscriber lifetime value (CLV) and retention actions, using the peer group churn rate as the churn probability."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    row_number,
    when,
)

from holdfast.functions.numbers import is_finite
from holdfast.functions.value import MONTHS_PER_YEAR, expected_lifetime, lifetime_value
from holdfast.operators.groups import ensure_groups, cross_join_settings
from holdfast.operators.lookups import with_peer_churn_rate
from holdfast.operators.priority import (
    action_counts,
    priority_matrix,
    assign_value_tiers,
    with_actions,
)
from holdfast.operators.ranking import exact_median
from holdfast.plans.subscription.customers import with_label
from holdfast.sources.tables import load_table

PEER_GROUP_COLUMNS = ("contract", "internet_service", "payment_method", "tenure_years")
HORIZONS = (12, 24, 36, 60)


def _has_tenure_and_charges() -> Column:
    return is_finite("tenure") & is_finite("monthly_charges")


def compute_subscriber_clv(subscribers: DataFrame) -> DataFrame:
    """Compute ``churn_prob`` and ``clv``. Rows missing tenure or charges get nulls and do not affect peer rates."""
    labeled = with_label(subscribers).withColumns(
        {
            "label": when(_has_tenure_and_charges(), col("label")),
            "tenure_years": when(
                _has_tenure_and_charges(), floor(col("tenure") / MONTHS_PER_YEAR)
            ),
        }
    )
    return with_peer_churn_rate(labeled, PEER_GROUP_COLUMNS).select(
        "customer_id",
        "monthly_charges",
        "churn_prob",
        lifetime_value("monthly_charges").alias("clv"),
    )


def _load_subscriber_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_subscriber_clv(
        load_table(spark, data_dir, "subscribers").filter(_has_tenure_and_charges())
    )


def subscription_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's expected months and CLV; null rather than imputed if tenure or charges are missing."""
    clv_df = compute_subscriber_clv(load_table(spark, data_dir, "subscribers"))
    expected_months = expected_lifetime("churn_prob").alias("expected_months")
    return clv_df.select("customer_id", "churn_prob", expected_months, "clv")


def subscription_priority_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's value tier, risk tier and recommended action."""
    clv_df = _load_subscriber_clv(spark, data_dir).drop("monthly_charges")
    return priority_matrix(clv_df).rows.drop("clv_rank")


def subscription_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and total CLV per action, with and without treating zero churn probability as low risk.

    The results differ for valuable zero-risk customers, whom the standard tiers mark for monitoring, not a reward.
    """
    tiered = assign_value_tiers(_load_subscriber_clv(spark, data_dir), "clv").rows
    scenarios = cross_join_settings(tiered, "zero_is_low_risk", [False, True])
    counts = action_counts(
        with_actions(scenarios, col("zero_is_low_risk")), "zero_is_low_risk"
    )
    rank_window = Window.partitionBy("zero_is_low_risk").orderBy(
        desc("n_customers"), "action"
    )
    return counts.withColumn("size_rank", row_number().over(rank_window))


def subscription_clv_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, exact median and total CLV per planning horizon, plus the number of lifetimes capped by it."""
    clv_df = _load_subscriber_clv(spark, data_dir)
    horizon = col("horizon_months")
    clv_by_horizon = cross_join_settings(clv_df, "horizon_months", HORIZONS).withColumn(
        "clv", lifetime_value("monthly_charges", horizon_months=horizon)
    )
    totals = (
        ensure_groups(clv_by_horizon, "horizon_months", HORIZONS)
        .groupBy("horizon_months")
        .agg(
            count("clv").alias("n_customers"),
            count_if(col("churn_prob") <= MONTHS_PER_YEAR / horizon).alias("n_capped"),
            avg("clv").alias("clv_mean"),
            F.sum("clv").alias("clv_total"),
        )
    )
    medians = exact_median(
        clv_by_horizon, "clv", "customer_id", within="horizon_months"
    )
    return totals.join(medians, "horizon_months", "left").selectExpr(
        "horizon_months",
        "n_customers",
        "n_capped",
        "clv_mean",
        "median AS clv_median",
        "clv_total",
    )
