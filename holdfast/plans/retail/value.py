"""Retail customer lifetime value (CLV) and win-back prioritization."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from holdfast.functions.dates import days_interval
from holdfast.functions.value import (
    PRIORITIZE,
    expected_lifetime,
    lifetime_value,
    monthly_value,
)
from holdfast.operators.lookups import attach_scores, with_peer_churn_rate
from holdfast.operators.priority import (
    priority_matrix,
    round_for_ranking,
    assign_value_tiers,
)
from holdfast.operators.ranking import global_rank
from holdfast.operators.rfm import (
    compute_customer_totals,
    build_rfm_table,
    with_features_as_of,
    snapshot_date,
)
from holdfast.plans.retail.lines import load_purchases
from holdfast.runtime import run_in_parallel
from holdfast.sources.tables import export_csv

SPEND_TIERS = ("Low", "Mid", "High")
MIGRATION_DAYS = 90


def compute_customer_clv(
    purchases: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Build the customer table with ``clv``, using the churn rate per purchase frequency as ``churn_prob``."""
    customers = with_peer_churn_rate(
        build_rfm_table(purchases, ["frequency", *measures]), ["frequency"]
    )
    return customers.withColumn("clv", lifetime_value(monthly_value()))


def retail_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime value from their spend per month of tenure and churn probability."""
    return compute_customer_clv(load_purchases(spark, data_dir)).select(
        "customer_id",
        "churn_prob",
        monthly_value().alias("monthly_value"),
        expected_lifetime("churn_prob").alias("expected_months"),
        "clv",
    )


def retail_lapsed_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win-back list of lapsed customers, ranked by monthly spend."""
    lapsed_customers = build_rfm_table(load_purchases(spark, data_dir), []).filter(
        "label = 1"
    )
    customer_values = lapsed_customers.select(
        "customer_id",
        "recency",
        "tenure_days",
        "monetary",
        monthly_value().alias("monthly_value"),
    )
    return global_rank(
        customer_values,
        [round_for_ranking("monthly_value").desc(), "customer_id"],
        "winback_rank",
    ).rows


def retail_retention_offer_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank high-value, at-risk customers by CLV for retention offers and export them to ``output/offer_list``."""
    output_cols = ("customer_id", "country", "recency", "churn_prob", "clv")
    customer_clv = compute_customer_clv(
        load_purchases(spark, data_dir), ["country"]
    ).select(*output_cols)
    at_risk = (
        priority_matrix(customer_clv)
        .rows.filter(col("action") == PRIORITIZE)
        .select(*output_cols)
    )
    offers = global_rank(
        at_risk, [round_for_ranking("clv").desc(), "customer_id"], "offer_rank"
    ).rows
    export_csv(offers, output, "offer_list")
    return offers


def retail_value_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and churned customers for each transition between monthly value tiers over the last 90 days."""
    purchases = load_purchases(spark, data_dir)
    current_rfm = build_rfm_table(purchases, [])
    cutoff = snapshot_date(current_rfm, "last_purchase") - days_interval(MIGRATION_DAYS)
    previous_rfm = with_features_as_of(
        compute_customer_totals(purchases.filter(col("invoice_date") < cutoff), []),
        cutoff,
    )

    def assign_tiers(
        customers: DataFrame, tier_col: str, *extra_cols: str
    ) -> DataFrame:
        customer_values = customers.select(
            "customer_id", *extra_cols, monthly_value().alias("value")
        )
        tiers = assign_value_tiers(customer_values, "value", labels=SPEND_TIERS).rows
        return tiers.select(
            "customer_id", *extra_cols, col("value_tier").alias(tier_col)
        )

    current_tiers, previous_tiers = run_in_parallel(
        spark,
        [
            partial(assign_tiers, current_rfm, "to_tier", "label"),
            partial(assign_tiers, previous_rfm, "from_tier"),
        ],
    )
    transitions = attach_scores(current_tiers, previous_tiers).fillna(
        {"from_tier": "New"}
    )
    return transitions.groupBy("from_tier", "to_tier").agg(
        count("*").alias("n_customers"), F.sum("label").alias("n_churned")
    )
