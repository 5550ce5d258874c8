"""The retail RFM (recency, frequency, monetary) table and the reports derived directly from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from holdfast.functions.numbers import ratio_or_zero, total
from holdfast.functions.value import monthly_value
from holdfast.operators.encoding import Features
from holdfast.operators.groups import collapse_rare, rank_groups, rate_by_top_groups
from holdfast.operators.ranking import global_rank
from holdfast.operators.rfm import build_rfm_table
from holdfast.operators.segmentation import segment_profile
from holdfast.plans.churn import BusinessConfig
from holdfast.plans.retail.lines import load_purchases

RFM_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "first_purchase",
    "product_diversity",
    "country",
    "tenure_days",
    "avg_order_value",
    "label",
)
TOP_PERCENTS = (1, 10, 20, 50, 100)
# Customers with no invoice number on any line have no average order value and cannot be modelled.
HAS_ORDERS = "frequency > 0"

# Recency defines the label, so it is excluded from the features. Tenure still equals recency for one-time buyers,
# and this target leakage inflates model metrics. The out-of-time model is not affected.
RETAIL = BusinessConfig(
    name="retail",
    title="Retail customers",
    features=Features(
        numeric=(
            "frequency",
            "monetary",
            "avg_order_value",
            "product_diversity",
            "tenure_days",
        ),
        categorical=("country",),
    ),
    segment_averages={
        "avg_recency_days": "recency",
        "avg_frequency": "frequency",
        "avg_monetary": "monetary",
    },
    segment_value="monetary",
    monthly_value=monthly_value,
)


def prepare_model_input(customers: DataFrame) -> DataFrame:
    """Filter to customers with orders and collapse rare countries into one category for the churn model."""
    return collapse_rare(customers.filter(HAS_ORDERS), "country")


def retail_rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, spend, tenure, product diversity, country and churn label."""
    return build_rfm_table(load_purchases(spark, data_dir)).select(*RFM_COLUMNS)


def retail_churn_by_top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five largest country groups by descending churn rate. Rare countries are grouped as ``Other``."""
    customers = collapse_rare(
        build_rfm_table(load_purchases(spark, data_dir), ["country"]), "country"
    )
    country_rates = rate_by_top_groups(customers, "country").drop("n_churned")
    return rank_groups(country_rates, "churn_rate", "country", "rate_rank")


def retail_rfm_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rank and tertile for recency, frequency and spend. Tier 3 is best."""
    customers = build_rfm_table(load_purchases(spark, data_dir), ["frequency"])
    customers = customers.select("customer_id", "recency", "frequency", "spend")
    sort_orders = {"r": desc("recency"), "f": asc("frequency"), "m": asc("spend")}
    tiers = []
    for metric, sort_order in sort_orders.items():
        ranking = global_rank(customers, [sort_order, "customer_id"], f"{metric}_rank")
        customers = ranking.rows
        tiers.append(ranking.tier().alias(f"{metric}_tier"))
    return customers.select("customer_id", "r_rank", "f_rank", "m_rank", *tiers)


def retail_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and churn counts for the top N% of customers by spend, for each N in ``TOP_PERCENTS``."""
    customers = build_rfm_table(load_purchases(spark, data_dir), []).select(
        "customer_id", "spend", "label"
    )
    spend_ranking = global_rank(customers, [desc("spend"), "customer_id"])

    def aggregate_top_percent(percent: int) -> Column:
        is_top_spender = spend_ranking.top(percent / 100)
        spend = when(is_top_spender, col("spend"))
        return struct(
            lit(percent).alias("top_percent"),
            count_if(is_top_spender).alias("n_customers"),
            total(spend).alias("revenue"),
            ratio_or_zero(total(spend), total("spend")).alias("revenue_share"),
            F.min(spend).cast("double").alias("min_spend"),
            count_if(is_top_spender & (col("label") == 1)).alias("n_churned"),
        )

    groups = spend_ranking.rows.agg(
        array(*map(aggregate_top_percent, TOP_PERCENTS)).alias("groups")
    )
    return groups.select(inline("groups"))


def _load_segmentation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rfm_table(load_purchases(spark, data_dir), ["frequency"]).filter(
        HAS_ORDERS
    )


def retail_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four segments. Segment 0 has the highest spend and may be a single wholesaler."""
    return RETAIL.segment_table(_load_segmentation_input(spark, data_dir))


def retail_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, churn rate and mean recency, frequency and spend."""
    customers = _load_segmentation_input(spark, data_dir)
    return segment_profile(
        RETAIL.fit_segments(customers).assign(customers), RETAIL.segment_averages
    )
