"""Viewer lifetime value (CLV) and retention actions, using the peer group churn rate as the churn probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from holdfast.functions.numbers import is_finite
from holdfast.functions.value import NO_TIER, action_cohort, lifetime_value
from holdfast.operators.lookups import with_peer_churn_rate
from holdfast.operators.priority import action_counts, priority_matrix
from holdfast.plans.analysis import SCORED_TABLE
from holdfast.plans.media.customers import PLAN_COL, labelled_viewers
from holdfast.sources.tables import export_csv, load_table, read_scored

PEER_GROUP_COLUMNS = (PLAN_COL, "last_login_days")
EXPORT_COLUMNS = (
    "customer_id",
    "age",
    "region",
    "device",
    "favorite_genre",
    "churned",
    "monthly_fee",
)


def compute_viewer_clv(viewers: DataFrame) -> DataFrame:
    """Return labelled viewers that have a finite monthly fee, with ``churn_prob`` and ``clv`` added."""
    valid_viewers = labelled_viewers(viewers).filter(is_finite("monthly_fee"))
    return with_peer_churn_rate(valid_viewers, PEER_GROUP_COLUMNS).withColumn(
        "clv", lifetime_value("monthly_fee")
    )


def media_priority_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action cohort, viewer count and total CLV for each combination of CLV tier and risk tier."""
    viewer_clv = compute_viewer_clv(load_table(spark, data_dir, "viewers")).select(
        "customer_id", "churn_prob", "clv"
    )
    return action_counts(
        priority_matrix(viewer_clv).rows, "clv_tier", "risk_tier"
    ).select(
        "clv_tier",
        coalesce("risk_tier", lit(NO_TIER)).alias("risk_tier"),
        action_cohort().alias("cohort"),
        "n_customers",
        "clv_total",
    )


def scored_customers_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export scored viewers as CSV to ``output/scored_customers`` and return the rows read back from the files."""
    scored = compute_viewer_clv(load_table(spark, data_dir, "viewers")).select(
        *EXPORT_COLUMNS, "churn_prob", "clv"
    )
    return read_scored(spark, export_csv(scored, output, SCORED_TABLE), scored.schema)
