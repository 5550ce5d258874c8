"""Cross-business summaries and data checks computed directly from the raw inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, when

from holdfast.functions.numbers import finite_or_null, total
from holdfast.operators.groups import ensure_groups, union_all
from holdfast.operators.ranking import exact_median
from holdfast.operators.rfm import build_rfm_table
from holdfast.operators.training import build_trainability_report
from holdfast.plans.experiment import recipients as experiment
from holdfast.plans.media import customers as media
from holdfast.plans.retail.customers import HAS_ORDERS, RETAIL
from holdfast.plans.retail.lines import load_purchases
from holdfast.plans.subscription import customers as subscription
from holdfast.sources.reports import BUSINESSES
from holdfast.sources.tables import load_table

DATASETS = (*BUSINESSES, "uplift_control", "uplift_treated")


def cross_domain_churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's customer count, churn rate and monthly value (total, lost to churn and median)."""
    businesses = [
        (
            subscription.SUBSCRIPTION,
            subscription.with_label(load_table(spark, data_dir, "subscribers")),
        ),
        (media.MEDIA, media.labelled_viewers(load_table(spark, data_dir, "viewers"))),
        (RETAIL, build_rfm_table(load_purchases(spark, data_dir), [])),
    ]
    customer_dfs = [
        df.select(
            lit(business.name).alias("business"),
            col("customer_id").cast("string"),
            "label",
            finite_or_null(business.monthly_value()).alias("value"),
        )
        for business, df in businesses
    ]
    customers = union_all(customer_dfs)
    totals = (
        ensure_groups(customers, "business", BUSINESSES)
        .groupBy("business")
        .agg(
            count("label").alias("n_customers"),
            avg("label").alias("churn_rate"),
            total("value").alias("value_total"),
            total(when(col("label") == 1, col("value"))).alias("value_lost"),
        )
    )
    medians = exact_median(customers, "value", "customer_id", within="business")
    return totals.join(
        medians.withColumnRenamed("median", "value_median"), "business", "left"
    )


def model_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each business and experiment arm has both classes and enough complete rows for training."""

    def to_check_input(
        name: Column | str, df: DataFrame, is_usable: Column, label_col: str = "label"
    ) -> DataFrame:
        return df.select(
            lit(name).alias("dataset"),
            is_usable.alias("usable"),
            col(label_col).alias("label"),
        )

    subscribers = subscription.with_label(load_table(spark, data_dir, "subscribers"))
    viewers = media.with_status(load_table(spark, data_dir, "viewers"))
    arm = when(col("treatment") == 1, "uplift_treated").otherwise("uplift_control")
    datasets = [
        to_check_input("subscription", subscribers, subscription.is_complete()),
        to_check_input("media", viewers, col("status") == "ok"),
        to_check_input(
            "retail",
            build_rfm_table(load_purchases(spark, data_dir), ["frequency"]),
            expr(HAS_ORDERS),
        ),
        to_check_input(
            arm,
            experiment.load_recipients(spark, data_dir),
            experiment.is_complete(),
            "conversion",
        ),
    ]
    return build_trainability_report(
        ensure_groups(union_all(datasets), "dataset", DATASETS), "dataset"
    )
