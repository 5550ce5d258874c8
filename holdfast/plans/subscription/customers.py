"""Subscriber data cleaning and descriptive churn statistics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from holdfast.functions.columns import all_of, first_match
from holdfast.functions.labels import binary_label, count_flags
from holdfast.functions.numbers import coerce_numeric, finite_or_null, is_finite, total
from holdfast.operators.encoding import Features
from holdfast.operators.groups import (
    churn_aggregates,
    fill_missing_level,
    rank_groups,
    stack_levels,
)
from holdfast.operators.splitting import stratified_split
from holdfast.plans.churn import BusinessConfig
from holdfast.sources.tables import load_table

# Services included in service_count. The internet connection itself is excluded.
SERVICE_COLUMNS = (
    "phone_service",
    "multiple_lines",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
CATEGORICAL_COLUMNS = (
    "gender",
    "partner",
    "dependents",
    "internet_service",
    "contract",
    "paperless_billing",
    "payment_method",
    *SERVICE_COLUMNS,
)
RAW_NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges")

SUBSCRIPTION = BusinessConfig(
    name="subscription",
    title="Subscription customers",
    features=Features(
        (*RAW_NUMERIC_COLUMNS, "total_charges", "service_count"), CATEGORICAL_COLUMNS
    ),
    segment_averages={
        "avg_tenure": "tenure",
        "avg_service_count": "service_count",
        "avg_monthly_charges": "monthly_charges",
        "avg_total_charges": "total_charges",
    },
    segment_value="total_charges",
    monthly_value=partial(col, "monthly_charges"),
)


def with_label(subscribers: DataFrame) -> DataFrame:
    """Add ``label``: 1 if churn is exactly ``Yes``."""
    return subscribers.withColumn("label", binary_label("churn"))


def clean_subscribers(subscribers: DataFrame) -> DataFrame:
    """Add ``label`` and ``service_count``, and cast ``total_charges`` to a numeric type.

    Unparseable totals, such as blanks for customers who were never billed, are filled with 0 and flagged
    in ``total_was_filled``.
    """
    parsed_total = coerce_numeric("total_charges", fill=None)
    return with_label(subscribers).withColumns(
        {
            "total_was_filled": parsed_total.isNull(),
            "total_charges": coalesce(parsed_total, lit(0.0)),
            "service_count": count_flags(SERVICE_COLUMNS),
        }
    )


def _completeness_checks() -> dict[str, Column]:
    numeric_checks = {
        f"missing_{name}": is_finite(name) for name in RAW_NUMERIC_COLUMNS
    }
    return {"missing_customer_id": col("customer_id").isNotNull(), **numeric_checks}


def is_complete() -> Column:
    """Return whether the row has a customer ID and finite values in the numeric columns that are not imputed."""
    return all_of(_completeness_checks().values())


def complete_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the subscribers that pass the completeness checks, cleaned for modelling."""
    return clean_subscribers(subscribers.filter(is_complete()))


def incomplete_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the raw subscriber rows that fail a completeness check, each with a rejection ``reason``."""
    reason = first_match(
        {
            error_code: ~is_valid
            for error_code, is_valid in _completeness_checks().items()
        }
    )
    return subscribers.withColumn("reason", reason).dropna(subset="reason")


def subscription_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's numeric total charges, service count and binary churn label."""
    cleaned = clean_subscribers(load_table(spark, data_dir, "subscribers"))
    return cleaned.select(
        "customer_id", "total_charges", "total_was_filled", "service_count", "label"
    )


def subscription_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 25% of all subscribers in a deterministic split stratified by churn label."""
    labelled = with_label(load_table(spark, data_dir, "subscribers")).select(
        "customer_id", "label"
    )
    return stratified_split(labelled, "label", "customer_id", 0.25)


def subscription_churn_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate and lost fees for each level of each categorical feature."""
    subscribers = with_label(load_table(spark, data_dir, "subscribers"))
    lost_fee = when(col("label") == 1, finite_or_null("monthly_charges"))
    level_stats = (
        stack_levels(
            subscribers.withColumn("lost_fee", lost_fee),
            CATEGORICAL_COLUMNS,
            ["label", "lost_fee"],
        )
        .groupBy("feature", fill_missing_level("level"))
        .agg(*churn_aggregates(), total("lost_fee").alias("fees_lost"))
    )
    return rank_groups(
        level_stats, "churn_rate", "level", "rate_rank", within="feature"
    )
