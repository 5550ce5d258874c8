"""End-to-end subscription analysis, from raw subscriber data to a retention action per customer."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.analysis import Analysis, AnalysisJob, JobSettings
from holdfast.plans.churn import DECISION_COLUMNS, analyse_churn, summary_metrics
from holdfast.plans.subscription.customers import (
    SUBSCRIPTION,
    complete_subscribers,
    incomplete_subscribers,
)
from holdfast.sources.layouts import SUBSCRIBERS
from holdfast.sources.tables import require_columns


def analyse_subscribers(
    subscribers: DataFrame, settings: JobSettings = JobSettings()
) -> Analysis:
    """Run the churn analysis on complete subscriber records and quarantine the incomplete ones."""
    require_columns(subscribers, SUBSCRIBERS.names, SUBSCRIPTION.name)
    quarantined = incomplete_subscribers(subscribers)
    return analyse_churn(
        complete_subscribers(subscribers), SUBSCRIPTION, settings, set_aside=quarantined
    )


SUBSCRIPTION_JOB = AnalysisJob(analyse_subscribers, SUBSCRIBERS, "subscribers")


def subscription_retention_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish the subscription analysis and return each subscriber's segment, risk, value and action."""
    run = SUBSCRIPTION_JOB.run(
        spark, SUBSCRIPTION_JOB.source_in(data_dir), output, settings
    )
    return run.scored.select(
        "customer_id",
        "tenure",
        "monthly_charges",
        "total_charges",
        "service_count",
        *DECISION_COLUMNS
    )


def subscription_summary_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish the subscription analysis and return its saved summary metrics."""
    return summary_metrics(
        SUBSCRIPTION_JOB.run(
            spark, SUBSCRIPTION_JOB.source_in(data_dir), output, settings
        )
    )
