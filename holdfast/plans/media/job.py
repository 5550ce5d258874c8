"""End-to-end churn job for the video service, from raw viewer data to a retention action per customer."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.analysis import Analysis, AnalysisJob, JobSettings
from holdfast.plans.churn import DECISION_COLUMNS, analyse_churn, summary_metrics
from holdfast.plans.media.customers import (
    MEDIA,
    REQUIRED_COLUMNS,
    complete_viewers,
    incomplete_viewers,
)
from holdfast.sources.layouts import VIEWERS
from holdfast.sources.tables import require_columns


def analyse_viewers(
    viewers: DataFrame, settings: JobSettings = JobSettings()
) -> Analysis:
    """Analyse churn for complete rows, using any optional features present, and quarantine incomplete rows."""
    require_columns(viewers, REQUIRED_COLUMNS, MEDIA.name)
    return analyse_churn(
        complete_viewers(viewers),
        MEDIA,
        settings,
        set_aside=incomplete_viewers(viewers),
    )


MEDIA_JOB = AnalysisJob(analyse_viewers, VIEWERS, "viewers")


def media_retention_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish the media analysis and return each viewer's segment, churn risk, lifetime value and action."""
    run = MEDIA_JOB.run(spark, MEDIA_JOB.source_in(data_dir), output, settings)
    return run.scored.select("customer_id", *MEDIA.segment_features, *DECISION_COLUMNS)


def media_summary_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish the media analysis and return the metrics from its saved summary."""
    return summary_metrics(
        MEDIA_JOB.run(spark, MEDIA_JOB.source_in(data_dir), output, settings)
    )
