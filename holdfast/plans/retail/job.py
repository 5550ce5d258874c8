"""End-to-end retail analysis, from raw invoice lines to a retention action per customer."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.operators.groups import rate_by_top_groups
from holdfast.operators.invoices import clean_lines, rejected_lines
from holdfast.operators.rfm import build_rfm_table
from holdfast.plans.analysis import Analysis, AnalysisJob, JobSettings
from holdfast.plans.churn import DECISION_COLUMNS, analyse_churn, summary_metrics
from holdfast.plans.retail.customers import (
    HAS_ORDERS,
    RETAIL,
    RFM_COLUMNS,
    prepare_model_input,
)
from holdfast.plans.retail.lines import REQUIRED_COLUMNS
from holdfast.sources.layouts import INVOICE_LINES
from holdfast.sources.tables import require_columns


def analyse_invoices(
    lines: DataFrame, settings: JobSettings = JobSettings()
) -> Analysis:
    """Run the churn analysis on raw invoice lines, quarantining invalid lines and customers without orders."""
    require_columns(lines, REQUIRED_COLUMNS, RETAIL.name)
    customers = build_rfm_table(
        clean_lines(lines), threshold_days=settings.inactive_after_days
    ).select(*RFM_COLUMNS)
    model_input = prepare_model_input(customers)
    churn_definition = f"More than {settings.inactive_after_days} days without a purchase; inferred, not recorded"
    return analyse_churn(
        model_input,
        replace(
            RETAIL,
            extra_figures=lambda scored: {"churn_definition": lit(churn_definition)},
        ),
        settings,
        set_aside=customers.filter(f"NOT ({HAS_ORDERS})").withColumn(
            "reason", lit("no_numbered_invoice")
        ),
        rejected_lines=rejected_lines(lines),
        churn_by_country=rate_by_top_groups(model_input, "country"),
    )


RETAIL_JOB = AnalysisJob(analyse_invoices, INVOICE_LINES, "invoice_lines")


def retail_retention_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish the retail analysis and return each customer's segment, churn risk, CLV and retention action."""
    run = RETAIL_JOB.run(spark, RETAIL_JOB.source_in(data_dir), output, settings)
    return run.scored.select(
        "customer_id",
        *RETAIL.segment_features,
        "tenure_days",
        "country",
        *DECISION_COLUMNS,
    )


def retail_summary_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish the retail analysis and return the metrics from its saved summary."""
    return summary_metrics(
        RETAIL_JOB.run(spark, RETAIL_JOB.source_in(data_dir), output, settings)
    )
