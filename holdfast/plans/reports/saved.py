"""Queries over the saved reports of all business units (workspaces). Reports that fail to parse are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from holdfast.operators.figures import (
    analysis_outcomes,
    business_summaries,
    report_tables,
    flatten_uplift_summaries,
)
from holdfast.operators.ranking import latest_by_key, with_previous_row
from holdfast.operators.summaries import cross_domain_comparison, stack_summaries
from holdfast.runtime import materialize
from holdfast.sources.outputs import Output
from holdfast.sources.reports import parse_report, parse_valid_reports, write_report
from holdfast.sources.tables import load_table

SAVE_ORDER = ("saved_at", "report_id")


def report_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each analysis succeeded, failed or was skipped in each workspace's latest valid report."""
    parsed = load_table(spark, data_dir, "saved_reports").withColumn(
        "report", parse_report("body")
    )
    is_valid = col("report").isNotNull()
    latest = latest_by_key(parsed.drop("body"), "workspace", [is_valid, *SAVE_ORDER])
    reports = latest.withColumn("report_id", when(is_valid, col("report_id")))
    return analysis_outcomes(reports, "workspace", "report_id").select(
        "workspace",
        "analysis",
        "status",
        "report_id",
        "error",
        "n_customers",
        "outcome_rate",
    )


def report_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature, segment, action and plan metrics of every report, one metric per row."""
    summaries = business_summaries(
        parse_valid_reports(load_table(spark, data_dir, "saved_reports")), "report_id"
    )
    return report_tables(summaries, "report_id", "business")


def report_uplift_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targeting comparison for every report whose uplift analysis succeeded."""
    reports = parse_valid_reports(load_table(spark, data_dir, "saved_reports"))
    keys = ("report_id", "workspace", "saved_at")
    return flatten_uplift_summaries(
        reports.filter("report.uplift IS NOT NULL").select(*keys, "report.uplift.*"),
        *keys,
    )


def report_cross_domain_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each workspace's latest cross-business comparison as JSON and return it as rows."""
    reports = parse_valid_reports(load_table(spark, data_dir, "saved_reports"))
    summaries = stack_summaries(col("report.domains")).alias("headlines")
    latest = materialize(
        latest_by_key(
            reports.select("workspace", *SAVE_ORDER, summaries), "workspace", SAVE_ORDER
        )
    )

    comparison = cross_domain_comparison(col("headlines")).alias(
        "cross_domain_comparison"
    )
    with Output(spark, output).publish() as version:
        write_report(
            latest.select("workspace", "report_id", comparison),
            version.path("comparisons"),
        )
    return latest.select("workspace", "report_id", inline("headlines")).selectExpr(
        "workspace",
        "business",
        "report_id",
        "title",
        "churn_rate",
        "model_auc.logistic_regression AS auc_logistic",
        "model_auc.random_forest AS auc_forest",
        "top_driver",
    )


def report_run_over_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in churn rate, random forest AUC and top features between consecutive successful runs."""
    keys = ("workspace", *SAVE_ORDER)
    summaries = business_summaries(
        parse_valid_reports(load_table(spark, data_dir, "saved_reports")), *keys
    )
    runs = summaries.selectExpr(
        *keys,
        "business",
        "churn_rate",
        "model_auc.random_forest AS auc",
        "coalesce(top_drivers.feature, array()) AS features",
    )
    lag_columns = ["report_id", "churn_rate", "auc", "features"]
    run_pairs = with_previous_row(
        materialize(runs), ["workspace", "business"], SAVE_ORDER, lag_columns
    )
    return run_pairs.filter(col("previous").isNotNull()).selectExpr(
        "report_id",
        "business",
        "workspace",
        "previous.report_id AS previous_report_id",
        "churn_rate - previous.churn_rate AS churn_rate_change",
        "auc - previous.auc AS auc_forest_change",
        "array_size(array_except(array_compact(features), previous.features)) AS n_new_drivers",
        "get(features, 0) != get(previous.features, 0) AS top_driver_changed",
    )
