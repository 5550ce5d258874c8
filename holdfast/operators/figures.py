"""Flatten nested summary documents into metric tables for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.sources.reports import BUSINESSES, UPLIFT

# SQL expressions that convert each churn summary section to an array of (item, metrics map) structs.
_LISTED_SECTIONS = {
    "top_drivers": "transform(top_drivers, d -> (d.feature, map('importance', d.importance)))",
    "segments": """transform(segments, s -> (
        string(try_cast(s['segment'] AS bigint)), map_filter(s, (metric, _) -> metric != 'segment')))""",
    "priority_matrix": "transform(sort_array(map_entries(priority_matrix)), e -> (e.key, map('count', e.value)))",
    "churn_by_plan": "transform(sort_array(map_entries(churn_by_plan)), e -> (e.key, map('churn_rate', e.value)))",
}
_HEADLINE_SECTIONS = {
    "overview": "array(('all', map('n_customers', n_customers, 'churn_rate', churn_rate)))",
    "model_auc": """array(
        ('logistic_regression', map('auc', model_auc.logistic_regression)),
        ('random_forest', map('auc', model_auc.random_forest)))""",
    "clv_summary": """array(
        ('all', map('mean', clv_summary.mean, 'median', clv_summary.median, 'total', clv_summary.total)))""",
}


def report_tables(
    summaries: DataFrame, *keep: str, headlines: bool = False
) -> DataFrame:
    """Return one row per non-null churn summary metric: ``section``, ``item_no``, ``metric``, ``item``, ``value``.

    Array and map sections are always included. Set ``headlines`` to add the overview, model AUC and CLV sections.
    """
    sections = _LISTED_SECTIONS | (_HEADLINE_SECTIONS if headlines else {})
    entry_type = "struct<item string, metrics map<string, double>>"
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS array<{entry_type}>)"
        for name, expr in sections.items()
    )
    return (
        summaries.selectExpr(
            *keep, f"stack({len(sections)}, {stack_args}) AS (section, entries)"
        )
        .selectExpr(*keep, "section", "posexplode(entries) AS (position, entry)")
        .selectExpr(
            *keep,
            "section",
            "position",
            "entry.item",
            "explode(entry.metrics) AS (metric, value)",
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            *keep, "section", "position + 1 AS item_no", "metric", "item", "value"
        )
    )


def flatten_uplift_summaries(summaries: DataFrame, *keep: str) -> DataFrame:
    """Flatten the nested fields of uplift summaries into top-level columns."""
    return summaries.selectExpr(
        *keep,
        "n_customers_scored",
        "overall_conversion_rate",
        "targeting_overlap.top_pct_compared",
        "targeting_overlap.n_customers_in_top_group AS n_top",
        "targeting_overlap.overlap_count",
        "targeting_overlap.overlap_pct_of_top_group AS overlap_share",
        "targeting_overlap.actual_uplift_top_decile AS lift_top_decile",
        "targeting_overlap.actual_uplift_bottom_decile AS lift_bottom_decile",
    )


def business_summaries(reports: DataFrame, *keep: str) -> DataFrame:
    """Return one row of summary fields per parsed ``report`` and business, skipping null summaries."""
    unpivoted_df = reports.select(*keep, "report.domains.*").unpivot(
        list(keep), BUSINESSES, "business", "summary"
    )
    return unpivoted_df.dropna(subset="summary").select(*keep, "business", "summary.*")


def analysis_outcomes(reports: DataFrame, *keep: str) -> DataFrame:
    """Return one row per parsed ``report`` and ``analysis``, with its ``status``, ``error`` and headline metrics.

    For churn analyses, ``summary`` holds the full summary struct.
    """
    churn_exprs = [
        f"""'{business}', report.domains.{business} IS NOT NULL, report.domain_errors.{business},
            report.domains.{business}.n_customers, report.domains.{business}.churn_rate,
            report.domains.{business}"""
        for business in BUSINESSES
    ]
    uplift_expr = f"""'{UPLIFT}', report.uplift IS NOT NULL, report.uplift_error,
        report.uplift.n_customers_scored, report.uplift.overall_conversion_rate, NULL"""
    outcomes_df = reports.selectExpr(
        *keep,
        "report IS NULL AS no_report",
        f"""stack({len(churn_exprs) + 1}, {", ".join([*churn_exprs, uplift_expr])})
            AS (analysis, succeeded, error, n_customers, outcome_rate, summary)""",
    )
    status = """CASE WHEN no_report THEN 'no_report' WHEN succeeded THEN 'ok'
                     WHEN startswith(error, 'skipped') THEN 'skipped' ELSE 'failed' END"""
    return outcomes_df.withColumn("status", F.expr(status)).drop(
        "no_report", "succeeded"
    )
