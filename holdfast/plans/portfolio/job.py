"""Portfolio job that runs all four analyses and publishes a combined report."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    map_keys,
    struct,
    when,
)

from holdfast.functions.value import PRIORITIZE
from holdfast.operators.figures import analysis_outcomes
from holdfast.operators.groups import constant_rows, union_all
from holdfast.operators.ranking import global_rank
from holdfast.operators.summaries import build_combined_report
from holdfast.operators.uplift import UNIT_ID_COL
from holdfast.plans.analysis import SCORED_TABLE, SUMMARY_TABLE, JobSettings
from holdfast.plans.experiment.job import UPLIFT_JOB
from holdfast.plans.media.customers import MEDIA
from holdfast.plans.media.job import MEDIA_JOB
from holdfast.plans.retail.customers import RETAIL
from holdfast.plans.retail.job import RETAIL_JOB
from holdfast.plans.subscription.customers import SUBSCRIPTION
from holdfast.plans.subscription.job import SUBSCRIPTION_JOB
from holdfast.runtime import run_in_parallel
from holdfast.sources.inputs import ReadOptions
from holdfast.sources.outputs import Output, Version
from holdfast.sources.reports import UPLIFT, read_report, write_report

logger = logging.getLogger(__name__)

REPORT_FOLDER = "report"
SKIPPED = "skipped (no input was given)"

JOBS = {
    "subscription": SUBSCRIPTION_JOB,
    "media": MEDIA_JOB,
    "retail": RETAIL_JOB,
    "uplift": UPLIFT_JOB,
}
DECISIONS_SCHEMA = """analysis string, customer_id string, label int, segment int, monthly_value double, score double,
    clv double, action string, targeted boolean"""


@dataclass(frozen=True)
class Portfolio:
    """A published run, with the scored customers of each analysis that succeeded."""

    spark: SparkSession
    version: Version
    settings: JobSettings
    scored: dict[str, DataFrame]

    def decisions(self) -> DataFrame:
        """Union all decisions using ``DECISIONS_SCHEMA``: churn analyses set ``action``, uplift sets ``targeted``."""
        dfs = [constant_rows(self.spark, [], DECISIONS_SCHEMA)]
        for business in (SUBSCRIPTION, MEDIA, RETAIL):
            if business.name in self.scored:
                derived_columns = {
                    "monthly_value": business.monthly_value(),
                    "score": col("churn_prob"),
                }
                dfs.append(
                    self._keyed(business.name, "customer_id").withColumns(
                        derived_columns
                    )
                )
        if UPLIFT in self.scored:
            recipients = self._keyed(UPLIFT, UNIT_ID_COL).selectExpr(
                UNIT_ID_COL,
                "analysis",
                "customer_id",
                "actual_conversion AS label",
                "uplift_score AS score",
            )
            uplift_ranking = global_rank(recipients, [desc("score"), UNIT_ID_COL])
            dfs.append(
                uplift_ranking.rows.withColumn(
                    "targeted", uplift_ranking.top(self.settings.targeted_share)
                )
            )
        output_columns = dfs[0].columns
        return union_all(
            df.select([name for name in output_columns if name in df.columns])
            for df in dfs
        )

    def _keyed(self, name: str, id_col: str) -> DataFrame:
        return self.scored[name].withColumns(
            {"analysis": lit(name), "customer_id": col(id_col).cast("string")}
        )


def run_portfolio(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame | str],
    output: str | None = None,
    settings: JobSettings = JobSettings(),
    options: Mapping[str, ReadOptions] | None = None,
) -> Portfolio:
    """Run the analyses named in ``inputs`` in parallel and publish their tables with a combined report.

    An analysis that fails or has no input is reported with its reason; it does not stop the others.
    ``options`` maps analysis names to read options. Each successful analysis overwrites
    ``output/<analysis>/scored_customers``.
    """
    summaries = {}
    scored = {}
    errors = {name: SKIPPED for name in JOBS if name not in inputs}

    def run_analysis(name: str, output_dir: str) -> None:
        try:
            analysis = JOBS[name].analyse(
                spark, inputs[name], settings, (options or {}).get(name, ReadOptions())
            )
            analysis.write(output_dir)
            summaries[name] = read_report(
                spark, f"{output_dir}/{SUMMARY_TABLE}", analysis.summary.schema
            )
            scored[name] = analysis.scored
        except Exception as error:
            logger.exception("the %s analysis failed", name)
            errors[name] = f"{type(error).__name__}: {error}"

    destination = Output(spark, output)
    with destination.publish() as version:
        run_in_parallel(
            spark, (partial(run_analysis, name, version.path(name)) for name in inputs)
        )
        write_report(
            build_combined_report(spark, summaries, errors), version.path(REPORT_FOLDER)
        )
    for name in summaries:
        destination.hand_over(
            version.path(f"{name}/{SCORED_TABLE}"), f"{name}/{SCORED_TABLE}"
        )
    return Portfolio(spark, version, settings, scored)


def portfolio_outcomes(spark: SparkSession, version: Version) -> DataFrame:
    """Return one row per analysis in a published report, with its status and key metrics."""
    report = read_report(spark, version.path(REPORT_FOLDER)).select(
        struct("*").alias("report"),
        map_keys("cross_domain_comparison.churn_rate_by_domain").alias("compared"),
    )
    n_prioritize = coalesce(
        col("summary.priority_matrix")[PRIORITIZE].cast("bigint"), lit(0)
    )
    return analysis_outcomes(report, "compared").select(
        "analysis",
        "status",
        "error",
        "n_customers",
        "summary.churn_rate",
        col("summary.model_auc.logistic_regression").alias("auc_logistic"),
        col("summary.model_auc.random_forest").alias("auc_forest"),
        get("summary.top_drivers.feature", 0).alias("top_driver"),
        col("summary.clv_summary.total").alias("clv_total"),
        when(col("summary").isNotNull(), n_prioritize).alias("n_prioritize"),
        expr(
            "coalesce(array_contains(compared, summary.domain), false) AS in_comparison"
        ),
    )


def portfolio_report_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish all four analyses with their combined report and return the report's key metrics."""
    inputs = {name: job.source_in(data_dir) for name, job in JOBS.items()}
    return portfolio_outcomes(
        spark, run_portfolio(spark, inputs, output, settings).version
    ).drop("in_comparison")
